"""Properties of the distributed operators against plain single-machine versions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from depotlens.operators.ordering import equal_width_histogram, exact_percentiles, rank_within, running_total, top_k
from depotlens.plans import dispatch


def _rows_with_hot_group(n_hot=3000, n_other=40):
    rng = np.random.default_rng(7)
    rows = [("hot", f"k{i:05d}", float(rng.integers(0, 20))) for i in range(n_hot)]
    rows += [(f"g{i % 7}", f"k{i:05d}", float(rng.integers(0, 5))) for i in range(n_other)]
    return rows


def test_running_total_matches_plain_window_with_a_hot_group(spark):
    df = spark.createDataFrame(_rows_with_hot_group(), "g string, k string, v double")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = running_total(df, ["g"], order, "v", "cum", partitions=16)
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("want", F.sum("v").over(w))
    joined = got.join(want, ["g", "k"])
    assert joined.count() == df.count()
    assert joined.filter(F.col("cum") != F.col("want")).count() == 0


def test_rank_is_a_permutation_per_group(spark):
    df = spark.createDataFrame(_rows_with_hot_group(), "g string, k string, v double")
    ranked = rank_within(df, ["g"], [F.col("v").asc(), F.col("k").asc()], "r", partitions=16)
    stats = ranked.groupBy("g").agg(F.count("*").alias("n"), F.min("r").alias("lo"), F.max("r").alias("hi"),
                                    F.count_distinct("r").alias("d")).collect()
    assert all(s["lo"] == 1 and s["hi"] == s["n"] == s["d"] for s in stats)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([0.03, 0.25, 0.5, 0.9]))
def test_exact_percentiles_match_numpy(spark, values, p):
    df = spark.createDataFrame([("a", f"k{i}", v) for i, v in enumerate(values)], "g string, k string, v double")
    got = exact_percentiles(df, ["g"], "v", {"q": p}, "k").first()["q"]
    assert got == pytest.approx(float(np.percentile(values, 100 * p)), rel=1e-9, abs=1e-9)


def test_top_k_keeps_the_first_rows(spark):
    df = spark.createDataFrame(_rows_with_hot_group(), "g string, k string, v double")
    got = top_k(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 10).filter("g = 'hot'")
    want = sorted(((-r["v"], r["k"]) for r in df.filter("g = 'hot'").collect()))[:10]
    assert [(-r["v"], r["k"]) for r in got.orderBy("rank").collect()] == want


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(31)] + [("b", 5.0), ("b", 5.0)], "g string, v double")
    out = {(r["g"], r["bin"]): r for r in equal_width_histogram(df, ["g"], "v", 30).collect()}
    assert sum(r["sku_count"] for k, r in out.items() if k[0] == "a") == 31
    assert out[("a", 30)]["sku_count"] == 2 and out[("a", 30)]["upper"] == 30.0
    assert out[("b", 1)]["sku_count"] == 2 and out[("b", 30)]["lower"] == 5.0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=25))
def test_window_front_equals_pairwise_definition(spark, points):
    rows = [("s", i + 1, float(d), float(c)) for i, (d, c) in enumerate(points)]
    df = spark.createDataFrame(rows, "scenario_id string, plan_no long, days double, total_cost double")
    got = {r["plan_no"] for r in dispatch.mark_front(df).filter("on_front").collect()}
    want = {p for _, p, d, c in rows
            if not any(d2 <= d and c2 <= c and (d2 < d or c2 < c) for _, _, d2, c2 in rows)}
    assert got == want
