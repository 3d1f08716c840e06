"""Laws of the model-based operators on planted data built here."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from depotlens.ml.kmeans import kmeans_groups
from depotlens.ml.pca import pca2_by_group
from depotlens.ml.silhouette import silhouette_by_group
from depotlens.session import spread


def _blobs(seed=3, per=40):
    rng = np.random.default_rng(seed)
    centres = {"g1": [(0, 0), (8, 8), (0, 8)], "g2": [(5, 5), (-5, -5)]}
    rows = []
    for g, cs in centres.items():
        for j, c in enumerate(cs):
            for i in range(per):
                rows.append((g, f"{g}-{j}-{i}", j, [float(c[0] + rng.normal()), float(c[1] + rng.normal())]))
    return rows


def test_kmeans_recovers_planted_clusters_and_is_a_fixed_point(spark):
    df = spark.createDataFrame(_blobs(), "g string, id string, truth int, x array<double>")
    assign, cents, costs = kmeans_groups(df, ["g"], "id", "x", [2, 3], restarts=4)
    a3 = assign.filter(F.col("k") == 3).join(df, ["g", "id"]).filter("g = 'g1'")
    pairs = a3.groupBy("truth").agg(F.count_distinct("cluster").alias("n")).collect()
    assert all(p["n"] == 1 for p in pairs)
    assert a3.select("cluster").distinct().count() == 3
    c = {(r["g"], r["k"], r["cluster"]): np.array(r["c"]) for r in cents.collect()}
    for r in assign.join(df, ["g", "id"]).collect():
        own = np.sum((np.array(r["x"]) - c[(r["g"], r["k"], r["cluster"])]) ** 2)
        others = [np.sum((np.array(r["x"]) - v) ** 2) for (g, k, _), v in c.items() if g == r["g"] and k == r["k"]]
        assert own <= min(others) + 1e-9
    inertia = {(r["g"], r["k"]): r["inertia"] for r in costs.collect()}
    assert inertia[("g1", 3)] < inertia[("g1", 2)]


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([("g", f"i{i}", [1.0, 1.0] if i % 2 else [2.0, 2.0]) for i in range(6)],
                               "g string, id string, x array<double>")
    assign, _, _ = kmeans_groups(df, ["g"], "id", "x", [5], restarts=2)
    assert assign.select("cluster").distinct().count() == 2


def test_silhouette_matches_brute_force(spark):
    rows = _blobs(per=15)
    df = spark.createDataFrame(rows, "g string, id string, truth int, x array<double>")
    got = {r["g"]: r["silhouette"] for r in silhouette_by_group(df, ["g"], "id", "truth", "x", block_size=16).collect()}
    for g in ("g1", "g2"):
        pts = [(np.array(x), t) for gg, _, t, x in rows if gg == g]
        s = []
        for x, t in pts:
            d = {}
            for y, u in pts:
                d.setdefault(u, []).append(np.linalg.norm(x - y))
            a = sum(d[t]) / (len(d[t]) - 1)
            b = min(np.mean(v) for u, v in d.items() if u != t)
            s.append((b - a) / max(a, b))
        assert got[g] == pytest.approx(float(np.mean(s)), rel=1e-9)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3)) @ np.array([[3, 0, 0], [1, 1, 0], [0, 0, 0.2]])
    df = spark.createDataFrame([("g", i, *map(float, r)) for i, r in enumerate(x)], "g string, i int, a double, b double, c double")
    out = pca2_by_group(df, ["g"], ["a", "b", "c"]).orderBy("i").collect()
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T, bias=True))
    v = vecs[:, np.argmax(vals)]
    v = v if v[np.argmax(np.abs(v))] > 0 else -v
    assert np.allclose([r["pc1"] for r in out], xc @ v, atol=1e-8)
    assert out[0]["explained1"] == pytest.approx(vals.max() / vals.sum())


def test_small_groups_do_not_share_one_task(spark):
    df = spark.range(400).withColumn("g", F.col("id") % 40)
    place = lambda rows: pd.DataFrame({"task": [TaskContext.get().partitionId()]})
    assert spread(df, "g").groupBy("g").applyInPandas(place, "task int").distinct().count() > 8


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customer_segment_pca_matches_numpy(spark, scale):
    from table_checks import data_dir
    from depotlens.plans import segments

    base = data_dir(scale)
    months = segments.standardized_months(spark, base).select("_row", "z").toPandas()
    got = segments.customer_segment_pca(spark, base).toPandas()
    assert len(got) == len(months) == segments.customer_segmentation(spark, base).count()
    z = np.array(months["z"].tolist())
    centred = z - z.mean(axis=0)
    vals, vecs = np.linalg.eigh(centred.T @ centred / len(z))
    order = np.argsort(vals)[::-1]
    lead = vals[order[0]] / vals.sum()
    assert abs(got["explained1"].iloc[0] - lead) < 1e-6
    assert got["pc1"].var() >= got["pc2"].var() - 1e-9
    assert abs(got["pc1"].mean()) < 1e-6
