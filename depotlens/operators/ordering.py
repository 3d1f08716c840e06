"""Order-dependent operators that stay distributed when one group holds most of the rows.

A window partitioned by the group key sorts each group inside a single task, which stalls when
one warehouse sheet (or one shipper) is a large share of the data.  Here rows are range
partitioned on (group, sort keys), so a hot group is spread over many tasks and ties on the
measure are split by the tie-break key.  Each range is summed locally and the totals of the
earlier ranges of the same group are added as offsets.  The range-partitioned rows are
checkpointed first, so range ids stay fixed if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, shuffle_partitions

_RANGE = "_range_id"


def _sort_exprs(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running_total(df: DataFrame, by: Sequence[str], order: Sequence, value, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of the same `by` group up to and including this row
    in `order` (a list of sort expressions that must make the order total)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    sort = _sort_exprs(order)
    val = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn("_rt_value", val)
    ranged = (staged.repartitionByRange(n, *[F.col(c) for c in by], *sort)
              .withColumn(_RANGE, F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy(*by, _RANGE).agg(F.sum("_rt_value").alias("_range_total"))
    before = Window.partitionBy(*by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, _RANGE,
                            F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_range_offset"))
    within = Window.partitionBy(*by, _RANGE).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(offsets, [*by, _RANGE])
    return (joined.withColumn(out, F.col("_range_offset") + F.sum("_rt_value").over(within))
            .drop("_rt_value", "_range_offset", _RANGE))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add `out`: position 1, 2, ... of each row within its `by` group in `order` (no ties)."""
    ranked = running_total(df, by, order, F.lit(1).cast("long"), out, partitions)
    return ranked.withColumn(out, F.col(out).cast("int"))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence, k: int, out: str = "rank") -> DataFrame:
    """The first k rows of each group in `order`, numbered 1..k.

    The row_number filter is planned as a partial per-task limit before the shuffle, so a hot
    group sends at most k rows per task."""
    w = Window.partitionBy(*by).orderBy(*_sort_exprs(order))
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)


def exact_percentiles(df: DataFrame, by: Sequence[str], column: str, probs: dict[str, float],
                      tie_key: str) -> DataFrame:
    """Exact percentiles per group, linear interpolation at position p * (n - 1) of the sorted values.

    Values are ranked with `rank_within`, and only the rows at the two positions around each
    requested one are kept, so no group is gathered in one place.  Returns one row per group
    with one column per entry of `probs`."""
    clean = df.filter(F.col(column).isNotNull()).select(*by, column, tie_key)
    ranked = rank_within(clean, by, [F.col(column).asc(), F.col(tie_key).asc()], "_pos")
    counts = clean.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    wanted = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(name).alias("name"), pos.alias("pos")))
    targets = (counts.select(*by, F.explode(F.array(*wanted)).alias("t"))
               .select(*by, F.col("t.name").alias("_name"), F.col("t.pos").alias("_p"))
               .withColumn("_lo", F.floor("_p").cast("int") + 1)
               .withColumn("_hi", F.ceil("_p").cast("int") + 1))
    lo = ranked.select(*by, F.col("_pos").alias("_lo"), F.col(column).alias("_vlo"))
    hi = ranked.select(*by, F.col("_pos").alias("_hi"), F.col(column).alias("_vhi"))
    vals = (targets.join(lo, [*by, "_lo"]).join(hi, [*by, "_hi"])
            .withColumn("_v", F.col("_vlo") + (F.col("_p") - (F.col("_lo") - 1)) * (F.col("_vhi") - F.col("_vlo"))))
    return vals.groupBy(*by).pivot("_name", list(probs)).agg(F.first("_v"))


def equal_width_histogram(df: DataFrame, by: Sequence[str], column: str, bins: int = 30,
                          count_name: str = "sku_count") -> DataFrame:
    """Counts in `bins` equal-width bins between each group's minimum and maximum.

    The maximum lands in the last bin; a group whose values are all equal puts everything in
    bin 1 with all bounds at that value.  Every bin is returned, empty ones with count 0."""
    vals = df.select(*by, F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
    bounds = vals.groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = (vals.join(bounds, list(by))
              .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
                  F.least(F.floor((F.col("_v") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))))
              .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("_c")))
    grid = bounds.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    same = F.col("_hi") == F.col("_lo")
    return (grid.join(binned, [*by, "bin"], "left")
            .select(*by, "bin",
                    F.when(same, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(same, F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias(count_name)))
