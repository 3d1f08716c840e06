"""Shipper segmentation: k-means on the fourteen standardized shipper-month features, with k chosen
from 2 to 5 by mean silhouette."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..ml.kmeans import kmeans_groups
from ..ml.pca import pca2_by_group
from ..ml.silhouette import silhouettes
from .parcels import FEATURE_COLUMNS, KEY, customer_month_features_percent

SEGMENT_KS = [2, 3, 4, 5]
_GROUP = "_all"


def standardized_months(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = customer_month_features_percent(spark, base_dir)
    filled = monthly.select(*KEY, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])
    stats = filled.agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURE_COLUMNS],
                       *[F.stddev_pop(c).alias(f"_s_{c}") for c in FEATURE_COLUMNS])
    z = [F.when(F.col(f"_s_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
         for c in FEATURE_COLUMNS]
    return (filled.crossJoin(F.broadcast(stats)).withColumn("z", F.array(*z))
            .withColumn("_row", F.to_json(F.struct(*KEY))).withColumn(_GROUP, F.lit(1))
            .select(*KEY, *FEATURE_COLUMNS, "z", "_row", _GROUP))


def segmentation_run(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every shipper-month with its features and segment, and the model-selection table for k = 2..5.

    The chosen k has the highest silhouette, the lowest k on ties.  Distances are worked out once for all four clusterings."""
    months = standardized_months(spark, base_dir).checkpoint()
    assignments, _, costs = kmeans_groups(months, [_GROUP], "_row", "z", SEGMENT_KS)
    labels = {k: f"cluster_{k}" for k in SEGMENT_KS}
    wide = assignments.groupBy("_row").agg(*[F.max(F.when(F.col("k") == k, F.col("cluster"))).alias(c) for k, c in labels.items()])
    labelled = months.join(wide, "_row").checkpoint()
    fit = silhouettes(labelled, [_GROUP], "_row", list(labels.values()), "z").withColumn("k", F.lit(SEGMENT_KS)[F.col("labeling")])
    table = costs.select("k", "inertia").join(fit.select("k", "silhouette"), "k").checkpoint()
    best = table.orderBy(F.desc_nulls_last("silhouette"), "k").first()
    chosen = best["k"] if best else SEGMENT_KS[0]
    raw = labelled.withColumnRenamed(labels[chosen], "_raw").drop(*labels.values())
    order = raw.groupBy("_raw").agg(F.avg("monthly_volume").alias("_vol"))  # one row per segment
    numbering = order.select("_raw", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("_vol", "_raw")).cast("int").alias("cluster"))
    segments = raw.join(F.broadcast(numbering), "_raw").withColumn("k", F.lit(chosen)).drop("_raw")
    return segments, table.withColumn("chosen", F.col("k") == chosen)


def customer_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment of every shipper-month, clusters numbered by ascending mean monthly volume."""
    segments, _ = segmentation_run(spark, base_dir)
    return segments.select(*KEY, "cluster", "k")


def customer_k_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-selection table: inertia, mean silhouette and the chosen flag for k = 2 to 5."""
    _, selection = segmentation_run(spark, base_dir)
    return selection.select("k", "inertia", "silhouette", "chosen")


def customer_main_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shipper's most frequent segment over its months, ties to the smallest number."""
    segments, _ = segmentation_run(spark, base_dir)
    counts = segments.groupBy("customer_id", "customer_name", "cluster").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("customer_id", "customer_name").agg(
        F.sum("_n").alias("months"), F.min_by("cluster", F.struct(-F.col("_n"), F.col("cluster"))).alias("main_cluster"))


def segment_profile_standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: rows, the fourteen feature means, and each mean standardized across segments."""
    segments, _ = segmentation_run(spark, base_dir)
    prof = segments.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"),
                                           *[F.avg(c).alias(c) for c in FEATURE_COLUMNS])
    w = Window.partitionBy()
    z = []
    for c in FEATURE_COLUMNS:
        sd = F.stddev_pop(c).over(w)
        z.append(F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - F.avg(c).over(w)) / sd))
    return prof.select("cluster", "rows", F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("means"),
                       F.array(*z).alias("z"))


def customer_segment_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shipper-month on the first two principal components of its standardized features, with its segment.

    The covariance is a partial aggregate over all months; only the d x d matrix reaches one task."""
    months = standardized_months(spark, base_dir)
    z_cols = [f"_z{i}" for i in range(len(FEATURE_COLUMNS))]
    spread = months.select("_row", _GROUP, *[F.col("z")[i].alias(c) for i, c in enumerate(z_cols)])
    mapped = pca2_by_group(spread, [_GROUP], z_cols).select("_row", "pc1", "pc2", "explained1", "explained2")
    segments, _ = segmentation_run(spark, base_dir)
    return segments.join(mapped, "_row").select(*KEY, "cluster", "k", "pc1", "pc2", "explained1", "explained2")
