"""SKU clustering per uploaded sheet: standardized features, PCA maps, k-means groups with a
storage strategy per group, and how well earlier clusters separate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..ml.kmeans import kmeans_groups
from ..ml.pca import pca2_by_group
from ..ml.silhouette import silhouette_by_group
from .sku_sheets import CLUSTER_FEATURES, sku_lines, with_clustering_defaults

Z_COLUMNS = ["z_boxes", "z_picks", "z_volume", "z_weight", "z_liquid", "z_fragile", "z_seasonal", "z_distance"]
AVG_COLUMNS = ["avg_boxes", "avg_picks", "avg_volume", "avg_weight", "avg_liquid", "avg_fragile", "avg_seasonal",
               "avg_distance"]
SKU_CLUSTERS = 5
SWEEP_KS = list(range(2, 9))


def scaled_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned SKU lines with clustering defaults, the eight raw features and their z-scores per sheet."""
    skus = with_clustering_defaults(sku_lines(spark, base_dir))
    stats = skus.groupBy("upload_id").agg(*[F.avg(f).alias(f"_m_{f}") for f in CLUSTER_FEATURES],
                                          *[F.stddev_pop(f).alias(f"_s_{f}") for f in CLUSTER_FEATURES])
    z = {zc: F.when(F.col(f"_s_{f}") == 0, F.lit(0.0)).otherwise((F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}"))
         for zc, f in zip(Z_COLUMNS, CLUSTER_FEATURES)}
    out = skus.join(stats, "upload_id").withColumns(z)
    return out.drop(*[f"_m_{f}" for f in CLUSTER_FEATURES], *[f"_s_{f}" for f in CLUSTER_FEATURES])


def sku_feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight SKU clustering features standardized within each sheet."""
    return scaled_skus(spark, base_dir).select("upload_id", "sku_id", *Z_COLUMNS)


def sku_pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each SKU on the first two principal components of its sheet's standardized features."""
    z = scaled_skus(spark, base_dir).select("upload_id", "sku_id", *Z_COLUMNS)
    return pca2_by_group(z, ["upload_id"], Z_COLUMNS).select("upload_id", "sku_id", "pc1", "pc2", "explained1",
                                                             "explained2")


def cluster_type(avg_picks: Column, avg_volume: Column, avg_weight: Column, avg_liquid: Column,
                 avg_fragile: Column, avg_seasonal: Column) -> tuple[Column, Column]:
    """Cluster type and storage strategy from a cluster's unscaled means (first matching rule)."""
    rules = [
        ((avg_picks >= 60) & ((avg_weight >= 2.5) | (avg_liquid >= 0.4)), "fast_heavy_or_liquid", "near_low_pallet"),
        ((avg_picks >= 50) & (avg_volume >= 2.4), "fast_bulky", "near_bulky"),
        (avg_picks >= 25, "medium_general", "mid_general"),
        (avg_seasonal >= 0.4, "slow_seasonal", "far_flexible"),
        (avg_fragile >= 0.4, "slow_fragile", "far_low_protected"),
    ]
    kind, strategy = None, None
    for test, k, s in rules:
        kind = F.when(test, k) if kind is None else kind.when(test, k)
        strategy = F.when(test, s) if strategy is None else strategy.when(test, s)
    return kind.otherwise("slow_general"), strategy.otherwise("far_or_high")


def cluster_skus(spark: SparkSession, base_dir: str, ks=(SKU_CLUSTERS,)):
    skus = scaled_skus(spark, base_dir).drop("strategy").withColumn("z", F.array(*Z_COLUMNS))
    assignments, centroids, costs = kmeans_groups(skus, ["upload_id"], "sku_id", "z", list(ks))
    return skus, assignments, centroids, costs


def labelled_skus(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """SKU lines with their cluster, its type and strategy; and the profile of every cluster."""
    skus, assignments, centroids, _ = cluster_skus(spark, base_dir)
    w = Window.partitionBy("upload_id").orderBy(F.col("c")[1], F.col("cluster"))
    numbering = centroids.select(
        "upload_id", F.col("cluster").alias("_raw"), F.row_number().over(w).cast("int").alias("cluster"))
    labelled = (skus.join(assignments.select("upload_id", "sku_id", F.col("cluster").alias("_raw")),
                          ["upload_id", "sku_id"])
                .join(numbering, ["upload_id", "_raw"]).drop("_raw"))
    profile = labelled.groupBy("upload_id", "cluster").agg(
        F.count(F.lit(1)).alias("sku_count"),
        *[F.avg(f).alias(a) for f, a in zip(CLUSTER_FEATURES, AVG_COLUMNS)])
    kind, strategy = cluster_type(*[F.col(c) for c in ["avg_picks", "avg_volume", "avg_weight", "avg_liquid",
                                                        "avg_fragile", "avg_seasonal"]])
    profile = profile.withColumn("cluster_type", kind).withColumn("strategy", strategy)
    return labelled.join(profile.select("upload_id", "cluster", "cluster_type", "strategy"), ["upload_id", "cluster"]), profile


def sku_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five k-means groups per sheet on standardized features, each with a type and storage strategy."""
    labelled, _ = labelled_skus(spark, base_dir)
    return labelled.select("upload_id", "sku_id", "cluster", "cluster_type", "strategy")


def sku_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, unscaled feature means, type and strategy of each SKU cluster of each sheet."""
    _, profile = labelled_skus(spark, base_dir)
    return profile.select("upload_id", "cluster", "sku_count", *AVG_COLUMNS, "cluster_type", "strategy")


def sku_cluster_assignments_with_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster assignments with PCA map coordinates, for the assignment table of the clustering report."""
    return sku_clustering(spark, base_dir).join(sku_pca_projection(spark, base_dir), ["upload_id", "sku_id"])


def sku_cluster_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares of each sheet's SKU clustering for k = 2 to 8 (best of 10 starts)."""
    _, _, _, costs = cluster_skus(spark, base_dir, SWEEP_KS)
    return costs.select("upload_id", F.col("k").cast("int").alias("k"), "inertia")


def prior_cluster_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of each sheet's earlier SKU clusters on standardized features."""
    skus = scaled_skus(spark, base_dir).filter(F.col("prior_cluster").isNotNull()).withColumn("z", F.array(*Z_COLUMNS))
    return silhouette_by_group(skus, ["upload_id"], "sku_id", "prior_cluster", "z")


def sku_cluster_member_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The members of each SKU cluster of each sheet in one row: their count, codes and names in code order.

    A cluster lies within one sheet, so its lists stay as short as the sheet."""
    labelled, _ = labelled_skus(spark, base_dir)
    members = F.array_sort(F.collect_list(F.struct("sku_id", "sku_name")))
    return (labelled.groupBy("upload_id", "cluster").agg(F.count("*").alias("member_count"), members.alias("_members"))
            .select("upload_id", "cluster", "member_count", F.col("_members.sku_id").alias("sku_ids"), F.col("_members.sku_name").alias("sku_names")))
