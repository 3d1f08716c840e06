"""Laws of the clustering jobs, checked on their own results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotlens.ml.kmeans import kmeans_groups
from depotlens.ml.silhouette import silhouettes
from depotlens.plans import segments, sku_clusters
from depotlens.plans.parcels import FEATURE_COLUMNS, customer_month_features_percent


def nearest_mean_is_own(points, labels):
    means = np.array([points[labels == k].mean(axis=0) for k in np.unique(labels)])
    distance = ((points[:, None] - means) ** 2).sum(axis=2)
    own = distance[np.arange(len(points)), np.searchsorted(np.unique(labels), labels)]
    return (own <= distance.min(axis=1) + 1e-9).all()


def test_shipper_months_lie_nearest_their_segment(spark, small_dir):
    found = segments.customer_segmentation(spark, small_dir).toPandas()
    table = customer_month_features_percent(spark, small_dir).toPandas().merge(found, on=["customer_id", "customer_name", "month"])
    assert len(table) == len(found) == found[["customer_id", "customer_name", "month"]].drop_duplicates().shape[0]
    x = table[FEATURE_COLUMNS].fillna(0).to_numpy(float)
    spread = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(spread == 0, 1, spread)
    assert nearest_mean_is_own(x, table["cluster"].to_numpy())
    volumes = table.groupby("cluster")["monthly_volume"].mean()
    assert volumes.is_monotonic_increasing and list(volumes.index) == list(range(1, table["k"].iloc[0] + 1))
    chosen = segments.customer_k_selection(spark, small_dir).toPandas().sort_values(["silhouette", "k"], ascending=[False, True])
    assert chosen["chosen"].tolist() == [True, False, False, False] and chosen["k"].iloc[0] == table["k"].iloc[0]
    profile = segments.segment_profile_standardized(spark, small_dir).toPandas()
    assert profile["rows"].sum() == len(table) and np.allclose(np.sum(profile["z"].tolist(), axis=0), 0, atol=1e-9)
    main = segments.customer_main_cluster(spark, small_dir).toPandas()
    modes = table.groupby(["customer_id", "customer_name"])["cluster"].agg(lambda c: c.mode().min())
    assert main.set_index(["customer_id", "customer_name"])["main_cluster"].sort_index().tolist() == modes.sort_index().tolist()


def test_member_lists_agree_with_the_clusters(spark, small_dir):
    lists = sku_clusters.sku_cluster_member_lists(spark, small_dir).toPandas()
    clusters = sku_clusters.sku_clustering(spark, small_dir).toPandas().groupby(["upload_id", "cluster"])["sku_id"].agg(sorted)
    assert {(r.upload_id, r.cluster): list(r.sku_ids) for r in lists.itertuples()} == clusters.to_dict()
    assert all(len(r.sku_ids) == len(r.sku_names) == r.member_count for r in lists.itertuples())


def test_a_large_group_is_clustered_over_the_cluster(spark):
    pick = np.random.default_rng(0)
    rows = [(g, k, [float(v) for v in pick.normal(9 * (k % 3), 1, 2)]) for g, n in (("big", 300), (None, 90)) for k in range(n)]
    points = spark.createDataFrame(rows, "g string, id long, x array<double>")
    found = {}
    for limit in (100, 1000):
        labels, centres, costs = kmeans_groups(points, ["g"], "id", "x", [3], restarts=3, task_rows=limit)
        big = labels.filter("g = 'big'").toPandas()
        assert big.groupby(big["id"] % 3)["cluster"].nunique().tolist() == [1, 1, 1] and len(big) == 300
        found[limit] = costs.filter("g = 'big'").first()["inertia"]
    assert found[100] == pytest.approx(found[1000], rel=1e-9)


def test_several_labelings_share_one_pass(spark):
    pick = np.random.default_rng(1)
    x, one, two = pick.normal(size=(70, 3)), pick.integers(0, 3, 70), np.r_[0, np.ones(69, int)]
    points = spark.createDataFrame([(k, x[k].tolist(), int(one[k]), int(two[k]), "only") for k in range(70)], "id int, x array<double>, one int, two int, same string")
    got = {r["labeling"]: r["silhouette"] for r in silhouettes(points.withColumn("g", F.lit(1)), ["g"], "id", ["one", "two", "same"], "x", block_size=20).collect()}
    distance = np.linalg.norm(x[:, None] - x, axis=2)
    for j, labels in enumerate((one, two)):
        scores = []
        for k in range(70):
            mine = labels == labels[k]
            a = distance[k, mine].sum() / max(1, mine.sum() - 1)
            b = min(distance[k, labels == other].mean() for other in set(labels) - {labels[k]})
            scores.append((b - a) / max(a, b) if mine.sum() > 1 else 0)
        assert got[j] == pytest.approx(np.mean(scores), abs=1e-7)
    assert got[2] is None


def test_all_starts_of_a_large_group_move_on_together(spark):
    """Jobs must not add up over the starts and the numbers of clusters tried."""
    rng = np.random.default_rng(4)
    points = spark.createDataFrame([(1, str(i), rng.normal(size=2).tolist()) for i in range(300)], "g int, id string, x array<double>")
    spark.sparkContext.setJobGroup("many starts", "k-means")
    labels, _, _ = kmeans_groups(points, ["g"], "id", "x", [2, 3, 4], restarts=10, task_rows=100)
    found = len(spark.sparkContext.statusTracker().getJobIdsForGroup("many starts"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert labels.count() == 900
    assert found < 150
