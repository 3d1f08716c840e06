"""K-means for many independent groups at once (one clustering per warehouse sheet, say).

A group of up to `task_rows` rows is clustered whole inside one task, for every k and every start, so a table of many sheets takes a
single shuffle.  A larger group stays spread over the cluster, where every k and every start move on together: a step of all of them is
one short job that adds up the points of each cluster.  Both run Lloyd's algorithm until the centres stand still and keep the start with
the lowest within-cluster sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, ship_package, spread

TASK_ROWS = 20_000
ROWS_AT_ONCE = 8192
MIX, MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _spread_start(points: np.ndarray, k: int, pick: np.random.Generator) -> np.ndarray:
    """k starting centres, each drawn with a chance that grows with its squared distance from those before (k-means++)."""
    centres = points[[pick.integers(len(points))]]
    while len(centres) < k:
        nearest = squared_distances(points, centres).min(axis=1)
        if not nearest.any():  # fewer distinct points than k
            break
        centres = np.vstack([centres, points[pick.choice(len(points), p=nearest / nearest.sum())]])
    return centres


def lloyd(points: np.ndarray, centres: np.ndarray, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Each point's cluster and squared distance once no point changes clusters.  An emptied cluster restarts at the farthest point."""
    label = None
    for _ in range(max_iter):
        distances = squared_distances(points, centres)
        fresh = distances.argmin(axis=1)
        if label is not None and (fresh == label).all():
            break
        label = fresh
        sizes = np.bincount(label, minlength=len(centres))
        sums = np.stack([np.bincount(label, weights=column, minlength=len(centres)) for column in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if (sizes == 0).any():
            own = distances[np.arange(len(points)), label]
            centres[np.flatnonzero(sizes == 0)[0]] = points[own.argmax()]
            label = None
    return fresh, distances[np.arange(len(points)), fresh]


def best_clustering(points: np.ndarray, k: int, restarts: int, max_iter: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and squared distance of every point in the best of `restarts` runs."""
    runs = [lloyd(points, _spread_start(points, k, np.random.default_rng([seed, k, r])), max_iter) for r in range(restarts)]
    return min(runs, key=lambda run: run[1].sum())


def _within_tasks(points: DataFrame, group: list[str], ks: Sequence[int], restarts: int, max_iter: int, seed: int) -> DataFrame:
    def cluster(table: pa.Table) -> pa.Table:
        table = table.sort_by("_id")  # so that the result does not depend on how rows arrive
        x = np.array(table["x"].to_pylist(), float)
        parts = []
        for k in ks:
            label, distance = best_clustering(x, k, restarts, max_iter, seed)
            parts.append(table.drop(["x"]).append_column("k", pa.array(np.full(len(x), k, np.int32)))
                         .append_column("cluster", pa.array(label.astype(np.int32) + 1)).append_column("d", pa.array(distance)))
        return pa.concat_tables(parts)

    kinds = dict(points.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in points.columns if c != "x") + ", k int, cluster int, d double"
    return spread(points, *group).groupBy(*group).applyInArrow(cluster, schema)


def _race(keys: np.ndarray, number: int) -> np.ndarray:
    """A waiting time for each point, by its key alone.  Divided by weights, the shortest one draws a point with a chance by its weight."""
    mixed = (keys.view(np.uint64) ^ np.uint64(number)) * MIX
    mixed = (mixed ^ mixed >> np.uint64(32)) * MIX_2
    return -np.log(((mixed ^ mixed >> np.uint64(29)) >> np.uint64(11)).astype(float) / 2.0 ** 53 + 2.0 ** -54)


def _spread_starts(blocks: RDD, runs: list[tuple[int, int]], seed: int) -> list[np.ndarray]:
    """The starting centres of all runs (k, start), drawn as in `_spread_start`: one job draws the next centre of each run."""
    starts: list[np.ndarray] = [None] * len(runs)
    for step in range(max(k for k, _ in runs)):
        wanted = [i for i, (k, _) in enumerate(runs) if k > step and (step == 0 or len(starts[i]) == step)]

        def draw(found: Iterable, starts=starts, step=step, wanted=wanted) -> Iterator[list[tuple[float, np.ndarray]]]:
            for keys, x in found:
                best = []
                for i in wanted:
                    weight = squared_distances(x, starts[i]).min(axis=1) if step else np.ones(len(x))
                    wait = np.where(weight > 0, _race(keys, seed * 1_000_003 + runs[i][0] * 10_007 + runs[i][1] * 101 + step) / np.where(weight > 0, weight, 1), np.inf)
                    best.append((wait.min(), x[wait.argmin()]))
                yield best

        for i, drawn in zip(wanted, zip(*blocks.mapPartitions(draw).collect())):
            wait, point = min(drawn, key=lambda d: d[0])
            if np.isfinite(wait):  # otherwise there are fewer distinct points than k
                starts[i] = point[None, :] if step == 0 else np.vstack([starts[i], point])
    return starts


def _cluster_sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each cluster: points, their coordinate sums, and the squared distances to the centre."""
    out = np.zeros((len(centres), x.shape[1] + 2))
    for at in range(0, len(x), ROWS_AT_ONCE):
        part = x[at:at + ROWS_AT_ONCE]
        distances = squared_distances(part, centres)
        member = np.zeros_like(distances)
        member[np.arange(len(part)), distances.argmin(axis=1)] = 1
        out += member.T @ np.column_stack([np.ones(len(part)), part, distances.min(axis=1)])
    return out


def _over_cluster(points: DataFrame, ks: Sequence[int], restarts: int, max_iter: int, seed: int) -> DataFrame:
    """The same for the rows of one large group."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"keys": [batch.column(0).to_numpy().tobytes()], "x": [batch.column(1).flatten().to_numpy().tobytes()],
                                              "n": [len(batch)]})

    def joined(found: Iterable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = [r for r in found if r["n"]]
        if rows:
            keys = np.concatenate([np.frombuffer(r["keys"], np.int64) for r in rows])
            yield keys, np.concatenate([np.frombuffer(r["x"], float) for r in rows]).reshape(len(keys), -1)

    parallel = points.sparkSession.sparkContext.defaultParallelism
    packed = points.select(F.xxhash64("_id"), "x").repartition(parallel).mapInArrow(pack, "keys binary, x binary, n long")
    blocks = packed.rdd.mapPartitions(joined).persist(StorageLevel.MEMORY_AND_DISK)
    runs = [(k, r) for k in ks for r in range(restarts)]
    centres, costs, moving = _spread_starts(blocks, runs, seed), [np.inf] * len(runs), list(range(len(runs)))
    for _ in range(max_iter):
        def partial(found: Iterable, now=[centres[i] for i in moving]) -> Iterator[list[np.ndarray]]:
            for _, x in found:
                yield [_cluster_sums(x, c) for c in now]

        still = []
        for i, parts in zip(moving, zip(*blocks.mapPartitions(partial).collect())):
            total = np.sum(parts, axis=0)
            costs[i] = total[:, -1].sum()
            fresh = np.where(total[:, :1] > 0, total[:, 1:-1] / np.maximum(total[:, :1], 1), centres[i])
            if not np.allclose(fresh, centres[i], rtol=0, atol=1e-12):
                still.append(i)
            centres[i] = fresh
        moving = still
        if not moving:
            break
    blocks.unpersist()
    best = [centres[min((i for i, run in enumerate(runs) if run[0] == k), key=lambda i: costs[i])] for k in ks]

    @F.pandas_udf("array<struct<k int, cluster int, d double>>")
    def nearest(xs: pd.Series) -> pd.Series:
        x = np.array(xs.tolist(), float).reshape(len(xs), -1)
        found = [squared_distances(x, c) for c in best] if len(x) else []
        return pd.Series([[{"k": k, "cluster": int(d[row].argmin()) + 1, "d": float(d[row].min())} for k, d in zip(ks, found)] for row in range(len(x))], dtype=object)

    return points.withColumn("_near", F.explode(nearest("x"))).select(*[c for c in points.columns if c != "x"], "_near.k", "_near.cluster", "_near.d")


def kmeans_groups(points: DataFrame, group: Sequence[str], id_col: str, features: str, ks: Sequence[int],
                  restarts: int = 10, max_iter: int = 300, seed: int = 42, task_rows: int = TASK_ROWS):
    """Cluster `features` (array<double>) within each group for every k in `ks`, best of `restarts` starts.

    Returns (assignments, centroids, costs):
      assignments: group cols, id_col, k, cluster (1..k, arbitrary order), d (squared distance)
      centroids:   group cols, k, cluster, c (array), size
      costs:       group cols, k, inertia (within-cluster sum of squares of the best start)

    A group with fewer distinct points than k gets that many clusters; an empty table gives empty results."""
    spark, group = points.sparkSession, list(group)
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    pts = points.select(*group, F.col(id_col).alias("_id"), F.col(features).alias("x")).checkpoint()
    sizes = pts.groupBy(*group).count()
    large = [r.asDict() for r in sizes.filter(F.col("count") > task_rows).drop("count").collect()]
    same = lambda row: reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in row.items()])
    small = pts.filter(~reduce(lambda a, b: a | b, map(same, large))) if large else pts
    parts = [_within_tasks(small, group, ks, restarts, max_iter, seed)]
    for row in large:
        parts.append(_over_cluster(pts.filter(same(row)), ks, restarts, max_iter, seed))
    labelled = reduce(DataFrame.unionByName, parts).checkpoint()
    dim = len((pts.select("x").first() or [[]])[0])
    centroids = (labelled.join(pts, [*group, "_id"]).groupBy(*group, "k", "cluster")
                 .agg(F.array(*[F.avg(F.col("x")[i]) for i in range(dim)]).alias("c"), F.count("*").alias("size")))
    assignments = labelled.select(*group, F.col("_id").alias(id_col), "k", "cluster", "d")
    return assignments, centroids, labelled.groupBy(*group, "k").agg(F.sum("d").alias("inertia"))
