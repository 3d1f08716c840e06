"""Mean Euclidean silhouette per group, for one or several labelings, without emitting point pairs as rows.

Points of a group are packed into hash blocks of about `block_size` rows.  Each pair of blocks meets in one task, which works out
their distances once and sums them per point and cluster, in both directions and for every labeling.  A task holds at most two
blocks however large the group is.  The sums leave it packed, and are added up for a few points at a time.  The result is the exact
silhouette; the work is quadratic in the group size, spread over its pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, spread

ROWS_AT_ONCE = 256
POINTS_ADDED_UP = 1024
_BLOCK = "_g string, _b int, _nb int, x binary, codes binary, widths array<int>"
_SUMS = "_g string, _b int, part int, codes binary, widths array<int>, s binary, n binary"


def _packed(table: pa.Table) -> pa.Table:
    """A block as one row.  Clusters are numbered through all labelings, `widths` of them in each."""
    table = table.sort_by("_id")
    first, widths = {name: table[name][:1] for name in ("_g", "_b", "_nb")}, table["widths"][0].as_py()
    starts = np.concatenate([[0], np.cumsum(widths)[:-1]])
    codes = np.array(table["codes"].to_pylist(), np.int32) + starts.astype(np.int32)
    return pa.table({**first, "x": [np.array(table["x"].to_pylist(), float).tobytes()], "codes": [codes.tobytes()],
                     "widths": pa.array([widths], pa.list_(pa.int32()))})


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points, their cluster codes, and a 0/1 column per cluster."""
    codes = np.frombuffer(row["codes"], np.int32).reshape(-1, len(row["widths"]))
    member = np.zeros((len(codes), sum(row["widths"])))
    np.put_along_axis(member, codes, 1.0, axis=1)
    return np.frombuffer(row["x"], float).reshape(len(codes), -1), codes, member


def _distance_sums(table: pa.Table) -> pa.Table:
    """Sums of distances between the points of two blocks (or within one), per point and cluster of the other side."""
    rows, found = table.to_pylist(), []
    if len(rows) == 2 or rows[0]["_lo"] == rows[0]["_hi"]:
        (x, codes, member), (y, other_codes, other) = _unpacked(rows[0]), _unpacked(rows[-1])
        sums, back = np.empty((len(x), other.shape[1])), np.zeros((len(y), member.shape[1]))
        squares, other_squares = (x * x).sum(axis=1), (y * y).sum(axis=1)
        for at in range(0, len(x), ROWS_AT_ONCE):
            part = slice(at, at + ROWS_AT_ONCE)
            distance = x[part] @ (-2 * y.T)
            distance += squares[part, None]
            distance += other_squares
            np.sqrt(np.maximum(distance, 0, out=distance), out=distance)
            sums[part] = distance @ other
            if len(rows) == 2:
                back += distance.T @ member[part]
        sides = [(rows[0], codes, sums, other)] + [(rows[-1], other_codes, back, member)] * (len(rows) == 2)
        found = [{"_g": row["_g"], "_b": row["_b"], "part": k, "codes": own[at:at + POINTS_ADDED_UP].tobytes(), "widths": row["widths"],
                  "s": total[at:at + POINTS_ADDED_UP].tobytes(), "n": across.sum(axis=0).tobytes()}
                 for row, own, total, across in sides for k, at in enumerate(range(0, len(own), POINTS_ADDED_UP))]
    kinds = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    return pa.Table.from_pylist(found, pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _SUMS.split(", "))]))


def _silhouette_sums(table: pa.Table) -> pa.Table:
    """Sum of the silhouettes of some points, for every labeling."""
    widths = table["widths"][0].as_py()
    codes = np.frombuffer(table["codes"][0].as_py(), np.int32).reshape(-1, len(widths))
    s = sum(np.frombuffer(part, float) for part in table["s"].to_pylist()).reshape(len(codes), -1)
    n = sum(np.frombuffer(part, float) for part in table["n"].to_pylist())
    totals, row = [], np.arange(len(codes))
    for own, end, width in zip(codes.T, np.cumsum(widths), widths):
        a = s[row, own] / np.maximum(n[own] - 1, 1)
        means = s / np.maximum(n, 1)
        means[row, own] = np.inf
        b = means[:, end - width:end].min(axis=1)
        most = np.maximum(a, b)
        totals.append(float(np.where((n[own] > 1) & np.isfinite(b) & (most > 0), (b - a) / np.where(most > 0, most, 1), 0.0)[np.isfinite(b)].sum()))
    return pa.table({"_g": [table["_g"][0].as_py()] * len(widths), "labeling": pa.array(range(len(widths)), pa.int32()), "s": totals})


def silhouettes(points: DataFrame, group: Sequence[str], id_col: str, label_cols: Sequence[str], features: str,
                block_size: int = 16_384, seed: int = 42) -> DataFrame:
    """Per group and labeling (its position in `label_cols`): points, distinct labels and the mean silhouette (null with fewer than two).

    s = (b - a) / max(a, b) per point, 0 when the point is alone in its cluster or max(a, b) is 0.  No label may be null."""
    ship_package(points.sparkSession)
    group = list(group)
    key = F.to_json(F.struct(*group)) if group else F.lit("all")
    pts = points.select(*group, key.alias("_g"), F.col(id_col).cast("string").alias("_id"),
                        F.array(*[F.col(c).cast("string") for c in label_cols]).alias("labels"), F.col(features).alias("x"))
    sizes = pts.groupBy("_g").agg(F.count("*").alias("_n"), F.array(*[F.sort_array(F.collect_set(F.col("labels")[j])) for j in range(len(label_cols))]).alias("_labels"))
    sizes = sizes.withColumn("widths", F.transform("_labels", F.size))
    coded = F.array(*[F.array_position(F.col("_labels")[j], F.col("labels")[j]).cast("int") - 1 for j in range(len(label_cols))])
    dealt = (pts.join(sizes, "_g").withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / block_size)).cast("int"))
             .select("_g", F.pmod(F.xxhash64(F.lit(seed), "_id"), F.col("_nb")).cast("int").alias("_b"), "_nb", "_id", coded.alias("codes"), "x", "widths"))
    blocks = spread(dealt, "_g", "_b").groupBy("_g", "_b").applyInArrow(_packed, _BLOCK)
    met = (blocks.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
           .select("*", F.least("_b", "_with").alias("_lo"), F.greatest("_b", "_with").alias("_hi")).drop("_with"))
    sums = spread(met, "_g", "_lo", "_hi").groupBy("_g", "_lo", "_hi").applyInArrow(_distance_sums, _SUMS)
    each = sums.groupBy("_g", "_b", "part").applyInArrow(_silhouette_sums, "_g string, labeling int, s double")
    total = each.groupBy("_g", "labeling").agg(F.sum("s").alias("_s"))
    keys = pts.select(*group, "_g").dropDuplicates(["_g"]).join(sizes, "_g").select("*", F.posexplode("widths").alias("labeling", "clusters"))
    return (keys.join(total, ["_g", "labeling"], "left")
            .select(*group, "labeling", F.col("_n").alias("skus"), F.col("clusters").cast("long").alias("clusters"),
                    F.when(F.col("clusters") >= 2, F.col("_s") / F.col("_n")).alias("silhouette")))


def silhouette_by_group(points: DataFrame, group: Sequence[str], id_col: str, label_col: str, features: str,
                        block_size: int = 16_384, seed: int = 42) -> DataFrame:
    """The same for a single labeling."""
    return silhouettes(points, group, id_col, [label_col], features, block_size, seed).drop("labeling")
