"""Whitened leading components of embeddings: what tells vectors apart most, on axes of equal variance.

Vectors are put on a grid of whole numbers first, so that counts and sums are exact.  The model is fitted on every distinct
vector once: Spark sums the covariance, and contour integration finds its leading eigenvectors.  Only sums by dimension and the
covariance itself reach the driver; their size is set by the number of dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import stored, utf8
from depotlens.llm.contour_eigen import leading_eigenpairs
from depotlens.session import ship_package

LARGEST = 2.0 ** 62
LEAST_SHARE = 1e-13  # of the largest eigenvalue; below, a component is rounding noise


class Whitening(NamedTuple):
    """n and sums: of the fitted vectors.  axes: one column per component, already divided by its standard deviation."""
    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.sums)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean.  The mean's whole part goes first, so that large offsets cost no digits."""
    whole = sums // n
    return (vectors - whole) - (sums - whole * n) / n


def grid_vectors(rows: DataFrame, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """id and x: floor(scale * entry) of each entry, as packed 64-bit integers.

    Rows go whose vector is null, empty, or holds a null, infinite or NaN entry.  Entries beyond 2^62 are held there."""
    ship_package(rows.sparkSession)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            flat = vectors.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False)
            sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            good = (sizes > 0) & (bad[ends] == bad[ends - sizes])
            x = np.floor(np.clip(np.where(np.isfinite(flat), flat, 0) * scale, -LARGEST, LARGEST)).astype("<i8")[np.repeat(good, sizes)]
            offsets = np.concatenate([[0], np.cumsum(sizes[good]) * 8])
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), int(good.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(x)])
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), packed.cast(pa.binary())], ["id", "x"])

    return rows.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")).mapInArrow(place, "id long, x binary")


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return utf8(column)[0].view("<i8").reshape(-1, dimensions)


def _product_sum(fitted: DataFrame, dimensions: int, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the products of each two of their centred coordinates along `axes`, divided by n."""
    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros((axes.shape[1],) * 2), TaskContext.get().partitionId()
        for batch in batches:
            moved = _centred(_matrix(batch.column(0), dimensions), n, sums) @ axes
            total += moved.T @ moved
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(np.full(len(total), part)), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["line", "part", "products"])

    def add(table: pa.Table) -> pa.Table:
        parts = table.sort_by("part")  # in the same order on every run
        return pa.table({"line": parts["line"][:1], "products": pa.array([np.sum(parts["products"].to_pylist(), axis=0)], pa.list_(pa.float64()))})

    lines = (fitted.select("x").mapInArrow(products, "line long, part long, products array<double>")
             .groupBy("line").applyInArrow(add, "line long, products array<double>").toPandas().sort_values("line"))
    return np.array(lines["products"].tolist()).reshape((axes.shape[1],) * 2) / n


def fit_whitening(grid: DataFrame, components: int = 4) -> tuple[Whitening, int]:
    """The model of a table of grid vectors, and their number of dimensions (0: there are none).

    Vectors of another length than most have no place in the covariance and are left out.  A component without variance is
    left out, too, so there may be fewer than asked for, or none."""
    fitted = stored(grid.select("x").distinct())
    lengths = fitted.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    if lengths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0), 0
    dimensions, n = lengths["bytes"] // 8, lengths["count"]
    fitted = fitted.filter(F.octet_length("x") == lengths["bytes"])

    def column_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimensions, np.int64)
        for batch in batches:
            total += _matrix(batch.column(0), dimensions).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(total)], ["dimension", "total"])

    totals = fitted.mapInArrow(column_sums, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    sums = totals.toPandas().sort_values("dimension")["total"].to_numpy(np.int64)
    covariance = _product_sum(fitted, dimensions, n, sums, np.eye(dimensions))
    values, vectors = leading_eigenpairs(covariance, components)
    real = values > LEAST_SHARE * max(values.max(initial=0), 0)
    axes = vectors[:, real] / np.sqrt(values[real])
    error = np.abs(_product_sum(fitted, dimensions, n, sums, axes) - np.eye(axes.shape[1])).max(initial=0) if real.any() else 0.0
    return Whitening(n, sums, axes, values[real] / np.trace(covariance) if real.any() else np.zeros(0), float(error)), dimensions


def whiten(rows: DataFrame, components: int = 4, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: its id, n, deviation, whitened, explained, identity_error.

    n counts the distinct vectors on the grid of `scale` steps a unit.  deviation is the exact sum of (n * x - sum of all x)^2
    over dimensions, or null beyond 64 bits.  whitened has the vector's place on each component; over the distinct vectors, each
    has mean 0 and variance 1, and no two go together.  explained has each component's share of the variance, and identity_error
    the largest deviation of the whitened covariance from the identity.

    A null or empty vector, one with a null, infinite or NaN entry, and one of another length than most has no row.  Repeated rows
    each have theirs, and count once in the fit.  Where all vectors are equal, whitened is empty."""
    grid = grid_vectors(rows, scale, id_col, vector_col)
    model, dimensions = fit_whitening(grid, components)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), dimensions)
            moved = x * np.int64(model.n) - model.sums  # whole numbers, right in their last 64 bits
            about = (model.centred(x) ** 2).sum(axis=1) * float(model.n) ** 2
            whitened = model.centred(x) @ model.axes
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((moved * moved).sum(axis=1), mask=about > 9e18),
                 pa.ListArray.from_arrays(offsets, pa.array(whitened.reshape(-1)))], ["id", "deviation", "whitened"])

    placed = grid.filter(F.octet_length("x") == 8 * dimensions) if dimensions else grid.limit(0)
    return (placed.mapInArrow(project, "id long, deviation long, whitened array<double>")
            .select(F.col("id").alias(id_col), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit([float(e) for e in model.explained]).cast("array<double>").alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
