"""Principal components per group, and a map fitted on some rows that also places others.

Each group's population covariance matrix is one partial aggregate of centred products; only
the d x d matrices (one row per group) go through NumPy for the eigen-decomposition, and the
projection is a column expression joined back by group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package


def _eigen_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, row in pdf.iterrows():
        d = int(row["_d"])
        cov = np.array(row["_cov"], dtype=float).reshape(d, d)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        vals, vecs = vals[order], vecs[:, order]
        total = float(vals.sum())
        comps, ratios = [], []
        for j in range(2):
            v = vecs[:, j]
            if v[np.argmax(np.abs(v))] < 0:
                v = -v
            comps.append(v.tolist())
            ratios.append(float(vals[j] / total) if total > 0 else 0.0)
        out.append({"_key": row["_key"], "_pc1": comps[0], "_pc2": comps[1], "explained1": ratios[0],
                    "explained2": ratios[1]})
    return pd.DataFrame(out, columns=["_key", "_pc1", "_pc2", "explained1", "explained2"])


def pca2_by_group(df: DataFrame, group: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Add pc1, pc2 (projections of the centred features on the two leading components of the
    group's population covariance, each component's largest entry made positive), explained1, explained2."""
    spark = df.sparkSession
    ship_package(spark)
    group = list(group)
    d = len(features)
    means = df.groupBy(*group).agg(*[F.avg(f).alias(f"_mean_{f}") for f in features])
    centred = df.join(means, group).withColumns({f"_c_{f}": F.col(f) - F.col(f"_mean_{f}") for f in features})
    prods = [F.avg(F.col(f"_c_{a}") * F.col(f"_c_{b}")) for a in features for b in features]
    cov = (centred.groupBy(*group).agg(F.array(*prods).alias("_cov"))
           .withColumn("_key", F.to_json(F.struct(*group))).withColumn("_d", F.lit(d)))
    eig = cov.select("_key", "_cov", "_d").groupBy("_key").applyInPandas(
        _eigen_rows, "_key string, _pc1 array<double>, _pc2 array<double>, explained1 double, explained2 double")
    comps = cov.select(*group, "_key").join(eig, "_key").drop("_key")
    dot = lambda comp: sum((F.col(f"_c_{f}") * F.col(comp)[i] for i, f in enumerate(features)), F.lit(0.0))
    out = centred.join(comps, group).withColumn("pc1", dot("_pc1")).withColumn("pc2", dot("_pc2"))
    return out.drop("_pc1", "_pc2", *[f"_mean_{f}" for f in features], *[f"_c_{f}" for f in features])


@dataclass
class Axes:
    means: list[float]
    components: list[list[float]]

    def placed(self, features: Column) -> list[Column]:
        """pc1 and pc2 of an array of numbers."""
        centred = F.zip_with(features, F.array(*map(F.lit, self.means)), lambda x, m: x - m)
        return [F.aggregate(F.zip_with(centred, F.array(*map(F.lit, c)), lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)
                .alias(f"pc{i}") for i, c in enumerate(self.components, 1)]


def fit_axes(rows: DataFrame, features: Column) -> Axes:
    """The first two principal components of an array of numbers, each with its largest entry positive; zeros with fewer than two rows."""
    data = rows.select(array_to_vector(features).alias("x")).persist()
    found = data.groupBy(F.lit("all rows")).agg(Summarizer.metrics("count", "mean").summary(F.col("x")).alias("s")).first()
    means = found["s"]["mean"].toArray() if found else np.zeros(0)
    components = np.zeros((2, len(means)))
    if found and found["s"]["count"] > 1:
        components = PCA(k=2, inputCol="x", outputCol="pc").fit(data).pc.toArray().T
        components = components * np.where(np.take_along_axis(components, np.abs(components).argmax(1)[:, None], 1) < 0, -1.0, 1.0)
    data.unpersist()
    return Axes(means.tolist(), components.tolist())
