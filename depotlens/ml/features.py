"""Model inputs fitted on training rows: fill values, one-hot vocabularies and the assembled vector.

Fill values are SQL aggregates over the training rows (exact medians, most frequent values
with ties to the smallest); only these few numbers and category lists reach the driver.
Encoded inputs carry readable names: the numeric column name, or 'column=value' for a
one-hot slot.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.medians import column_medians

MISSING = "missing"


@dataclass
class FeatureSpec:
    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)
    drop_first: bool = False
    null_category: str | None = None
    scale: dict[str, tuple[float, float]] | None = None

    @property
    def names(self) -> list[str]:
        out = list(self.numeric)
        for c in self.categorical:
            values = self.vocab.get(c, [])
            out += [f"{c}={v}" for v in (values[1:] if self.drop_first else values)]
        return out

    def filled(self, c: str) -> Column:
        x = F.col(c)
        if c in self.numeric:
            x = F.coalesce(x.cast("double"), F.lit(self.medians.get(c)).cast("double"))
            if self.scale and c in self.scale:
                mean, sd = self.scale[c]
                x = F.lit(0.0) if not sd else (x - F.lit(mean)) / F.lit(sd)
            return x
        if self.null_category is not None:
            return F.coalesce(x, F.lit(self.null_category))
        return F.coalesce(x, F.lit(self.modes.get(c)))

    def columns(self) -> list[Column]:
        cols = [F.coalesce(self.filled(c), F.lit(0.0)).alias(f"_x{i}") for i, c in enumerate(self.numeric)]
        k = len(cols)
        for c in self.categorical:
            values = self.vocab.get(c, [])
            for v in (values[1:] if self.drop_first else values):
                cols.append(F.coalesce((self.filled(c) == F.lit(v)).cast("double"), F.lit(0.0)).alias(f"_x{k}"))
                k += 1
        return cols

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        cols = self.columns()
        names = [f"_x{i}" for i in range(len(cols))]
        staged = df.select("*", *cols)
        vec = VectorAssembler(inputCols=names, outputCol=out, handleInvalid="keep").transform(staged)
        return vec.drop(*names)


def fit_feature_spec(train: DataFrame, numeric: list[str], categorical: list[str], drop_first: bool = False,
                     impute: bool = True, null_category: str | None = None, standardize: bool = False) -> FeatureSpec:
    """Fit fill values and sorted category vocabularies on training rows."""
    spec = FeatureSpec(list(numeric), list(categorical), drop_first=drop_first, null_category=null_category)
    if numeric and impute:
        spec.medians = column_medians(train, numeric)
    if categorical:
        entries = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in categorical]
        long = train.select(F.explode(F.array(*entries)).alias("e")).select("e.feature", "e.value")
        if null_category is None:
            counts = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
            modes = counts.groupBy("feature").agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("m"))
            spec.modes = {r["feature"]: r["m"] for r in modes.collect()}
            present = long.filter(F.col("value").isNotNull())
        else:
            present = long.withColumn("value", F.coalesce(F.col("value"), F.lit(null_category)))
        vocab = present.groupBy("feature").agg(F.sort_array(F.collect_set("value")).alias("v")).collect()
        spec.vocab = {r["feature"]: list(r["v"]) for r in vocab}
        for c in categorical:
            spec.vocab.setdefault(c, [])
    if standardize and numeric:
        filled = train.select(*[spec.filled(c).alias(c) for c in numeric])
        stats = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                           *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).first()
        spec.scale = {c: (stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0) for c in numeric}
    return spec
