"""Linear least squares with an intercept, determined also where inputs depend on each other.

With exactly dependent inputs, such as a full set of 0/1 columns per category, many coefficients fit equally well.  This takes the
smallest ones by sum of squares, as NumPy's lstsq does on centred inputs.  MLlib sums means, deviations and correlations over the cluster;
only these matrices, as wide as the inputs, reach the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Directions with less than this share of the strongest one's variance count as dependent.
DEPENDENT = 1e-10


@dataclass
class LinearFit:
    coefficients: np.ndarray
    intercept: float

    def predicted(self, features: Column) -> Column:
        weights = F.array(*[F.lit(float(w)) for w in self.coefficients])
        return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(float(self.intercept)), lambda total, part: total + part)


def fit_least_squares(rows: DataFrame, features: Column, label: Column) -> LinearFit:
    """Fit the label on an array of numbers, neither with nulls.  One row gives its label as the intercept and coefficients of 0;
    no rows give neither coefficients nor, later, predictions."""
    data = rows.select(array_to_vector(F.concat(features, F.array(label.cast("double")))).alias("all")).persist()
    found = data.groupBy(F.lit("all rows")).agg(Summarizer.metrics("count", "mean", "std").summary(F.col("all")).alias("s")).first()
    if found is None or found["s"]["count"] < 2:
        data.unpersist()
        mean = found["s"]["mean"].toArray() if found else np.zeros(1)
        return LinearFit(np.zeros(len(mean) - 1), float(mean[-1]))
    # Constant columns correlate with nothing.
    related = np.nan_to_num(Correlation.corr(data, "all").first()[0].toArray())
    data.unpersist()
    mean, deviation = found["s"]["mean"].toArray(), found["s"]["std"].toArray()
    unit = np.where(deviation > 0, deviation, 1.0)
    strength, directions = np.linalg.eigh(related[:-1, :-1])
    kept = strength > DEPENDENT * strength.max()
    scaled = directions[:, kept] @ ((directions[:, kept].T @ related[:-1, -1]) / strength[kept])
    coefficients = scaled * deviation[-1] / unit[:-1]
    # What may be added without changing any prediction is taken out, in the inputs' own units.
    free, _ = np.linalg.qr(directions[:, ~kept] / unit[:-1, None])
    coefficients = coefficients - free @ (free.T @ coefficients)
    return LinearFit(coefficients, float(mean[-1] - coefficients @ mean[:-1]))
