"""Models that place or score rows which they were not fitted on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotlens.ml.least_squares import fit_least_squares


@pytest.mark.parametrize("partitions", [1, 5])
def test_dependent_inputs_get_the_smallest_coefficients(spark, partitions):
    rng = np.random.default_rng(4)
    kind = rng.integers(0, 3, 80)
    x = np.column_stack([rng.normal(5, 3, 80), rng.normal(0, 1, 80), np.full(80, 7.0), kind == 0, kind == 1, kind == 2]).astype(float)
    x = np.column_stack([x, 30 * x[:, 0]])
    y = x[:, 0] * 2 - x[:, 1] + kind + rng.normal(0, 0.1, 80)
    df = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "x array<double>, y double").repartition(partitions)
    fit = fit_least_squares(df, F.col("x"), F.col("y"))
    expected = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-12)[0]
    assert np.allclose(fit.coefficients, expected, atol=1e-8)
    errors = df.select(fit.predicted(F.col("x")).alias("p"), "y").toPandas()
    assert np.isclose(((errors["p"] - errors["y"]) ** 2).sum(), ((y - y.mean() - (x - x.mean(0)) @ expected) ** 2).sum())


def test_too_few_rows_fit_the_mean(spark):
    one = spark.createDataFrame([([1.0, 2.0], 5.0)], "x array<double>, y double")
    assert fit_least_squares(one, F.col("x"), F.col("y")).intercept == 5.0
    assert fit_least_squares(one.limit(0), F.col("x"), F.col("y")).intercept == 0.0
