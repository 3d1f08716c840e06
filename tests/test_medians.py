"""Exact medians against NumPy's, on made-up columns."""

import numpy as np
import pytest

from depotlens.operators.medians import column_medians


@pytest.mark.parametrize("in_order", [5, 100_000])
@pytest.mark.parametrize("rows", [1, 2, 4001, 30_000])
def test_medians_equal_those_of_sorted_values(spark, rows, in_order):
    pick = np.random.default_rng(rows)
    columns = {"even": pick.normal(0, 1e6, rows), "ties": pick.integers(0, 2, rows).astype(float), "tail": np.exp(pick.normal(0, 9, rows)),
               "holes": np.where(pick.random(rows) < 0.3, np.nan, pick.integers(-9, 9, rows)), "none": np.full(rows, np.nan)}
    table = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())],
                                  ", ".join(f"`{c}` double" for c in columns))
    got = column_medians(table, list(columns), in_order)
    for name, values in columns.items():
        values = values[~np.isnan(values)]
        assert got[name] == (pytest.approx(np.median(values), rel=1e-12) if len(values) else None), name


def test_no_rows_and_no_columns(spark):
    assert column_medians(spark.createDataFrame([], "a double"), ["a"]) == {"a": None} and column_medians(spark.range(3), []) == {}
