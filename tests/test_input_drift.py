"""Drift of quote inputs against plain sums over all values, on random rows made up for the test."""

import numpy as np
import pandas as pd
import pytest

from depotlens.plans.input_drift import input_drift, quote_input_drift
from depotlens.plans.packages import CATEGORICAL_INPUTS, NUMERIC_INPUTS


def _table(pick, rows, high):
    numbers = {c: np.where(pick.random(rows) < 0.2, np.nan, pick.integers(-high, high, rows).astype(float)) for c in NUMERIC_INPUTS}
    texts = {c: [None if k == 0 else f"v{k}" for k in pick.integers(0, high, rows)] for c in CATEGORICAL_INPUTS}
    return pd.DataFrame({"month": [f"2024-0{k}" for k in pick.integers(1, 4, rows)], **numbers, **texts})


def test_drift_equals_sums_over_all_values(spark):
    pick = np.random.default_rng(8)
    requests, learned = _table(pick, 60, 7), _table(pick, 90, 5)
    requests.loc[requests["month"] == "2024-01", "weight_kg"] = np.nan
    got = {(r["month"], r["feature"]): r for r in input_drift(spark.createDataFrame(requests), spark.createDataFrame(learned)).collect()}
    assert len(got) == 20 * requests["month"].nunique()
    for (month, feature), row in got.items():
        every, known = requests.loc[requests["month"] == month, feature], learned[feature].dropna()
        asked = every.dropna()
        assert (row["requests"], row["missing"]) == (len(every), len(every) - len(asked))
        if not len(asked):
            assert row["drift"] is None and row["outside"] == 0
            continue
        values = set(asked) | set(known)
        if feature in NUMERIC_INPUTS:
            drift, outside = max(abs((asked <= v).mean() - (known <= v).mean()) for v in values), ((asked < known.min()) | (asked > known.max())).sum()
        else:
            drift, outside = sum(abs((asked == v).mean() - (known == v).mean()) for v in values) / 2, (~asked.isin(set(known))).sum()
        assert row["drift"] == pytest.approx(drift) and row["outside"] == outside, (month, feature)


def test_every_month_lists_every_input(spark, small_dir):
    months = quote_input_drift(spark, small_dir).groupBy("month").count().collect()
    assert months and {r["count"] for r in months} == {20}
