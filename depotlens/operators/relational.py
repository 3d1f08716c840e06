"""Generic relational helpers: domain completion, value counts, grouped mode, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import round_half_even


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fail once, listing every missing column."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def domain_table(spark: SparkSession, column: str, values: Sequence, order_name: str | None = None) -> DataFrame:
    """A small literal table of listed values with their 1-based position."""
    rows = [(v, i + 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{column} string, {order_name or '_order'} int")


def share_pct(count_col: str, total_col: str, digits: int = 2):
    return F.when(F.col(total_col) == 0, F.lit(0.0)).otherwise(
        round_half_even(F.lit(100.0) * F.col(count_col) / F.col(total_col), digits))


def grouped_counts_with_pct(df: DataFrame, by: Sequence[str], column: str, count_name: str = "sku_count") -> DataFrame:
    """Count per (by, column) value, with the percentage of the `by` group's rows, 2 decimals half-even."""
    counts = df.groupBy(*by, column).agg(F.count(F.lit(1)).alias(count_name))
    totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(totals, list(by))
            .withColumn("pct", share_pct(count_name, "_total"))
            .drop("_total"))
