"""Table access.  Every job takes a folder of Parquet tables and reads them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; NaN in floating columns becomes null on entry."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.when(F.isnan(field.name), F.lit(None).cast(field.dataType))
                        .otherwise(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_tables(tables: dict[str, DataFrame], path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a named set of result tables, one dataset per name under `path`."""
    for name, df in tables.items():
        df.write.format(fmt).mode(mode).save(f"{path.rstrip('/')}/{name}")
