"""The current SKU master: one row per warehouse and SKU, from the newest sheet that lists it.

"Newest" is by as-of date, then landing time, then upload id, so a sheet that arrives late
never replaces a newer one.  Merging is a max over that order per key, which is associative
and idempotent: merging uploads in any batches, or merging a batch twice, gives the same master.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.published import publish_tables, published_tables, read_published, shared_folder
from .sku_sheets import sku_lines

MASTER_COLUMNS = ["warehouse_id", "sku_id", "upload_id", "as_of_date", "loaded_at", "daily_boxes", "daily_picks",
                  "stock_boxes", "boxes_per_pallet", "distance_m"]


def _order():
    return F.struct("as_of_date", "loaded_at", "upload_id")


def merge_lines(lines: DataFrame) -> DataFrame:
    """Newest line per (warehouse_id, sku_id); a partial aggregate, so one busy warehouse is split map-side."""
    payload = F.struct(*[F.col(c) for c in MASTER_COLUMNS if c not in ("warehouse_id", "sku_id")])
    return (lines.groupBy("warehouse_id", "sku_id").agg(F.max_by(payload, _order()).alias("_p"))
            .select("warehouse_id", "sku_id", "_p.*"))


def with_latest_flag(master: DataFrame) -> DataFrame:
    """in_latest_sheet: the row comes from its warehouse's newest upload (whose lines all win their keys)."""
    newest = master.groupBy("warehouse_id").agg(F.max(_order()).alias("_newest"))
    return (master.join(newest, "warehouse_id")
            .withColumn("in_latest_sheet", _order() == F.col("_newest")).drop("_newest"))


def merge_into(master: DataFrame | None, batch_lines: DataFrame) -> DataFrame:
    rows = batch_lines.select(*MASTER_COLUMNS)
    if master is not None:
        rows = master.select(*MASTER_COLUMNS).unionByName(rows)
    return merge_lines(rows)


def upsert_sku_master(spark: SparkSession, batch_lines: DataFrame, root: str) -> DataFrame:
    """Merge cleaned sheet lines into the master kept at `root`; merging a batch again leaves the same rows."""
    master = read_published(spark, root, "sku_master") if published_tables(spark, root) else None
    publish_tables(spark, root, {"sku_master": lambda: merge_into(master, batch_lines)})
    return with_latest_flag(read_published(spark, root, "sku_master"))


def sku_master_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge every uploaded sheet into the SKU master kept at `root`, and return it.  Without a root, a new master begins."""
    lines = sku_lines(spark, base_dir, keep=("loaded_at",))
    return upsert_sku_master(spark, lines, root or shared_folder(spark, f"sku-master-{uuid.uuid4().hex}")).select(
        "warehouse_id", "sku_id", "upload_id", "as_of_date", "daily_boxes", "daily_picks", "stock_boxes",
        "boxes_per_pallet", "distance_m", "in_latest_sheet")
