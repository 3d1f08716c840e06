"""What a warehouse acts on: its current work list, and how steady each SKU's ABC class has been.

Both are kept as published tables.  "Newest" is by as-of date, then landing time, then upload id, so sheets may arrive in any order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import rank_within
from ..session import ensure_checkpoint_dir
from ..sources.published import publish_tables, published_tables, read_published, shared_folder
from .inventory import _PLACEMENT_SQL, ANOMALY_RULE_TAGS_SQL, STOCK_POLICY_SQL, formula_demand, with_indicators, with_pallet_placement, with_rule_tags, with_stock_policy
from .sku_sheets import sku_lines, with_inventory_defaults
from .slotting import ABC_SLOTTING_SQL, slot_skus

SKU_KEY = ["upload_id", "sku_id"]


def work_list(lines: DataFrame) -> DataFrame:
    """SKUs of each warehouse's newest sheet to move nearer, to give more or fewer pallets, or to check, numbered by urgency.

    Only newest sheets are analysed.  `lines` are cleaned SKU lines with loaded_at."""
    ensure_checkpoint_dir(lines.sparkSession)
    newest = lines.groupBy("warehouse_id").agg(F.max(F.struct("as_of_date", "loaded_at", "upload_id")).alias("n")).select("warehouse_id", "n.upload_id")
    current = lines.join(newest.select("upload_id").distinct(), "upload_id", "left_semi").checkpoint()
    planned = with_stock_policy(with_inventory_defaults(current), formula_demand())
    slots = slot_skus(current).filter("move").select(*SKU_KEY, "target_m", "saved")
    moves = with_pallet_placement(planned).select(*SKU_KEY, "move_reason")
    found = (with_rule_tags(with_indicators(planned)).select("warehouse_id", *SKU_KEY, F.col("delta").alias("pallet_delta"), "tags", "tag_count")
             .join(newest, ["warehouse_id", "upload_id"], "left_semi").join(slots, SKU_KEY, "left").join(moves, SKU_KEY, "left")
             .filter("target_m is not null or move_reason is not null or tag_count > 0").withColumn("saved", F.coalesce("saved", F.lit(0.0))))
    ranked = rank_within(found, ["warehouse_id"], [F.col("saved").desc(), F.col("tag_count").desc(), F.col("sku_id").asc()], "priority")
    return ranked.select("warehouse_id", "sku_id", "upload_id", "priority", "target_m", "saved", "pallet_delta", "move_reason", "tags")


def warehouse_work_list(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish the current work list of every warehouse as table `work_list` at `root`, and return it."""
    root = root or shared_folder(spark, "work-list")
    publish_tables(spark, root, {"work_list": lambda: work_list(sku_lines(spark, base_dir, keep=("loaded_at",)))})
    return read_published(spark, root, "work_list")


def class_stretches(classes: DataFrame) -> DataFrame:
    """One row per stretch of sheets that give a warehouse's SKU the same ABC class."""
    sku = Window.partitionBy("warehouse_id", "sku_id")
    in_order = sku.orderBy("as_of_date", "loaded_at", "upload_id")
    changed = F.coalesce(F.lag("abc_class").over(in_order) != F.col("abc_class"), F.lit(True)).cast("int")
    return (classes.withColumn("_changed", changed).withColumn("stretch", F.sum("_changed").over(in_order).cast("int"))
            .groupBy("warehouse_id", "sku_id", "stretch")
            .agg(F.first("abc_class").alias("abc_class"), F.min("as_of_date").alias("from_date"), F.count("*").alias("sheets"))
            .select("warehouse_id", "sku_id", "stretch", "abc_class", "from_date", F.lead("from_date").over(sku.orderBy("stretch")).alias("to_date"), "sheets"))


def merge_class_history(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Merge whole sheets into the class history kept at `root`, and return the history.

    The class each sheet gave is kept beside the stretches (tables `sheet_classes` and `class_history`, published together).  So a late
    sheet corrects the stretches around it, and one merged before changes nothing."""
    ensure_checkpoint_dir(spark)
    facts = lines.select(*SKU_KEY, "warehouse_id", "as_of_date", "loaded_at")
    classes = slot_skus(lines).select(*SKU_KEY, "abc_class").join(facts, SKU_KEY)
    if published_tables(spark, root):
        known = read_published(spark, root, "sheet_classes")
        classes = known.unionByName(classes.join(known.select("upload_id").distinct(), "upload_id", "left_anti"))
    classes = classes.checkpoint()
    publish_tables(spark, root, {"sheet_classes": lambda: classes, "class_history": lambda: class_stretches(classes)})
    return read_published(spark, root, "class_history")


def abc_class_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Dated history of each SKU's ABC class per warehouse, merged into the one kept at `root`.  Without a root, a new one begins."""
    return merge_class_history(spark, sku_lines(spark, base_dir, keep=("loaded_at",)),
                               root or shared_folder(spark, f"class-history-{uuid.uuid4().hex}"))


# Reference SQL (DuckDB dialect) over a view named sku_sheets, used by the tests.
WAREHOUSE_WORK_LIST_SQL = f"""
WITH n AS (SELECT warehouse_id, arg_max(upload_id, (as_of_date, loaded_at, upload_id)) AS upload_id FROM sku_sheets GROUP BY warehouse_id),
s AS (SELECT DISTINCT warehouse_id, upload_id, sku_id FROM sku_sheets JOIN n USING (warehouse_id, upload_id)),
f AS (SELECT s.*, CASE WHEN a.move THEN a.target_m END AS target_m, CASE WHEN a.move THEN a.saved ELSE 0.0 END AS saved,
        k.delta AS pallet_delta, p.move_reason, t.tags
      FROM s LEFT JOIN ({ABC_SLOTTING_SQL}) a USING (upload_id, sku_id) LEFT JOIN ({STOCK_POLICY_SQL}) k USING (upload_id, sku_id)
      LEFT JOIN ({_PLACEMENT_SQL}) p USING (upload_id, sku_id) LEFT JOIN ({ANOMALY_RULE_TAGS_SQL}) t USING (upload_id, sku_id)
      WHERE coalesce(a.move, false) OR p.move_reason IS NOT NULL OR len(t.tags) > 0)
SELECT warehouse_id, sku_id, upload_id, target_m, saved, pallet_delta, move_reason, tags,
  row_number() OVER (PARTITION BY warehouse_id ORDER BY saved DESC, len(tags) DESC, sku_id) AS priority
FROM f
"""

ABC_CLASS_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT warehouse_id, sku_id, upload_id, as_of_date, loaded_at, abc_class
           FROM ({ABC_SLOTTING_SQL}) JOIN (SELECT DISTINCT upload_id, sku_id, warehouse_id, as_of_date, loaded_at FROM sku_sheets) USING (upload_id, sku_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY as_of_date, loaded_at, upload_id)
              - row_number() OVER (PARTITION BY warehouse_id, sku_id, abc_class ORDER BY as_of_date, loaded_at, upload_id) AS island FROM c),
g AS (SELECT warehouse_id, sku_id, abc_class, min(as_of_date) AS from_date, min((as_of_date, loaded_at, upload_id)) AS begins, count(*) AS sheets
      FROM r GROUP BY warehouse_id, sku_id, abc_class, island)
SELECT warehouse_id, sku_id, abc_class, from_date, sheets, row_number() OVER w AS stretch, lead(from_date) OVER w AS to_date
FROM g WINDOW w AS (PARTITION BY warehouse_id, sku_id ORDER BY begins)
"""
