"""Typing and cleaning of uploaded warehouse SKU sheets, and the per-job default policies.

A sheet line arrives with dirty text: padding with spaces, tabs or U+3000, unknown words,
numbers typed with units.  Cleaning keeps unknown values null; each job then states its own
defaults, because the analyses disagree on them (a missing distance is 50 m for slotting and
clustering but 0 m for stock planning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import lookup, nan_to_null, plain_decimal, strip_text
from ..sources.tables import read_table

# Level and yes/no vocabularies of the SKU sheet, as typed by warehouse staff.
VOLUME_SCORES = {"小": 1, "中": 2, "大": 3}   # small, medium, large
WEIGHT_SCORES = {"輕": 1, "中": 2, "重": 3}   # light, medium, heavy
YES_NO = {"是": 1, "否": 0}                  # yes, no
ROLES = ("Train", "Predict")

CLEAN_COLUMNS = [
    "upload_id", "warehouse_id", "as_of_date", "sku_id", "sku_name", "category", "daily_boxes", "daily_picks",
    "volume_score", "weight_score", "liquid", "fragile", "seasonal", "palletized", "current_zone", "distance_m",
    "stock_boxes", "boxes_per_pallet", "season_factor", "prior_cluster", "role", "strategy",
]


def clean_sku_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per (upload_id, sku_id) from raw sheet lines.

    Repeated lines within an upload are exact copies and count once.  `keep` passes extra raw
    columns through (for example loaded_at or next_demand)."""
    role = strip_text("role")
    cols = [
        F.col("upload_id"), F.col("warehouse_id"), F.col("as_of_date"), F.col("sku_id"),
        strip_text("sku_name").alias("sku_name"), strip_text("category").alias("category"),
        nan_to_null("daily_boxes").alias("daily_boxes"), nan_to_null("daily_picks").alias("daily_picks"),
        lookup(strip_text("volume_level"), VOLUME_SCORES).alias("volume_score"),
        lookup(strip_text("weight_level"), WEIGHT_SCORES).alias("weight_score"),
        lookup(strip_text("is_liquid"), YES_NO).alias("liquid"),
        lookup(strip_text("is_fragile"), YES_NO).alias("fragile"),
        lookup(strip_text("is_seasonal"), YES_NO).alias("seasonal"),
        lookup(strip_text("is_palletized"), YES_NO).alias("palletized"),
        strip_text("current_zone").alias("current_zone"),
        plain_decimal("distance_m").alias("distance_m"),
        nan_to_null("stock_boxes").alias("stock_boxes"), nan_to_null("boxes_per_pallet").alias("boxes_per_pallet"),
        nan_to_null("season_factor").alias("season_factor"),
        strip_text("prior_cluster").alias("prior_cluster"),
        F.when(role.isin(*ROLES), role).alias("role"),
        strip_text("strategy").alias("strategy"),
    ]
    extra = [F.col(c) for c in keep]
    return raw.select(*cols, *extra).dropDuplicates(["upload_id", "sku_id"])


def sku_lines(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return clean_sku_lines(read_table(spark, base_dir, "sku_sheets"), keep)


def sku_sheet_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned SKU lines: one row per upload and SKU with parsed numbers, level scores and flags."""
    return sku_lines(spark, base_dir).select(*CLEAN_COLUMNS)


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def with_slotting_defaults(df: DataFrame) -> DataFrame:
    """Slotting defaults: missing picks and boxes are 0, a missing distance is 50 m, unknown attributes count as no."""
    return df.withColumns({
        "picks": F.coalesce(F.col("daily_picks"), F.lit(0.0)),
        "boxes": F.coalesce(F.col("daily_boxes"), F.lit(0.0)),
        "dist": F.coalesce(F.col("distance_m"), F.lit(50.0)),
        "heavy": F.coalesce(F.col("weight_score") == 3, F.lit(False)),
        "large": F.coalesce(F.col("volume_score") == 3, F.lit(False)),
        "is_liquid": _z("liquid") == 1, "is_fragile": _z("fragile") == 1, "is_seasonal": _z("seasonal") == 1,
    })


def with_clustering_defaults(df: DataFrame) -> DataFrame:
    """Clustering defaults: missing boxes, picks, level scores and flags are 0; a missing distance is 50 m."""
    return df.withColumns({
        "f_boxes": F.coalesce(F.col("daily_boxes"), F.lit(0.0)),
        "f_picks": F.coalesce(F.col("daily_picks"), F.lit(0.0)),
        "f_volume": _z("volume_score").cast("double"),
        "f_weight": _z("weight_score").cast("double"),
        "f_liquid": _z("liquid").cast("double"),
        "f_fragile": _z("fragile").cast("double"),
        "f_seasonal": _z("seasonal").cast("double"),
        "f_distance": F.coalesce(F.col("distance_m"), F.lit(50.0)),
    })


CLUSTER_FEATURES = ["f_boxes", "f_picks", "f_volume", "f_weight", "f_liquid", "f_fragile", "f_seasonal", "f_distance"]


def with_inventory_defaults(df: DataFrame) -> DataFrame:
    """Stock-planning defaults: missing boxes, picks and stock are 0; unknown volume and weight are 2 (medium);
    unknown flags are 0; a missing distance is 0 m; a missing or zero pallet capacity is 1; the season factor
    is 1 when missing and for non-seasonal SKUs."""
    seasonal = _z("seasonal")
    return df.withColumns({
        "boxes": F.coalesce(F.col("daily_boxes"), F.lit(0.0)),
        "picks": F.coalesce(F.col("daily_picks"), F.lit(0.0)),
        "stock": F.coalesce(F.col("stock_boxes"), F.lit(0.0)),
        "volume": F.coalesce(F.col("volume_score"), F.lit(2)).cast("double"),
        "weight": F.coalesce(F.col("weight_score"), F.lit(2)).cast("double"),
        "liq": _z("liquid").cast("double"), "frag": _z("fragile").cast("double"), "seas": seasonal.cast("double"),
        "pallet_flag": _z("palletized"),
        "dist": F.coalesce(F.col("distance_m"), F.lit(0.0)),
        "per_pallet": F.when(F.coalesce(F.col("boxes_per_pallet"), F.lit(0.0)) == 0, F.lit(1.0))
                       .otherwise(F.col("boxes_per_pallet")),
        "factor": F.when(seasonal != 1, F.lit(1.0)).otherwise(F.coalesce(F.col("season_factor"), F.lit(1.0))),
    })


# Reference SQL (DuckDB dialect) of the cleaning step over a view named sku_sheets; the tests
# compose the other jobs' reference SQL from it.
# Unicode white-space trim; empty text becomes null.
_STRIP = "nullif(regexp_replace(regexp_replace(CAST({c} AS VARCHAR), '^[\\s\\pZ\\x{{85}}]+', ''), '[\\s\\pZ\\x{{85}}]+$', ''), '')"


def strip_sql(c: str) -> str:
    return _STRIP.format(c=c)


CLEAN_SKU_LINES_SQL = f"""
SELECT upload_id, warehouse_id, as_of_date, sku_id, sku_name, category, daily_boxes, daily_picks,
       volume_score, weight_score, liquid, fragile, seasonal, palletized, current_zone, distance_m,
       stock_boxes, boxes_per_pallet, season_factor, prior_cluster, role, strategy
FROM (
  SELECT upload_id, warehouse_id, as_of_date, sku_id,
    {strip_sql('sku_name')} AS sku_name, {strip_sql('category')} AS category,
    CASE WHEN isnan(daily_boxes) THEN NULL ELSE daily_boxes END AS daily_boxes,
    CASE WHEN isnan(daily_picks) THEN NULL ELSE daily_picks END AS daily_picks,
    CASE {strip_sql('volume_level')} WHEN '小' THEN 1 WHEN '中' THEN 2 WHEN '大' THEN 3 END AS volume_score,
    CASE {strip_sql('weight_level')} WHEN '輕' THEN 1 WHEN '中' THEN 2 WHEN '重' THEN 3 END AS weight_score,
    CASE {strip_sql('is_liquid')} WHEN '是' THEN 1 WHEN '否' THEN 0 END AS liquid,
    CASE {strip_sql('is_fragile')} WHEN '是' THEN 1 WHEN '否' THEN 0 END AS fragile,
    CASE {strip_sql('is_seasonal')} WHEN '是' THEN 1 WHEN '否' THEN 0 END AS seasonal,
    CASE {strip_sql('is_palletized')} WHEN '是' THEN 1 WHEN '否' THEN 0 END AS palletized,
    {strip_sql('current_zone')} AS current_zone,
    CASE WHEN regexp_full_match({strip_sql('distance_m')}, '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN CAST({strip_sql('distance_m')} AS DOUBLE) END AS distance_m,
    CASE WHEN isnan(stock_boxes) THEN NULL ELSE stock_boxes END AS stock_boxes,
    CASE WHEN isnan(boxes_per_pallet) THEN NULL ELSE boxes_per_pallet END AS boxes_per_pallet,
    CASE WHEN isnan(season_factor) THEN NULL ELSE season_factor END AS season_factor,
    {strip_sql('prior_cluster')} AS prior_cluster,
    CASE WHEN {strip_sql('role')} IN ('Train', 'Predict') THEN {strip_sql('role')} END AS role,
    {strip_sql('strategy')} AS strategy,
    row_number() OVER (PARTITION BY upload_id, sku_id) AS copy_no
  FROM sku_sheets
) WHERE copy_no = 1
"""


SKU_SHEET_CLEANING_SQL = CLEAN_SKU_LINES_SQL
