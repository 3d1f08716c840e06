"""Jobs over the raw cells of uploaded workbooks: dispatch parameters and SKU sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import plain_decimal, strip_text
from ..sources.tables import read_table
from . import dispatch

# Label of each dispatch parameter in the parameter workbooks, in parameter order.
PARAMETER_LABELS = {
    "demand": "待配送貨量", "trip_capacity": "每車每趟容量", "base_trips": "每日基本趟次", "setup_hours": "固定理貨時間",
    "hours_per_day": "每日正常工時", "handling_cost": "每件處理成本", "vehicle_cost": "每車固定成本",
    "trip_cost": "每趟運行成本", "hourly_wage": "駕駛每小時成本", "extra_trip_multiplier": "加開趟次成本倍率",
    "min_vehicles": "最少車輛數", "max_vehicles": "最多車輛數", "min_extra_trips": "最少加開趟次", "max_extra_trips": "最多加開趟次",
}
# Unit tokens removed before a parameter value is read as a number, in removal order.
UNIT_TOKENS = [",", "元", "件", "台", "趟", "小時", "時", "天", "%"]
# Where a value may sit relative to its label: (rows down, columns right), in search order.
VALUE_OFFSETS = [(0, 1), (0, 2), (0, 3), (1, 0), (2, 0), (3, 0)]
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sheet_cells")


def normalize_label(c: Column) -> Column:
    """Trim, then drop spaces, line breaks and both colon forms."""
    return F.regexp_replace(F.regexp_replace(c, _EDGE_SPACE, ""), "[ \n\r:：]", "")


def parse_quantity(c: Column) -> Column:
    """A number typed with thousands separators or unit tokens; null when it does not read as a number."""
    text = c
    for token in UNIT_TOKENS:
        text = F.replace(text, F.lit(token), F.lit(""))
    text = F.regexp_replace(text, _EDGE_SPACE, "")
    return F.when(text.rlike(_NUMBER), text.cast("double"))


def extract_parameters(cells_df: DataFrame, prefix: str = "dispatch/") -> DataFrame:
    """One row per (file, parameter): the value found next to its label, or the default, and where it came from."""
    spark = cells_df.sparkSession
    wb = cells_df.filter(F.col("file").startswith(prefix))
    labels = spark.createDataFrame(
        [(p, l, float(dispatch.DEFAULTS[p])) for p, l in PARAMETER_LABELS.items()],
        "parameter string, label string, default_value double")
    norm = wb.withColumn("_norm", normalize_label(F.col("value"))).filter(F.col("_norm") != "")
    hits = norm.join(F.broadcast(labels), (F.col("_norm") == F.col("label")) | F.col("_norm").contains(F.col("label"))
                     | F.col("label").contains(F.col("_norm")))
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"), F.lit(i).alias("k"))
                        for i, (dr, dc) in enumerate(VALUE_OFFSETS)])
    probes = (hits.select("file", "sheet_idx", "sheet", "row_idx", "col_idx", "parameter", F.explode(offsets).alias("o"))
              .select("file", "sheet_idx", "sheet", "parameter", "row_idx", "col_idx",
                      (F.col("row_idx") + F.col("o.dr")).alias("_r"), (F.col("col_idx") + F.col("o.dc")).alias("_c"),
                      F.col("o.k").alias("_k")))
    values = wb.select("file", "sheet_idx", F.col("row_idx").alias("_r"), F.col("col_idx").alias("_c"),
                       parse_quantity(F.col("value")).alias("_v")).filter(F.col("_v").isNotNull())
    found = (probes.join(values, ["file", "sheet_idx", "_r", "_c"])
             .groupBy("file", "parameter")
             .agg(F.min_by(F.struct("_v", "sheet"), F.struct("sheet_idx", "row_idx", "col_idx", "_k")).alias("_hit")))
    files = wb.select("file").distinct()
    value = F.coalesce(F.col("_hit._v"), F.col("default_value"))
    value = F.when(F.col("parameter").isin(*dispatch.COUNT_PARAMETERS), F.rint(value)).otherwise(value)
    return (files.crossJoin(F.broadcast(labels)).join(found, ["file", "parameter"], "left")
            .select("file", "parameter", value.alias("value"),
                    F.coalesce(F.col("_hit.sheet"), F.lit("default")).alias("source")))


def dispatch_parameter_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen dispatch parameters of each parameter workbook, with defaults and each value's source sheet."""
    return extract_parameters(cells(spark, base_dir))


def scenarios_from_parameters(params: DataFrame) -> DataFrame:
    """One scenario row per workbook, named by its file."""
    wide = params.groupBy("file").pivot("parameter", dispatch.PARAMETERS).agg(F.first("value"))
    return wide.withColumnRenamed("file", "scenario_id")


def dispatch_workbook_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """From parameter workbooks to the cheapest, fastest and compromise fleet plan of each valid workbook."""
    scen = dispatch.validate(scenarios_from_parameters(extract_parameters(cells(spark, base_dir))))
    return dispatch.representatives(dispatch.plan_grid(scen)).select(*dispatch.REPRESENTATIVE_COLUMNS)


# Header texts of the SKU workbook and the column each one fills.
SKU_HEADERS = {
    "SKU編號": "sku_id", "商品名稱": "sku_name", "商品類別": "category", "每日出貨箱數": "daily_boxes",
    "每日揀貨次數": "daily_picks", "體積等級": "volume_level", "重量等級": "weight_level", "是否液體": "is_liquid",
    "目前儲位區": "current_zone", "目前距離主要作業區m": "distance_m",
}
SKU_SHEET_NAME = "SKU資料輸入"
SKU_MARKER = "SKU編號"
NUMERIC_SKU_COLUMNS = {"daily_boxes", "daily_picks", "distance_m"}


def _sku_sheets(cells_df: DataFrame, prefix: str) -> DataFrame:
    wb = cells_df.filter(F.col("file").startswith(prefix) & (F.col("sheet") == SKU_SHEET_NAME))
    first = wb.groupBy("file").agg(F.min("sheet_idx").alias("sheet_idx"))
    return wb.join(first, ["file", "sheet_idx"])


def _header_rows(sheet_cells: DataFrame) -> DataFrame:
    marker = F.regexp_replace(F.col("value"), _EDGE_SPACE, "") == SKU_MARKER
    return sheet_cells.filter(marker).groupBy("file").agg(F.min("row_idx").alias("_header_row"))


def sku_lines_from_cells(cells_df: DataFrame, prefix: str = "sku/") -> DataFrame:
    """Typed SKU lines from the cells of uploaded SKU workbooks, one row per data row under the header."""
    spark = cells_df.sparkSession
    sheet = _sku_sheets(cells_df, prefix)
    headers = _header_rows(sheet)
    names = spark.createDataFrame(list(SKU_HEADERS.items()), "header string, column string")
    header_cells = (sheet.join(headers, "file").filter(F.col("row_idx") == F.col("_header_row"))
                    .select("file", "col_idx", F.regexp_replace(F.col("value"), _EDGE_SPACE, "").alias("header"))
                    .join(F.broadcast(names), "header"))
    body = (sheet.join(headers, "file").filter(F.col("row_idx") > F.col("_header_row"))
            .join(header_cells, ["file", "col_idx"])
            .select("file", "row_idx", "column", F.regexp_replace(F.col("value"), _EDGE_SPACE, "").alias("text")))
    wide = body.groupBy("file", "row_idx").pivot("column", list(SKU_HEADERS.values())).agg(F.first("text"))
    out = wide.filter(F.col("sku_id").isNotNull() & (F.col("sku_id") != ""))
    cols = [F.col("file"), F.col("row_idx").cast("int")]
    for column in SKU_HEADERS.values():
        cols.append(plain_decimal(F.col(column)).alias(column) if column in NUMERIC_SKU_COLUMNS else F.col(column))
    return out.select(*cols)


def files_without_header(cells_df: DataFrame, prefix: str = "sku/") -> DataFrame:
    """SKU workbooks whose SKU sheet has no header marker cell (or that have no SKU sheet)."""
    files = cells_df.filter(F.col("file").startswith(prefix)).select("file").distinct()
    return files.join(_header_rows(_sku_sheets(cells_df, prefix)), "file", "left_anti")


def sku_workbook_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed SKU lines from the raw cells of uploaded SKU workbooks, found below the SKU-code header cell."""
    return sku_lines_from_cells(cells(spark, base_dir))
