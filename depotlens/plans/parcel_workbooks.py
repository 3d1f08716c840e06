"""Uploaded parcel workbooks: typed parcel rows, and the workbooks that cannot be read, with the reason.

One aggregate over the cells describes every sheet: its name, and the column of each expected header in its first row.  The data sheet of
a workbook is chosen from these descriptions, and the cells meet them in a single join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import parse_day, plain_decimal, strip_text
from ..sources.published import publish_tables, read_published, shared_folder
from ..sources.tables import read_table
from .workbooks import SKU_MARKER, SKU_SHEET_NAME, cells

# Header texts of the parcel workbook and the column each one fills.
PARCEL_HEADERS = {
    "出貨日期": "ship_date", "客戶代碼": "customer_id", "客戶名稱": "customer_name", "包裹編號": "package_id", "尺寸級距": "size_band",
    "尺寸總和cm": "size_sum_cm", "重量kg": "weight_kg", "收件縣市": "dest_city", "配送區域類型": "area_type", "溫層": "temperature",
    "COD": "cod", "指定時段": "time_slot", "配送結果": "outcome", "配送次數": "attempts",
}
# A sheet whose name contains one of these, in any case, holds parcels.
SHEET_KEYWORDS = ["wms", "原始", "data"]
NUMBERS = ["size_sum_cm", "weight_kg", "attempts"]
PARCEL_ROW_COLUMNS = ["file", "row_idx", "package_id", "ship_date", "customer_id", "customer_name", "size_band", "size_sum_cm", "weight_kg",
                      "dest_city", "area_type", "temperature", "cod", "time_slot", "outcome", "attempts"]


def parcel_workbook_sheets(parcel_cells: DataFrame) -> DataFrame:
    """One row per workbook: all sheet names in order, the data sheet's index (null without one), the column of each header found in its
    first row, and the headers it lacks."""
    header = (F.col("row_idx") == 0)
    text = strip_text("value")
    places = [F.min(F.when(header & (text == name), F.col("col_idx"))).alias(column) for name, column in PARCEL_HEADERS.items()]
    sheets = parcel_cells.groupBy("file", "sheet_idx", "sheet").agg(*places)
    named = F.lit(False)
    for keyword in SHEET_KEYWORDS:
        named = named | F.lower("sheet").contains(keyword)
    chosen = F.min(F.when(named, F.struct("sheet_idx", F.struct(*PARCEL_HEADERS.values()).alias("places"))))
    missing = F.filter(F.array(*[F.when(F.col(f"_chosen.places.{column}").isNull(), F.lit(name)) for name, column in PARCEL_HEADERS.items()]),
                       lambda name: name.isNotNull())
    return (sheets.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("sheet_idx", "sheet"))).alias("_sheets"), chosen.alias("_chosen"))
            .select("file", F.col("_sheets.sheet").alias("sheets"), F.col("_chosen.sheet_idx").alias("data_sheet"),
                    F.col("_chosen.places").alias("places"), missing.alias("missing_columns")))


def parcels_from_cells(parcel_cells: DataFrame) -> DataFrame:
    """Typed parcel rows of every workbook whose data sheet has all headers: one per later row with a value under any of them."""
    readable = parcel_workbook_sheets(parcel_cells).filter(F.col("data_sheet").isNotNull() & (F.size("missing_columns") == 0))
    body = (parcel_cells.filter("row_idx > 0").select("file", F.col("sheet_idx").alias("data_sheet"), "row_idx", "col_idx", strip_text("value").alias("text"))
            .filter("text is not null").join(readable.select("file", "data_sheet", "places"), ["file", "data_sheet"]))
    rows = body.groupBy("file", "row_idx").agg(*[F.max(F.when(F.col("col_idx") == F.col(f"places.{column}"), F.col("text"))).alias(column)
                                                 for column in PARCEL_HEADERS.values()])
    typed = {"ship_date": parse_day("ship_date"), "row_idx": F.col("row_idx").cast("int"), **{c: plain_decimal(c) for c in NUMBERS}}
    return rows.dropna("all", subset=list(PARCEL_HEADERS.values())).withColumns(typed).select(*PARCEL_ROW_COLUMNS)


def parcel_workbook_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish the parcels of all uploaded workbooks as a typed table, and return it."""
    root = root or shared_folder(spark, "workbook-parcels")
    publish_tables(spark, root, {"parcels": lambda: parcels_from_cells(read_table(spark, base_dir, "parcel_cells"))})
    return read_published(spark, root, "parcels")


def unreadable_sku_workbooks(sheet_cells: DataFrame, prefix: str = "sku/") -> DataFrame:
    """SKU workbooks without the SKU sheet, or whose SKU sheet has no header marker."""
    marked = F.max(F.coalesce(strip_text("value") == SKU_MARKER, F.lit(False)))
    sheets = sheet_cells.filter(F.col("file").startswith(prefix)).groupBy("file", "sheet_idx", "sheet").agg(marked.alias("marked"))
    chosen = F.min(F.when(F.col("sheet") == SKU_SHEET_NAME, F.struct("sheet_idx", "marked")))
    files = sheets.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("sheet_idx", "sheet"))).alias("_sheets"), chosen.alias("_chosen"))
    reason = F.when(F.col("_chosen").isNull(), "no_sheet").when(~F.col("_chosen.marked"), "no_header")
    return files.select(F.lit("sku").alias("source"), "file", reason.alias("reason"), F.col("_sheets.sheet").alias("sheets"),
                        F.array().cast("array<string>").alias("missing_columns")).filter("reason is not null")


def unreadable_parcel_workbooks(parcel_cells: DataFrame) -> DataFrame:
    """Parcel workbooks without a data sheet, or whose data sheet lacks headers."""
    without = F.col("data_sheet").isNull()
    reason = F.when(without, "no_sheet").when(F.size("missing_columns") > 0, "missing_columns")
    return parcel_workbook_sheets(parcel_cells).select(
        F.lit("parcel").alias("source"), "file", reason.alias("reason"), "sheets",
        F.when(without, F.array().cast("array<string>")).otherwise(F.col("missing_columns")).alias("missing_columns")).filter("reason is not null")


def rejected_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded workbooks that cannot be ingested, so that their senders can mend them: reason, sheets and missing headers."""
    return unreadable_sku_workbooks(cells(spark, base_dir)).unionByName(
        unreadable_parcel_workbooks(read_table(spark, base_dir, "parcel_cells")))
