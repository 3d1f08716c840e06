"""Parcel workbooks: every file gives typed rows or is listed with its reason."""

import datetime

from depotlens.plans.parcel_workbooks import (PARCEL_HEADERS, parcel_workbook_ingest, parcels_from_cells, rejected_workbooks,
                                              unreadable_parcel_workbooks, unreadable_sku_workbooks)
from depotlens.sources.tables import read_table

SCHEMA = "file string, sheet_idx int, sheet string, row_idx int, col_idx int, value string"
HEADERS = list(PARCEL_HEADERS)


def _sheet(file, index, name, rows):
    return [(file, index, name, r, c, v) for r, row in enumerate(rows) for c, v in enumerate(row) if v is not None]


def test_rows_are_typed_and_blank_ones_left_out(spark):
    # Made-up workbooks: columns in another order, a repeated header, blank cells and values that do not read as numbers or dates.
    turned = HEADERS[::-1] + ["出貨日期", "備註"]
    row = {"出貨日期": " 2024/02/29　", "包裹編號": "P1", "重量kg": "1.5", "配送次數": "2 times", "尺寸總和cm": "+60"}
    cells = _sheet("a", 0, "notes", [["x"]]) + _sheet("a", 1, "My Data", [
        turned, [row.get(h) for h in HEADERS[::-1]] + ["2020-01-01", "n"], [None] * 14 + ["2020-01-01", "only a note"], ["  "] * 14,
        [None] * 13 + ["2023-02-29"]]) + _sheet("a", 2, "data", [HEADERS, ["2024-01-01"]])
    got = parcels_from_cells(spark.createDataFrame(cells, SCHEMA)).orderBy("row_idx").collect()
    assert [r["row_idx"] for r in got] == [1, 4]
    assert (got[0]["ship_date"], got[0]["package_id"], got[0]["weight_kg"], got[0]["size_sum_cm"], got[0]["attempts"], got[0]["cod"]) == (
        datetime.date(2024, 2, 29), "P1", 1.5, 60.0, None, None)
    assert got[1]["ship_date"] is None


def test_reasons(spark):
    cells = (_sheet("none", 3, "b", [["x"]]) + _sheet("none", 1, "a", [["y"]]) + _sheet("short", 0, "原始 1", [HEADERS[1:-1], ["1"]])
             + _sheet("good", 0, "wms", [HEADERS]))
    found = {r["file"]: r for r in unreadable_parcel_workbooks(spark.createDataFrame(cells, SCHEMA)).collect()}
    assert set(found) == {"none", "short"}
    assert (found["none"]["reason"], found["none"]["sheets"], found["none"]["missing_columns"]) == ("no_sheet", ["a", "b"], [])
    assert (found["short"]["reason"], found["short"]["missing_columns"]) == ("missing_columns", [HEADERS[0], HEADERS[-1]])
    sku = _sheet("sku/1", 0, "SKU資料輸入", [["title"], [" SKU編號 "]]) + _sheet("sku/2", 0, "SKU資料輸入", [["x"]]) + _sheet("sku/3", 0, "x", [["SKU編號"]])
    reasons = {r["file"]: r["reason"] for r in unreadable_sku_workbooks(spark.createDataFrame(sku, SCHEMA)).collect()}
    assert reasons == {"sku/2": "no_header", "sku/3": "no_sheet"}


def test_listed_workbooks_give_no_rows(spark, small_dir, tmp_path):
    rows = parcel_workbook_ingest(spark, small_dir, str(tmp_path / "parcels"))
    rejected = rejected_workbooks(spark, small_dir).filter("source = 'parcel'")
    files = read_table(spark, small_dir, "parcel_cells").select("file").distinct()
    assert rows.count() > 0 and rows.join(rejected, "file").isEmpty()
    assert rows.count() == rows.select("file", "row_idx").distinct().count()
    assert rejected.select("file").subtract(files).isEmpty()
