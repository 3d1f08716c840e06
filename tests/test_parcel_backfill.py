"""Workbook parcels join the landed ones once, however often they come."""

import datetime

from pyspark.sql import functions as F

from depotlens.plans.parcel_backfill import backfill_parcels, parcels_to_add, workbook_parcel_backfill
from depotlens.plans.parcel_workbooks import PARCEL_ROW_COLUMNS, parcels_from_cells
from depotlens.plans.parcels import KEY, customer_month_features_percent, parcels
from depotlens.sources.published import read_published
from depotlens.sources.tables import read_table

DAY = datetime.date(2026, 1, 5)


def _rows(spark, rows):
    """Made-up workbook rows: file, row, parcel code, ship date, shipper."""
    found = spark.createDataFrame(rows, "file string, row_idx int, package_id string, ship_date date, customer_id string")
    blank = {c: F.lit(None).cast("double" if c in ("size_sum_cm", "weight_kg", "attempts") else "string") for c in PARCEL_ROW_COLUMNS[6:]}
    return found.withColumns({"customer_name": F.col("customer_id"), **blank}).select(*PARCEL_ROW_COLUMNS)


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_known_parcels_are_not_added(spark):
    landed = spark.createDataFrame([("L",), ("L",), (None,)], "package_id string")
    rows = _rows(spark, [("b", 1, "P", DAY, "c"), ("a", 9, "P", DAY, "c"), ("a", 10, "P", DAY, "c"), ("a", 1, "P", None, "c"), ("a", 2, "L", DAY, "c"),
                         ("a", 3, None, DAY, "c"), ("b", 3, None, DAY, "c"), ("a", 4, "Q", DAY, None)])
    got = {(r["file"], r["row_idx"]) for r in parcels_to_add(rows, landed).collect()}
    assert got == {("a", 9), ("a", 3), ("b", 3)}


def test_volumes_add_up_and_a_rerun_changes_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "backfill")
    first = workbook_parcel_backfill(spark, small_dir, root)
    before = customer_month_features_percent(spark, small_dir).select(*KEY, F.col("monthly_volume").alias("landed_volume"))
    joined = first.join(before, KEY, "left")
    assert first.count() > 0 and first.count() == first.select(*KEY).distinct().count()
    assert joined.filter("monthly_volume != added_volume + coalesce(landed_volume, 0)").isEmpty()
    untouched = read_published(spark, root, "customer_months").join(first, KEY, "left_anti")
    assert _same(untouched, customer_month_features_percent(spark, small_dir).join(first, KEY, "left_anti"))
    assert _same(first, workbook_parcel_backfill(spark, small_dir, root))

    copies = parcels_from_cells(read_table(spark, small_dir, "parcel_cells")).filter("package_id is not null").withColumn("file", F.concat(F.lit("~"), "file"))
    assert _same(first, backfill_parcels(spark, parcels(spark, small_dir), copies, root))


def test_a_corrected_workbook_and_late_landings_take_rows_back(spark, small_dir, tmp_path):
    root, landed = str(tmp_path / "backfill"), parcels(spark, small_dir).limit(50)
    backfill_parcels(spark, landed, _rows(spark, [("a", 1, "P", DAY, "new 1"), ("a", 2, "Q", DAY, "new 2"), ("b", 1, "R", DAY, "new 3")]), root)
    late = landed.limit(1).withColumns({"package_id": F.lit("R"), "ship_date": F.lit("2026-01-05"), "customer_id": F.lit("new 3"), "customer_name": F.lit("new 3")})
    got = backfill_parcels(spark, landed.unionByName(late), _rows(spark, [("a", 1, "P", DAY, "new 1")]), root)
    assert [(r["customer_id"], r["added_volume"], r["monthly_volume"]) for r in got.collect()] == [("new 1", 1, 1)]
    months = {r["customer_id"]: r["monthly_volume"] for r in read_published(spark, root, "customer_months").filter("customer_id like 'new%'").collect()}
    assert months == {"new 1": 1, "new 3": 1}
