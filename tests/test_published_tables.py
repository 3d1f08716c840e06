"""Published table sets: complete runs replace each other, interrupted ones change nothing."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from depotlens.plans import dispatch, inventory, parcels, reports, sku_sheets, slotting
from depotlens.sources.published import publish_tables, published_tables, read_published


def test_an_interrupted_run_changes_nothing(spark, tmp_path):
    root, numbers = str(tmp_path / "tables"), lambda n: lambda: spark.range(n)
    assert published_tables(spark, root) == {}
    publish_tables(spark, root, {"a": numbers(3), "b": numbers(0)})

    def broken():
        raise OSError("stopped on purpose for this test")

    with pytest.raises(OSError):
        publish_tables(spark, root, {"a": numbers(9), "b": broken})
    assert read_published(spark, root, "a").count() == 3 and read_published(spark, root, "b").columns == ["id"]
    found = publish_tables(spark, root, {"a": numbers(5)})
    assert [tuple(r) for r in found.collect()] == [("a", 5)] and set(published_tables(spark, root)) == {"a"}


def test_nightly_reports_are_read_back(spark, small_dir, tmp_path):
    root = str(tmp_path / "nightly")
    counts = {r["table_name"]: r["row_count"] for r in reports.nightly_report_tables(spark, small_dir, root).collect()}
    assert len(counts) == 17
    for job in (dispatch.dispatch_advice, dispatch.dispatch_dominated_plans):
        own, table = job(spark, small_dir), read_published(spark, root, job.__name__)
        assert own.columns == table.columns and own.count() == counts[job.__name__] and own.exceptAll(table).isEmpty()


def test_dominated_plans_complete_the_front(spark, small_dir):
    grid = dispatch.dispatch_plan_grid(spark, small_dir).select("scenario_id", "plan_id", "days", "total_cost").cache()
    lost = dispatch.dispatch_dominated_plans(spark, small_dir).cache()
    front = dispatch.dispatch_pareto_front(spark, small_dir).select(*grid.columns)
    assert grid.exceptAll(front.unionByName(lost.select(*grid.columns))).isEmpty() and front.count() + lost.count() == grid.count()
    better = grid.select("scenario_id", F.col("plan_id").alias("dominated_by"), F.col("days").alias("d"), F.col("total_cost").alias("c"))
    wrong = lost.join(better, ["scenario_id", "dominated_by"], "left").filter(
        "d is null or d > days or c > total_cost or (d = days and c = total_cost) or days_lost != days - d or cost_lost != total_cost - c")
    assert wrong.isEmpty()


def test_every_parcel_is_clean_or_quarantined(spark, small_dir, tmp_path):
    root = str(tmp_path / "parcels")
    days = reports.parcel_quality_by_day(spark, small_dir, root).toPandas()
    landed, columns = parcels.parcels(spark, small_dir), parcels.PARCEL_COLUMNS
    both = read_published(spark, root, "clean").select(*columns).unionByName(read_published(spark, root, "quarantine").select(*columns))
    assert both.exceptAll(landed.select(*columns)).isEmpty() and both.count() == landed.count() == days["rows"].sum()
    assert (days["clean"] + days["quarantined"] == days["rows"]).all()
    assert days["duplicate"].sum() == landed.count() - landed.distinct().count()


def test_nightly_reports_share_their_first_steps_and_equal_the_single_reports(spark, small_dir, tmp_path, monkeypatch):
    root, reads, read = str(tmp_path / "nightly"), [], sku_sheets.read_table
    monkeypatch.setattr(sku_sheets, "read_table", lambda *of: reads.append(of[2]) or read(*of))
    reports.nightly_report_tables(spark, small_dir, root)
    assert reads == ["sku_sheets"]
    for job in (slotting.reslot_savings_totals, inventory.stock_policy, inventory.forward_move_priority, parcels.customer_profile):
        own, table = job(spark, small_dir), read_published(spark, root, job.__name__)
        key = own.columns[:2] if job is not slotting.reslot_savings_totals else own.columns[:1]
        assert own.schema.simpleString() == table.schema.simpleString()
        a, b = (t.toPandas().sort_values(key, ignore_index=True) for t in (own, table))
        pd.testing.assert_frame_equal(a, b, rtol=1e-9)
