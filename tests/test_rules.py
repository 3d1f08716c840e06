"""Hand-worked cases for the business rules, on small frames built here."""

import datetime

import pytest
from pyspark.sql import functions as F

from depotlens.functions.exprs import exact_mean_rounded
from depotlens.plans import dispatch, inventory, packages, parcels, slotting
from depotlens.plans.sku_sheets import clean_sku_lines

SHEET_SCHEMA = ("upload_id string, warehouse_id string, as_of_date date, loaded_at timestamp, sku_id string, "
                "sku_name string, category string, daily_boxes double, daily_picks double, volume_level string, "
                "weight_level string, is_liquid string, is_fragile string, is_seasonal string, is_palletized string, "
                "current_zone string, distance_m string, note string, prior_cluster string, season_months string, "
                "season_factor double, stock_boxes double, boxes_per_pallet double, role string, "
                "prediction_status string, strategy string, next_demand double")
DAY = datetime.date(2025, 7, 1)
TS = datetime.datetime(2025, 7, 1, 8, 0)


def sheet_row(sku, picks=10.0, dist="30", boxes=5.0, vol="中", wt="中", liquid="否", fragile="否", seasonal="否",
              pallet="是", factor=1.0, stock=10.0, per_pallet=10.0, upload="U1", category="food"):
    picks = None if picks is None else float(picks)
    return (upload, "W1", DAY, TS, sku, "n", category, boxes, picks, vol, wt, liquid, fragile, seasonal, pallet, "A",
            dist, None, "Cluster 1", None, factor, stock, per_pallet, "Train", None, None, None)


def test_abc_small_case(spark):
    rows = [sheet_row(f"S{i}", p, d) for i, (p, d) in enumerate([(50, "40"), (30, "10"), (15, "50"), (4, "70"), (1, "20")])]
    out = {r["sku_id"]: r for r in slotting.slot_skus(clean_sku_lines(spark.createDataFrame(rows, SHEET_SCHEMA))).collect()}
    assert [out[f"S{i}"]["abc_class"] for i in range(5)] == ["A", "A", "B", "C", "C"]
    assert out["S2"]["cum_share"] == pytest.approx(0.95)
    assert sum(r["cost_before"] for r in out.values()) == 3350
    assert sum(r["cost_after"] for r in out.values()) == 1835
    assert all(r["saved"] >= 0 for r in out.values())


def test_zero_pick_sheet_gives_no_rows(spark):
    rows = [sheet_row("S1", 0.0), sheet_row("S2", None)]
    assert slotting.slot_skus(clean_sku_lines(spark.createDataFrame(rows, SHEET_SCHEMA))).count() == 0


def test_cleaning_strips_unicode_space_and_keeps_unknowns_null(spark):
    # Padded and unknown values as typed by hand; made up for the test.
    rows = [sheet_row("S1", vol="　大　", wt="重\t", liquid=" 是 ", dist=" 42 "),
            sheet_row("S2", vol="N/A", wt="?", liquid="Y", dist="42m"),
            sheet_row("S2", vol="N/A", wt="?", liquid="Y", dist="42m")]
    out = {r["sku_id"]: r for r in clean_sku_lines(spark.createDataFrame(rows, SHEET_SCHEMA)).collect()}
    assert len(out) == 2
    assert (out["S1"]["volume_score"], out["S1"]["weight_score"], out["S1"]["liquid"], out["S1"]["distance_m"]) == (3, 3, 1, 42.0)
    assert (out["S2"]["volume_score"], out["S2"]["weight_score"], out["S2"]["liquid"], out["S2"]["distance_m"]) == (
        None, None, None, None)


def test_one_inventory_row(spark):
    rows = [sheet_row("S1", picks=80.0, boxes=40.0, stock=50.0, vol="大", wt="重", liquid="是", seasonal="是",
                      factor=2.0, per_pallet=20.0, dist="60")]
    df = clean_sku_lines(spark.createDataFrame(rows, SHEET_SCHEMA))
    from depotlens.plans.sku_sheets import with_inventory_defaults
    planned = inventory.with_indicators(inventory.with_stock_policy(with_inventory_defaults(df), inventory.formula_demand()))
    r = inventory.with_rule_tags(inventory.with_pallet_placement(planned)).first()
    assert (r["demand"], r["daily_demand"], r["repl_days"], r["safety_days"], r["target_stock"]) == (2029, 67.63, 4, 5, 609)
    assert (r["current_pallets"], r["suggested_pallets"], r["delta"]) == (3, 31, 28)
    assert [r[c] for c in inventory.INDICATOR_COLUMNS] == [0.74, -559, -0.918, -0.903, 4800, 60, 0, 1.836, 180]
    assert (r["zone"], r["move_reason"]) == ("seasonal_flexible", "seasonal_peak")
    assert r["tags"] == ["stockout_risk", "pallet_shortage", "fast_mover_far", "seasonal_understock", "heavy_liquid_far"]


def _default_scenario(spark, sid="default"):
    cols = ", ".join(f"{p} {'bigint' if p in dispatch.COUNT_PARAMETERS else 'double'}" for p in dispatch.PARAMETERS)
    return spark.createDataFrame([(sid, "D1", "2025-07") + (None,) * len(dispatch.PARAMETERS)],
                                 f"scenario_id string, depot_id string, period string, {cols}")


def test_default_dispatch_scenario(spark):
    plans = dispatch.plan_grid(dispatch.validate(_default_scenario(spark)))
    assert plans.count() == 32
    p04 = plans.filter("plan_id = 'P04'").first()
    assert p04["days"] == pytest.approx(2.65) and p04["total_cost"] == pytest.approx(29280)
    front = [r["plan_id"] for r in dispatch.front_plans(plans).orderBy("front_rank").collect()]
    assert front == ["P32", "P28", "P24", "P20", "P16", "P15", "P12", "P11", "P08", "P04"]
    reps = {r["role"]: r for r in dispatch.representatives(plans).collect()}
    assert reps["cheapest"]["plan_id"] == "P04" and reps["fastest"]["plan_id"] == "P32"
    assert reps["compromise"]["plan_id"] == "P12" and reps["compromise"]["distance"] == pytest.approx(0.3719, abs=1e-4)
    assert reps["fastest"]["total_cost"] == pytest.approx(50280)


def test_scenario_violations_are_listed_in_order(spark):
    df = _default_scenario(spark).withColumn("trip_capacity", F.lit(0).cast("bigint")).withColumn(
        "extra_trip_multiplier", F.lit(0.5)).withColumn("max_vehicles", F.lit(0).cast("bigint"))
    r = dispatch.validate(df).first()
    assert r["violations"] == ["trip_capacity", "max_vehicles", "extra_trip_multiplier"] and not r["valid"]
    assert dispatch.plan_grid(dispatch.validate(df)).count() == 0


def test_plan_ids_keep_three_digits(spark):
    df = _default_scenario(spark).withColumn("max_vehicles", F.lit(40).cast("bigint"))
    ids = {r["plan_id"] for r in dispatch.plan_grid(dispatch.validate(df)).collect()}
    assert "P160" in ids and "P01" in ids


@pytest.mark.parametrize("cost,final,margin,markup,status", [
    (100.0, 125.0, 20.0, 25.0, "margin_protected"), (80.0, 100.0, 20.0, 25.0, "margin_protected"),
    (60.0, 100.0, 40.0, 66.66666666666667, "rule_protected")])
def test_quote_rules(spark, cost, final, margin, markup, status):
    df = spark.createDataFrame([(cost,)], "cost double")
    r = df.select(*[v.alias(k) for k, v in packages.price_from_cost(F.col("cost"), F.lit(20.0), F.lit(100.0)).items()]).first()
    assert r["final_quote"] == pytest.approx(final) and r["expected_margin_pct"] == pytest.approx(margin)
    assert r["markup_pct"] == pytest.approx(markup) and r["status"] == status


def test_margin_of_100_gets_no_price(spark):
    df = spark.createDataFrame([(50.0, 100.0), (50.0, 150.0)], "cost double, m double")
    rows = df.select(*[v.alias(k) for k, v in packages.price_from_cost(F.col("cost"), F.col("m"), F.lit(100.0)).items()]).collect()
    assert all(r["status"] == "invalid" and r["final_quote"] is None for r in rows)


def test_mean_is_rounded_once(spark):
    rows = [(0.25,)] * 3999 + [(0.55,), (0.55,)]  # 4,001 rows that sum to 1,000.85
    df = spark.createDataFrame(rows, "w double")
    assert df.agg(exact_mean_rounded(F.col("w"), 4)).first()[0] == 0.2501


def test_parcel_profile_keeps_one_column_at_a_time(spark, small_dir, capsys):
    """A plan that repeats every row for each column holds all distinct values of a wide table in one task."""
    parcels.parcel_profile(spark, small_dir).explain()
    assert "Expand" not in capsys.readouterr().out
