"""Slot swaps, pallet transfers, class histories and stock backtests, on made-up rows and by their laws."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotlens.plans import demand
from depotlens.plans.inventory import transfer_positions
from depotlens.plans.slotting import swap_slots
from depotlens.plans.sku_sheets import sku_lines
from depotlens.plans.work_lists import merge_class_history

SHEET = ("upload_id string, sku_id string, daily_picks double, distance_m double, daily_boxes double, weight_score int, volume_score int, "
         "liquid int, fragile int, seasonal int")


def test_no_other_sharing_out_of_slots_costs_less(spark):
    pick = np.random.default_rng(5)
    rows = [(f"u{u}", f"s{k}", float(pick.integers(0, 4)), [None, 10.0, 20.0, 50.0][pick.integers(0, 4)]) for u in range(20) for k in range(u % 6 + 1)]
    got = swap_slots(spark.createDataFrame([(*r, None, None, None, None, None, None) for r in rows], SHEET)).toPandas()
    for upload, sheet in got.groupby("upload_id"):
        now = dict(zip(sheet["sku_id"], sheet["distance_m"]))
        assert sorted(sheet["slot_of"]) == sorted(now) and len(now) == sum(r[0] == upload for r in rows)
        assert all(now[r.slot_of] == r.new_distance_m and r.move == (r.new_distance_m != r.distance_m) and (r.move or r.slot_of == r.sku_id)
                   for r in sheet.itertuples())
        least = min(np.dot(sheet["daily_picks"], order) for order in itertools.permutations(sheet["distance_m"]))
        assert sheet["cost_after"].sum() == pytest.approx(least)


def test_transfers_equal_a_walk_along_both_lines(spark):
    pick = np.random.default_rng(6)
    rows = [(f"u{u}", f"s{k:02d}", int(pick.integers(-90, 90)), float(pick.integers(0, 5)), float(pick.integers(0, 5))) for u in range(6) for k in range(3 * u)]
    got = transfer_positions(spark.createDataFrame(rows, "upload_id string, sku_id string, delta long, dist double, picks double"))
    want = {}
    for upload in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == upload]
        released = [r for r in sorted(own, key=lambda r: (r[3], r[1])) for _ in range(-r[2])]
        needed = [r for r in sorted(own, key=lambda r: (-r[4], r[1])) for _ in range(r[2])]
        for a, b in zip(released, needed):
            want[upload, a[1], b[1], a[3]] = want.get((upload, a[1], b[1], a[3]), 0) + 1
    assert {(r["upload_id"], r["from_sku"], r["to_sku"], r["distance_m"]): r["positions"] for r in got.collect()} == want


def test_class_history_is_the_same_in_any_batches(spark, small_dir, tmp_path):
    lines = sku_lines(spark, small_dir, keep=("loaded_at",))
    early = F.pmod(F.hash("upload_id"), F.lit(2)) == 0
    for batch in (lines.filter(~early), lines.filter(early), lines.filter(~early)):
        merged = merge_class_history(spark, batch, str(tmp_path / "parts"))
    whole = merge_class_history(spark, lines, str(tmp_path / "whole"))
    assert merged.count() == whole.count() > 0 and merged.exceptAll(whole).isEmpty()


def test_both_demand_methods_are_judged_on_the_same_lines(spark, small_dir):
    table = demand.stock_policy_backtest(spark, small_dir).toPandas().set_index(["method", "repl_days"]).sort_index()
    formula, model = table.loc["formula"], table.loc["model"]
    assert (formula["lines"] == model["lines"]).all() and np.allclose(formula["mean_actual"], model["mean_actual"])
    assert formula["lines"].sum() == demand.sku_holdout_split(spark, small_dir).filter("side = 'test'").count() > 0
    assert ((table["mean_estimate"] - table["mean_actual"]).abs() <= table["mae"] + 1e-9).all()
    assert (table["short_lines"] <= table["lines"]).all() and ((table["short_boxes"] > 0) == (table["short_lines"] > 0)).all()
