"""Deterministic jobs against their reference SQL, run by DuckDB over the same tables."""

import importlib

import pytest

from table_checks import assert_same_rows, data_dir

CASES = [
    ("sku_sheets", "sku_sheet_cleaning"),
    ("slotting", "abc_slotting"), ("slotting", "abc_class_summary"), ("slotting", "reslot_savings_totals"),
    ("slotting", "warehouse_savings_trend"), ("slotting", "percentile_reslot"), ("slotting", "reslot_benefits"),
    ("slotting", "reslot_tier_ranking"), ("slotting", "slot_swap_plan"), ("inventory", "pallet_position_transfers"),
    ("dispatch", "depot_standing_plan"), ("work_lists", "warehouse_work_list"), ("work_lists", "abc_class_history"),
    ("inventory", "stock_policy"), ("inventory", "inventory_indicators"), ("inventory", "pallet_placement"),
    ("inventory", "pallet_change_bands"), ("inventory", "forward_move_priority"),
    ("inventory", "largest_pallet_increases"), ("inventory", "cover_days_histogram"),
    ("inventory", "anomaly_rule_tags"), ("inventory", "sku_category_counts"), ("inventory", "prior_cluster_members"),
    ("inventory", "strategy_usual_cluster"),
    ("parcels", "parcel_validation"), ("parcels", "parcel_profile"), ("parcels", "parcel_duplicate_count"),
    ("parcels", "customer_month_features_percent"), ("parcels", "customer_month_features_fraction"),
    ("parcels", "customer_profile"), ("parcels", "customer_volume_pivot"), ("parcels", "late_parcel_report"),
    ("parcels", "shipper_cost_summary"),
    ("packages", "package_size_counts"), ("packages", "package_feature_domains"),
    ("packages", "package_imputation_values"), ("packages", "quoted_price_metrics"), ("packages", "cost_plus_quotes"),
    ("packages", "production_time_cost"),
    ("dispatch", "scenario_validation"), ("dispatch", "dispatch_plan_grid"), ("dispatch", "dispatch_pareto_front"),
    ("dispatch", "dispatch_dominance_summary"), ("dispatch", "dispatch_representative_plans"),
    ("dispatch", "dispatch_front_tradeoffs"), ("dispatch", "dispatch_advice"), ("dispatch", "dispatch_normalized_front"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql(spark, module, name, scale):
    mod = importlib.import_module(f"depotlens.plans.{module}")
    base = data_dir(scale)
    assert_same_rows(getattr(mod, name)(spark, base), getattr(mod, name.upper() + "_SQL"), base)
