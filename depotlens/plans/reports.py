"""Jobs that publish results as tables: the nightly reports, and landed parcels split into clean and quarantined ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import round_half_even
from ..sources.published import publish_tables, read_published, shared_folder, stored
from . import dispatch, inventory, parcels, slotting
from .sku_sheets import sku_lines

DISPATCH_REPORTS = [
    dispatch.dispatch_plan_grid, dispatch.dispatch_pareto_front, dispatch.dispatch_dominated_plans, dispatch.dispatch_dominance_summary,
    dispatch.dispatch_normalized_front, dispatch.dispatch_front_tradeoffs, dispatch.dispatch_representative_plans, dispatch.dispatch_advice]
PARCEL_REASONS = ["bad_date", "no_package_id", "no_customer", "bad_size_band", "duplicate"]


def nightly_report_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish the slotting, stock, shipper and dispatch reports together; one row per table with its row count.

    Cleaned lines, slotted SKUs and shipper-months are worked out once for all reports that start from them."""
    lines = stored(sku_lines(spark, base_dir))
    slotted = stored(slotting.slot_skus(lines))
    months = stored(parcels.customer_month_features_percent(spark, base_dir))
    planned = inventory.plan_lines(lines)
    placed = inventory.with_pallet_placement(planned)
    return publish_tables(spark, root or shared_folder(spark, "nightly-reports"), {
        "abc_slotting": lambda: slotted,
        "abc_class_summary": lambda: slotting.class_summary(lines, slotted),
        "reslot_savings_totals": lambda: slotting.savings_totals(slotted).select(*slotting.SAVINGS_COLUMNS),
        "stock_policy": lambda: planned.select(*inventory.POLICY_COLUMNS),
        "pallet_placement": lambda: placed.select(*inventory.PLACEMENT_COLUMNS),
        "forward_move_priority": lambda: inventory.move_priority(placed),
        "customer_month_features_percent": lambda: months,
        "customer_profile": lambda: parcels.profile_customers(months),
        "customer_volume_pivot": lambda: parcels.volume_pivot(months),
        **{job.__name__: partial(job, spark, base_dir) for job in DISPATCH_REPORTS}})


def parcel_quality_by_day(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish landed parcels as a clean and a quarantine table, and count per landing day (UTC) how many rows fail which check."""
    root = root or shared_folder(spark, "landed-parcels")
    checked = parcels.validate_parcels(parcels.parcels(spark, base_dir)).drop("duplicate").checkpoint()
    clean, quarantine = parcels.split_valid(checked)
    publish_tables(spark, root, {"clean": lambda: clean.drop("reasons", "valid"), "quarantine": lambda: quarantine.drop("valid")})
    landed = read_published(spark, root, "clean").select("loaded_at", F.array().cast("array<string>").alias("reasons")).unionByName(
        read_published(spark, root, "quarantine").select("loaded_at", "reasons"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    good = F.count_if(F.size("reasons") == 0)
    return landed.groupBy(day.alias("day")).agg(
        F.count("*").alias("rows"), good.alias("clean"), F.count_if(F.size("reasons") > 0).alias("quarantined"),
        *[F.count_if(F.array_contains("reasons", reason)).alias(reason) for reason in PARCEL_REASONS],
        round_half_even(F.lit(100.0) * good / F.count("*"), 2).alias("clean_pct"))
