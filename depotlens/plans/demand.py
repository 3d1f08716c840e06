"""Model-based pallet planning: a least-squares model of next-period box demand for palletized SKUs.

The model is fitted on a seeded 80% of labelled palletized lines and scores every palletized
line; stock targets, pallets, zones and move-forward advice then follow the same rules as the
formula-demand plan in inventory.py.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import round_half_even
from ..ml.features import FeatureSpec, fit_feature_spec
from ..ml.least_squares import LinearFit, fit_least_squares
from ..ml.metrics import regression_metrics
from ..operators.ordering import rank_within
from ..operators.relational import grouped_counts_with_pct
from ..session import ensure_checkpoint_dir
from ..sources.published import publish_tables, read_published, shared_folder
from .inventory import change_bands, formula_demand, move_priority, with_pallet_placement, with_stock_policy
from .sku_sheets import sku_lines, with_inventory_defaults

SPLIT_SEED = 42
TEST_FRACTION = 0.20
# Seasonal demand factors used by the model are raised to at least this value.
MIN_SEASON_FACTOR = 1.05
DEMAND_NUMERIC = ["boxes", "picks", "volume", "weight", "liq", "frag", "seas", "dist", "stock", "factor",
                  "boxes_30", "picks_30", "stock_pressure", "season_index", "fast_bulky_index", "heavy_liquid_index"]
DEMAND_CATEGORICAL = ["category", "prior_cluster", "current_zone"]
NULL_CATEGORY = "(null)"
LABEL = "next_demand"


def demand_inputs(lines: DataFrame) -> DataFrame:
    """Palletized lines with inventory defaults and the sixteen model inputs."""
    c = F.col
    df = with_inventory_defaults(lines).filter(c("pallet_flag") == 1)
    df = df.withColumn("factor", F.when(c("seas") == 1, F.greatest(c("factor"), F.lit(MIN_SEASON_FACTOR)))
                       .otherwise(c("factor")))
    return df.withColumns({
        "boxes_30": c("boxes") * 30.0, "picks_30": c("picks") * 30.0,
        "stock_pressure": round_half_even(c("stock") / (c("boxes") + 1.0), 2),
        "season_index": round_half_even(c("seas") * (c("factor") - 1.0), 2),
        "fast_bulky_index": round_half_even(c("picks") * c("volume"), 2),
        "heavy_liquid_index": round_half_even(c("weight") * c("liq"), 2),
    })


def holdout_side(seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION):
    """'test' for a seeded pseudo-random fraction of keys, from the key alone."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("upload_id"), F.col("sku_id")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return F.when(u < fraction, "test").otherwise("train")


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = sku_lines(spark, base_dir, keep=("next_demand",))
    return demand_inputs(lines).filter(F.col(LABEL).isNotNull()).withColumn("side", holdout_side())


def sku_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled palletized SKU lines; membership depends only on the key."""
    return labelled(spark, base_dir).select("upload_id", "sku_id", "side")


@dataclass
class DemandModel:
    spec: FeatureSpec
    fit: LinearFit

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.fit.predicted(F.array(*self.spec.columns())))


def fit_demand_model(rows: DataFrame) -> DemandModel:
    """Fit the model on the training side of labelled rows."""
    train = rows.filter(F.col("side") == "train")
    spec = fit_feature_spec(train, DEMAND_NUMERIC, DEMAND_CATEGORICAL, impute=False, null_category=NULL_CATEGORY)
    return DemandModel(spec, fit_least_squares(train, F.array(*spec.columns()), F.col(LABEL)))


def model_metrics(model: DemandModel, rows: DataFrame) -> DataFrame:
    scored = model.predict(rows, "predicted").withColumn("actual", F.col(LABEL))
    return regression_metrics(scored, ["side"]).select("side", "rows", "r2", "mae", "rmse", "mape")


def coefficient_table(spark: SparkSession, model: DemandModel) -> DataFrame:
    rows = [(name, float(c)) for name, c in zip(model.spec.names, model.fit.coefficients)]
    df = spark.createDataFrame(rows + [("(intercept)", model.fit.intercept)], "feature string, raw double")
    coef = round_half_even(F.col("raw"), 2)
    out = df.select("feature", coef.alias("coefficient"), F.abs(coef).alias("magnitude"),
                    F.when(coef > 0, "positive").when(coef < 0, "negative").otherwise("zero").alias("sign"),
                    (F.col("feature") == "(intercept)").alias("_last"))
    ranked = rank_within(out, [], [F.col("_last").asc(), F.col("magnitude").desc(), F.col("feature").asc()], "rank")
    return ranked.drop("_last")


def demand_model(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Fit the demand model, publish its metrics and coefficients, and return the metrics per side: rows, R², MAE, RMSE, MAPE."""
    root = root or shared_folder(spark, "demand-model")
    rows = labelled(spark, base_dir)
    model = fit_demand_model(rows)
    publish_tables(spark, root, {"metrics": lambda: model_metrics(model, rows), "coefficients": lambda: coefficient_table(spark, model)})
    return read_published(spark, root, "metrics")


def demand_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature, coefficient (2 decimals), magnitude and sign, largest magnitude first; the intercept last."""
    return coefficient_table(spark, fit_demand_model(labelled(spark, base_dir)))


def forecast_plan_rows(spark: SparkSession, base_dir: str, model: DemandModel | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    model = model or fit_demand_model(labelled(spark, base_dir))
    lines = demand_inputs(sku_lines(spark, base_dir))
    scored = model.predict(lines, "_raw")
    demand = round_half_even(F.greatest(F.lit(0.0), F.col("_raw")), 0)
    # Stored, because a filter on the advice would otherwise repeat the prediction's long formula wherever the rules use it.
    stocked = with_stock_policy(scored, demand).withColumnRenamed("demand", "predicted_demand").checkpoint()
    return with_pallet_placement(stocked)


PLAN_COLUMNS = ["upload_id", "sku_id", "predicted_demand", "daily_demand", "target_stock", "current_pallets",
                "suggested_pallets", "delta", "zone", "move", "move_reason"]


def demand_forecast_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted demand per palletized SKU line, with stock target, pallets, zone and move-forward advice."""
    return forecast_plan_rows(spark, base_dir).select(*PLAN_COLUMNS)


def backtest(lines: DataFrame, model: DemandModel) -> DataFrame:
    """Per demand method and replenishment interval: would the stock targets of held-out lines have lasted?

    `lines` are cleaned SKU lines with next_demand, the demand observed afterwards.  A target is short if it is below that demand
    over the replenishment and safety days."""
    held_out = lambda rows: rows.filter((F.col("pallet_flag") == 1) & F.col(LABEL).isNotNull() & (holdout_side() == "test"))
    estimated = round_half_even(F.greatest(F.lit(0.0), F.col("_raw")), 0)
    judged = {"formula": with_stock_policy(held_out(with_inventory_defaults(lines)), formula_demand()),
              "model": with_stock_policy(model.predict(held_out(demand_inputs(lines)), "_raw"), estimated)}
    needed = F.col(LABEL) / 30.0 * (F.col("repl_days") + F.col("safety_days"))
    formula, by_model = (rows.select(F.lit(method).alias("method"), "repl_days", "demand", LABEL, (needed - F.col("target_stock")).alias("_lack"))
                         for method, rows in judged.items())
    total = lambda test, boxes: F.coalesce(F.sum(F.when(test, boxes)), F.lit(0.0))
    return formula.unionByName(by_model).groupBy("method", "repl_days").agg(
        F.count("*").alias("lines"), F.avg("demand").alias("mean_estimate"), F.avg(LABEL).alias("mean_actual"),
        F.avg(F.abs(F.col("demand") - F.col(LABEL))).alias("mae"), F.count_if(F.col("_lack") > 0).alias("short_lines"),
        total(F.col("_lack") > 0, F.col("_lack")).alias("short_boxes"), total(F.col("_lack") <= 0, -F.col("_lack")).alias("spare_boxes"))


def stock_policy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock targets from formula demand and from model demand, checked against the demand observed on held-out lines."""
    return backtest(sku_lines(spark, base_dir, keep=(LABEL,)), fit_demand_model(labelled(spark, base_dir)))


def demand_zone_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Palletized SKUs per recommended pallet zone in each sheet under model demand."""
    return grouped_counts_with_pct(forecast_plan_rows(spark, base_dir), ["upload_id"], "zone").select(
        "upload_id", "zone", "sku_count", "pct")


def demand_change_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Palletized SKUs per band of pallet change under model demand, empty bands kept."""
    return change_bands(forecast_plan_rows(spark, base_dir))


def demand_move_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """The move-forward work list under model demand."""
    return move_priority(forecast_plan_rows(spark, base_dir))


def pallet_plan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the pallet planning run."""
    lines = sku_lines(spark, base_dir)
    counts = lines.agg(F.count(F.lit(1)).alias("skus"),
                       F.count_if(F.coalesce(F.col("palletized"), F.lit(0)) == 1).alias("palletized"))
    rows = labelled(spark, base_dir)
    model = fit_demand_model(rows)
    fit = model_metrics(model, rows)
    sides = fit.agg(
        F.coalesce(F.max(F.when(F.col("side") == "train", F.col("rows"))), F.lit(0)).alias("train_rows"),
        F.coalesce(F.max(F.when(F.col("side") == "test", F.col("rows"))), F.lit(0)).alias("test_rows"),
        F.max(F.when(F.col("side") == "test", F.col("r2"))).alias("test_r2"),
        F.max(F.when(F.col("side") == "test", F.col("mae"))).alias("test_mae"),
        F.max(F.when(F.col("side") == "test", F.col("rmse"))).alias("test_rmse"),
        F.max(F.when(F.col("side") == "test", F.col("mape"))).alias("test_mape"))
    plan = forecast_plan_rows(spark, base_dir, model).agg(
        F.avg("predicted_demand").alias("mean_predicted_demand"), F.avg("target_stock").alias("mean_target_stock"),
        F.avg("current_pallets").alias("mean_current_pallets"),
        F.avg("suggested_pallets").alias("mean_suggested_pallets"),
        F.count_if("move").alias("skus_to_move"))
    return (counts.crossJoin(sides).crossJoin(plan)
            .select("skus", "palletized", F.col("train_rows").cast("long"), F.col("test_rows").cast("long"),
                    "test_r2", "test_mae", "test_rmse", "test_mape", "mean_predicted_demand", "mean_target_stock",
                    "mean_current_pallets", "mean_suggested_pallets", "skus_to_move"))
