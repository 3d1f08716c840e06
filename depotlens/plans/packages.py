"""Costed parcels: input domains, fill-in values, the shipper-disjoint holdout, and price rules.

Every job reads distinct packages: a repeated package code is an exact copy of the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.exprs import min_max_scaled, round_half_even
from ..operators.medians import column_medians
from ..operators.ordering import rank_within
from ..operators.relational import domain_table
from ..sources.tables import read_table

NUMERIC_INPUTS = ["monthly_target_packages", "weight_kg", "distance_km", "cod_amount", "declared_value",
                  "pickup_density", "remote_flag", "cod_flag", "insurance_flag", "redelivery_flag", "sameday_flag",
                  "storepickup_flag", "customer_cold_ratio", "customer_remote_ratio", "customer_redelivery_rate"]
CATEGORICAL_INPUTS = ["package_size", "temperature", "destination_region", "customer_type", "industry"]
TARGET = "actual_operational_cost"
# Listed package sizes in reporting order.
PACKAGE_SIZES = ["S60", "S90", "S120", "S150"]
SPLIT_SEED = 42
TEST_SHARE = 0.25
DEFAULT_MARGIN_PCT = 20.0
DEFAULT_FLOOR_PRICE = 100.0


def packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct costed packages."""
    return read_table(spark, base_dir, "costed_packages").dropDuplicates(["package_id"])


def package_size_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packages and shares per listed size; sizes that never occur are kept with 0."""
    counts = (packages(spark, base_dir).filter(F.col("package_size").isin(*PACKAGE_SIZES))
              .groupBy("package_size").agg(F.count(F.lit(1)).alias("_n")))
    sizes = domain_table(spark, "package_size", PACKAGE_SIZES, "size_order")
    rows = sizes.join(F.broadcast(counts), "package_size", "left").withColumn(
        "packages", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
    total = F.sum("packages").over(Window.partitionBy())
    return rows.select("package_size", "size_order", "packages",
                       F.when(total == 0, F.lit(0.0)).otherwise(
                           round_half_even(F.lit(100.0) * F.col("packages") / total, 2)).alias("pct"))


def _long_numeric(df: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_INPUTS]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.feature", "e.value")


def _long_categorical(df: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL_INPUTS]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.feature", "e.value")


def feature_domains(df: DataFrame) -> DataFrame:
    """Minimum and maximum of each numeric input; sorted distinct values of each categorical input."""
    spark = df.sparkSession
    nums = _long_numeric(df).groupBy("feature").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    cats = (_long_categorical(df).filter(F.col("value").isNotNull()).groupBy("feature")
            .agg(F.sort_array(F.collect_set("value")).alias("categories")))
    names = spark.createDataFrame([(c, "numeric") for c in NUMERIC_INPUTS] + [(c, "categorical") for c in CATEGORICAL_INPUTS],
                                  "feature string, kind string")
    return (names.join(nums, "feature", "left").join(cats, "feature", "left")
            .select("feature", "kind", "min_value", "max_value", "categories"))


def package_feature_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value range of every cost-model input."""
    return feature_domains(packages(spark, base_dir))


def fill_values(df: DataFrame) -> DataFrame:
    """Median of each numeric input (mean of the two middle values for an even count) and the most frequent
    value of each categorical input (ties to the smallest); null when an input has no value."""
    spark = df.sparkSession
    medians = spark.createDataFrame(list(column_medians(df, NUMERIC_INPUTS).items()), "feature string, number_value double")
    counts = (_long_categorical(df).filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n")))
    modes = counts.groupBy("feature").agg(
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("text_value"))
    names = spark.createDataFrame([(c, "numeric") for c in NUMERIC_INPUTS] + [(c, "categorical") for c in CATEGORICAL_INPUTS],
                                  "feature string, kind string")
    return (names.join(medians, "feature", "left").join(modes, "feature", "left")
            .select("feature", "kind", "number_value", "text_value"))


def package_imputation_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill-in values for missing cost-model inputs over the whole table."""
    return fill_values(packages(spark, base_dir))


def quoted_price_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely today's quoted prices track measured cost: R², MAE, RMSE, MAPE and mean markup."""
    rows = packages(spark, base_dir).filter(F.col("current_quoted_price").isNotNull())
    err = F.col("current_quoted_price") - F.col(TARGET)
    nonzero = F.col(TARGET) != 0
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"), (F.var_pop(TARGET) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(nonzero, F.lit(100.0) * F.abs(err) / F.col(TARGET))).alias("mape"),
        F.avg(F.when(nonzero, F.lit(100.0) * err / F.col(TARGET))).alias("mean_markup_pct"))
    return agg.select("rows", (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"), "mae", "rmse", "mape",
                      "mean_markup_pct")


def price_from_cost(cost: Column, margin_pct: Column, floor_price: Column) -> dict[str, Column]:
    """Price rules: suggested = cost / (1 - margin/100), final = max(suggested, floor).

    A margin of 100% or more gets status 'invalid' and no prices; otherwise the status says
    whether the floor or the margin set the price."""
    invalid = margin_pct >= 100
    suggested = F.when(~invalid, cost / (F.lit(1.0) - margin_pct / F.lit(100.0)))
    final = F.greatest(suggested, floor_price)
    return {
        "suggested": suggested,
        "final_quote": F.when(~invalid, final),
        "expected_margin_pct": F.when(~invalid, (final - cost) / final * F.lit(100.0)),
        "markup_pct": F.when(~invalid & (cost != 0), (final - cost) / cost * F.lit(100.0)),
        "status": F.when(invalid, "invalid").when(floor_price > suggested, "rule_protected").otherwise("margin_protected"),
    }


def cost_plus_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price every costed parcel from its measured cost at a 20% margin and a floor of 100, against today's price."""
    pk = packages(spark, base_dir).withColumn("cost", F.col(TARGET))
    rules = price_from_cost(F.col("cost"), F.lit(DEFAULT_MARGIN_PCT), F.lit(DEFAULT_FLOOR_PRICE))
    return (pk.withColumns(rules)
            .withColumn("price_gap", F.col("current_quoted_price") - F.col("final_quote"))
            .select("package_id", "cost", "suggested", "final_quote", "expected_margin_pct", "markup_pct", "status",
                    "price_gap"))


def shipper_split(pk: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """One row per shipper: 'test' for the ceil(share x G) shippers with the lowest seeded hash, else 'train'."""
    per = pk.groupBy("customer_id").agg(F.count(F.lit(1)).alias("packages"))
    hashed = per.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id")))
    ranked = rank_within(hashed, [], [F.col("_h").asc(), F.col("customer_id").asc()], "_pos")
    g = per.agg(F.count(F.lit(1)).alias("_g"))
    return (ranked.crossJoin(F.broadcast(g))
            .withColumn("side", F.when(F.col("_pos") <= F.ceil(F.col("_g") * F.lit(test_share)), "test").otherwise("train"))
            .select("customer_id", "side", F.col("packages").cast("long").alias("packages")))


def customer_group_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold out a quarter of shippers with all their parcels; no shipper is on both sides."""
    return shipper_split(packages(spark, base_dir))


# Linear processing rates of a packing station: minutes and cost per unit and per order.
MINUTES_PER_UNIT, SETUP_MINUTES = 20.0, 30.0
COST_PER_UNIT, SETUP_COST = 50.0, 100.0


def production_time_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes and cost per station order from its quantity, both also scaled to 0-1 across valid orders."""
    orders = read_table(spark, base_dir, "production_orders").dropDuplicates(["order_id"])
    valid = F.coalesce(F.col("quantity") >= 1, F.lit(False))
    rated = orders.select(
        "order_id", "quantity", valid.alias("valid"),
        F.when(valid, F.col("quantity") * MINUTES_PER_UNIT + SETUP_MINUTES).alias("minutes"),
        F.when(valid, F.col("quantity") * COST_PER_UNIT + SETUP_COST).alias("cost"))
    span = rated.agg(F.min("minutes").alias("_mlo"), F.max("minutes").alias("_mhi"),
                     F.min("cost").alias("_clo"), F.max("cost").alias("_chi"))
    return (rated.crossJoin(F.broadcast(span))
            .select("order_id", "quantity", "valid", "minutes", "cost",
                    F.when(F.col("valid"), min_max_scaled("minutes", "_mlo", "_mhi")).alias("norm_minutes"),
                    F.when(F.col("valid"), min_max_scaled("cost", "_clo", "_chi")).alias("norm_cost")))


# Reference SQL (DuckDB dialect) over views named costed_packages and production_orders, used by the tests.
_DISTINCT_PACKAGES_SQL = ("SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY package_id) AS k "
                          "FROM costed_packages) WHERE k = 1")

PACKAGE_SIZE_COUNTS_SQL = f"""
WITH s(package_size, size_order) AS (VALUES ('S60', 1), ('S90', 2), ('S120', 3), ('S150', 4)),
c AS (SELECT package_size, count(*) AS n FROM ({_DISTINCT_PACKAGES_SQL}) GROUP BY package_size),
j AS (SELECT s.package_size, s.size_order, coalesce(c.n, 0) AS packages FROM s LEFT JOIN c USING (package_size))
SELECT package_size, size_order, packages,
  CASE WHEN sum(packages) OVER () = 0 THEN 0.0
       ELSE round_even(100.0 * packages / sum(packages) OVER () * 100, 0) / 100 + 0.0 END AS pct
FROM j
"""

PACKAGE_FEATURE_DOMAINS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS feature, 'numeric' AS kind, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) "
     f"AS max_value, NULL::VARCHAR[] AS categories FROM ({_DISTINCT_PACKAGES_SQL})" for c in NUMERIC_INPUTS]
    + [f"SELECT '{c}', 'categorical', NULL, NULL, list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) "
       f"FROM ({_DISTINCT_PACKAGES_SQL})" for c in CATEGORICAL_INPUTS])

PACKAGE_IMPUTATION_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS feature, 'numeric' AS kind, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS number_value, "
     f"NULL::VARCHAR AS text_value FROM ({_DISTINCT_PACKAGES_SQL})" for c in NUMERIC_INPUTS]
    + [f"SELECT '{c}', 'categorical', NULL, (SELECT arg_min(v, (-n, v)) FROM (SELECT {c} AS v, count(*) AS n FROM "
       f"({_DISTINCT_PACKAGES_SQL}) WHERE {c} IS NOT NULL GROUP BY {c}))" for c in CATEGORICAL_INPUTS])

QUOTED_PRICE_METRICS_SQL = f"""
WITH p AS (SELECT actual_operational_cost AS a, current_quoted_price AS q FROM ({_DISTINCT_PACKAGES_SQL})
           WHERE current_quoted_price IS NOT NULL)
SELECT count(*) AS rows, 1 - sum((q - a) * (q - a)) / (var_pop(a) * count(*)) AS r2, avg(abs(q - a)) AS mae,
  sqrt(avg((q - a) * (q - a))) AS rmse, avg(CASE WHEN a <> 0 THEN 100.0 * abs(q - a) / a END) AS mape,
  avg(CASE WHEN a <> 0 THEN 100.0 * (q - a) / a END) AS mean_markup_pct
FROM p
"""

COST_PLUS_QUOTES_SQL = f"""
WITH p AS (SELECT package_id, actual_operational_cost AS cost, current_quoted_price,
                  actual_operational_cost / (1.0 - 20.0 / 100.0) AS suggested FROM ({_DISTINCT_PACKAGES_SQL}))
SELECT package_id, cost, suggested, greatest(suggested, 100.0) AS final_quote,
  (greatest(suggested, 100.0) - cost) / greatest(suggested, 100.0) * 100.0 AS expected_margin_pct,
  CASE WHEN cost <> 0 THEN (greatest(suggested, 100.0) - cost) / cost * 100.0 END AS markup_pct,
  CASE WHEN 100.0 > suggested THEN 'rule_protected' ELSE 'margin_protected' END AS status,
  current_quoted_price - greatest(suggested, 100.0) AS price_gap
FROM p
"""

PRODUCTION_TIME_COST_SQL = """
WITH o AS (SELECT order_id, quantity, coalesce(quantity >= 1, false) AS valid FROM
           (SELECT *, row_number() OVER (PARTITION BY order_id) AS k FROM production_orders) WHERE k = 1),
r AS (SELECT *, CASE WHEN valid THEN quantity * 20.0 + 30.0 END AS minutes,
             CASE WHEN valid THEN quantity * 50.0 + 100.0 END AS cost FROM o),
s AS (SELECT min(minutes) AS mlo, max(minutes) AS mhi, min(cost) AS clo, max(cost) AS chi FROM r)
SELECT order_id, quantity, valid, minutes, cost,
  CASE WHEN valid THEN CASE WHEN mhi - mlo <= 1e-8 + 1e-5 * abs(mlo) THEN 0.0 ELSE (minutes - mlo) / (mhi - mlo) END END
    AS norm_minutes,
  CASE WHEN valid THEN CASE WHEN chi - clo <= 1e-8 + 1e-5 * abs(clo) THEN 0.0 ELSE (cost - clo) / (chi - clo) END END
    AS norm_cost
FROM r, s
"""
