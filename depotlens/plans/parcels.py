"""Landed parcel rows: validation, profiling and the shipper-month feature table.

The shipper-month table feeds shipper segmentation.  It has two forms: a percent form
(ratios over all rows of the group, 2 decimals, repeated rows kept) and a fraction form
(whole-row duplicates removed, ratios over parcel volume, 4 decimals).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import exact_mean_rounded, month_key, parse_day, round_half_even
from ..sources.tables import read_table

PARCEL_COLUMNS = ["package_id", "ship_date", "customer_id", "customer_name", "size_band", "size_sum_cm", "weight_kg",
                  "dest_city", "area_type", "temperature", "cod", "time_slot", "outcome", "attempts", "loaded_at"]
# Parcel size bands, lower case as the shipping system writes them.
SIZE_BANDS = ["s60", "s90", "s120", "s150"]
# Text values of the shipping system.
REMOTE_AREA = "偏遠"      # remote delivery area
CHILLED = "低溫"          # chilled temperature layer
NO_TIME_SLOT = "無"       # no delivery time slot booked
FAILED = "配送失敗"       # delivery failed
# Months covered by the volume pivot.
PIVOT_MONTHS = [f"{y}-{m:02d}" for y, m in [(2025, 7), (2025, 8), (2025, 9), (2025, 10), (2025, 11), (2025, 12),
                                              (2026, 1), (2026, 2), (2026, 3), (2026, 4), (2026, 5), (2026, 6)]]

FEATURE_COLUMNS = ["monthly_volume", "avg_weight", "avg_size", "delivery_city_count", "s60_ratio", "s90_ratio",
                   "s120_ratio", "s150_ratio", "remote_ratio", "cold_ratio", "cod_ratio", "timeslot_ratio",
                   "redelivery_ratio", "failure_ratio"]
KEY = ["customer_id", "customer_name", "month"]


def parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "parcels")


def with_ship_day(df: DataFrame) -> DataFrame:
    return df.withColumn("ship_day", parse_day("ship_date"))


def dated(df: DataFrame) -> DataFrame:
    """Rows whose ship date reads as a real date, with ship_day and month."""
    return with_ship_day(df).filter(F.col("ship_day").isNotNull()).withColumn("month", month_key("ship_day"))


def flag_duplicates(df: DataFrame) -> DataFrame:
    """Add `duplicate`: of n equal rows (nulls equal), exactly n - 1 are marked.

    Equal rows are counted, then written out again as often as they came.  Counts are summed before the shuffle, so many copies of
    one row cost no more than one."""
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    return (df.groupBy(*df.columns).agg(F.count("*").alias("_copies")).withColumn("_copy", copy)
            .withColumn("duplicate", F.col("_copy") > 1).drop("_copies", "_copy"))


def validate_parcels(df: DataFrame) -> DataFrame:
    """Every parcel row with its ship day, the reasons it fails, and whether it is valid."""
    checked = flag_duplicates(with_ship_day(df))
    reasons = F.filter(F.array(
        F.when(F.col("ship_day").isNull(), F.lit("bad_date")),
        F.when(F.col("package_id").isNull(), F.lit("no_package_id")),
        F.when(F.col("customer_id").isNull() | F.col("customer_name").isNull(), F.lit("no_customer")),
        F.when(~F.coalesce(F.col("size_band").isin(*SIZE_BANDS), F.lit(False)), F.lit("bad_size_band")),
        F.when(F.col("duplicate"), F.lit("duplicate")),
    ), lambda x: x.isNotNull())
    return checked.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def parcel_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed parcel row with its parsed ship day, every reason it fails, and a valid flag."""
    return validate_parcels(parcels(spark, base_dir)).select(
        "package_id", "customer_id", "ship_date", "loaded_at", "ship_day", "reasons", "valid")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows for the clean table, and rows with reasons for quarantine."""
    return checked.filter(F.col("valid")), checked.filter(~F.col("valid"))


def parcel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every parcels column."""
    df = parcels(spark, base_dir)
    # One column at a time: a task then holds the distinct values of that column only.
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"), F.count_distinct(c).alias("distinct_count"))
        .select(F.lit(c).alias("column_name"), "row_count", "null_count", "distinct_count") for c in df.columns])


def parcel_duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows, distinct rows (nulls equal) and whole-row duplicates of the parcels table."""
    df = parcels(spark, base_dir)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"), "distinct_rows",
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"))


def _matches() -> dict[str, Column]:
    c = F.col
    out = {f"{b}_ratio": c("size_band") == b for b in SIZE_BANDS}
    out.update({
        "remote_ratio": c("area_type") == REMOTE_AREA,
        "cold_ratio": c("temperature") == CHILLED,
        "timeslot_ratio": ~c("time_slot").eqNullSafe(NO_TIME_SLOT),
        "failure_ratio": c("outcome") == FAILED,
    })
    return out


def month_features(rows: DataFrame, form: str = "percent") -> DataFrame:
    """Fourteen features per (customer_id, customer_name, month) from dated parcel rows.

    form='percent': ratios are 100 x matches / group rows, 2 decimals; COD ignores case; missing attempts count as 1.
    form='fraction': ratios are matches / parcel volume, 4 decimals; COD must be upper-case Y; missing attempts never
    count as a redelivery."""
    digits = 2 if form == "percent" else 4
    matches = _matches()
    if form == "percent":
        matches["cod_ratio"] = F.upper(F.col("cod")) == "Y"
        matches["redelivery_ratio"] = F.coalesce(F.col("attempts"), F.lit(1)) >= 2
    else:
        matches["cod_ratio"] = F.col("cod") == "Y"
        matches["redelivery_ratio"] = F.col("attempts") >= 2
    keyed = rows.filter(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count("package_id").alias("monthly_volume"),
            exact_mean_rounded("weight_kg", digits).alias("avg_weight"),
            exact_mean_rounded("size_sum_cm", digits).alias("avg_size"),
            F.count_distinct("dest_city").alias("delivery_city_count")]
    aggs += [F.count_if(F.coalesce(test, F.lit(False))).alias(f"_{name}") for name, test in matches.items()]
    grouped = keyed.groupBy(*KEY).agg(*aggs)
    if form == "percent":
        ratio = lambda name: round_half_even(F.lit(100.0) * F.col(f"_{name}") / F.col("_rows"), digits)
    else:
        ratio = lambda name: F.when(F.col("monthly_volume") == 0, F.lit(None).cast("double")).otherwise(
            round_half_even(F.col(f"_{name}") / F.col("monthly_volume"), digits))
    names = ["s60_ratio", "s90_ratio", "s120_ratio", "s150_ratio", "remote_ratio", "cold_ratio", "cod_ratio",
             "timeslot_ratio", "redelivery_ratio", "failure_ratio"]
    return grouped.select(*KEY, "monthly_volume",
                          "avg_weight", "avg_size",
                          "delivery_city_count", *[ratio(n).alias(n) for n in names])


def customer_month_features_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen features per shipper and month from raw parcels, percent form: the clustering input."""
    return month_features(dated(parcels(spark, base_dir)), "percent")


def customer_month_features_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen features per shipper and month, fraction form: duplicates removed, ratios over parcel volume."""
    return month_features(dated(parcels(spark, base_dir).dropDuplicates()), "fraction")


PROFILE_MEANS = ["avg_weight", "avg_size", "remote_ratio", "cold_ratio", "cod_ratio", "timeslot_ratio",
                 "redelivery_ratio", "failure_ratio"]


def profile_customers(monthly: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("months"),
            exact_mean_rounded("monthly_volume", 2).alias("avg_monthly_volume")]
    aggs += [exact_mean_rounded(c, 2).alias(c) for c in PROFILE_MEANS]
    return monthly.groupBy("customer_id", "customer_name").agg(*aggs)


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shipper's unweighted mean of its monthly percent features."""
    return profile_customers(customer_month_features_percent(spark, base_dir))


def volume_pivot(monthly: DataFrame, months: list[str] = PIVOT_MONTHS) -> DataFrame:
    wide = monthly.groupBy("customer_id", "customer_name").pivot("month", months).agg(F.first("monthly_volume"))
    return wide.select("customer_id", "customer_name",
                       *[F.col(m).cast("long").alias("v_" + m.replace("-", "_")) for m in months])


def customer_volume_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly parcel volume per shipper across the year as one wide row; null where it shipped nothing."""
    return volume_pivot(customer_month_features_percent(spark, base_dir))


DAY_MICROS = 86_400_000_000
LATE_AFTER_DAYS = 5


def late_parcel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ship month and shipper: rows, rows that landed 5 or more days after shipping, and the longest delay."""
    rows = dated(parcels(spark, base_dir)).filter(F.col("customer_id").isNotNull())
    lag = F.unix_micros("loaded_at") - F.unix_date("ship_day").cast("long") * F.lit(DAY_MICROS)
    return (rows.withColumn("_lag", lag).groupBy("month", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") >= LATE_AFTER_DAYS * DAY_MICROS).alias("late_rows"),
        F.floor(F.max("_lag") / F.lit(DAY_MICROS)).cast("long").alias("max_lag_days")))


def approx_distinct_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct parcel codes per shipper and month (HyperLogLog sketch, about 1% relative error; small groups are near exact)."""
    rows = dated(parcels(spark, base_dir)).filter(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id", "month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("package_id", 14)), F.lit(0)).cast("long").alias("parcels_estimate"))


def parcel_weight_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of parcel weight per shipper and month."""
    rows = (dated(parcels(spark, base_dir))
            .filter(F.col("customer_id").isNotNull() & F.col("weight_kg").isNotNull()))
    q = F.percentile_approx("weight_kg", [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("customer_id", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def shipper_cost_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost-to-serve per shipper: packages, mean cost, mean quoted price, realized margin and parcels per month."""
    pk = read_table(spark, base_dir, "costed_packages").dropDuplicates(["package_id"])
    quoted = F.col("current_quoted_price").isNotNull()
    costs = pk.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("packages"), F.avg("actual_operational_cost").alias("mean_cost"),
        F.count_if(quoted).alias("quoted_packages"), F.avg("current_quoted_price").alias("mean_quoted"),
        F.sum("current_quoted_price").alias("_price"),
        F.sum(F.when(quoted, F.col("actual_operational_cost"))).alias("_cost"))
    margin = F.when(F.coalesce(F.col("_price"), F.lit(0.0)) == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("_price") - F.col("_cost")) / F.col("_price"))
    volume = (dated(parcels(spark, base_dir)).filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg((F.count(F.lit(1)) / F.count_distinct("month")).alias("parcels_per_month")))
    return (costs.join(volume, "customer_id", "left")
            .select("customer_id", "packages", "mean_cost", "quoted_packages", "mean_quoted",
                    margin.alias("realized_margin_pct"), "parcels_per_month"))


# Reference SQL (DuckDB dialect) over views named parcels and costed_packages, used by the tests.
_STRIP_DATE = "regexp_replace(regexp_replace(ship_date, '^[\\s\\pZ\\x{85}]+', ''), '[\\s\\pZ\\x{85}]+$', '')"
_SHIP_DAY_SQL = (f"CASE WHEN regexp_full_match({_STRIP_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 f"THEN CAST(try_strptime({_STRIP_DATE}, '%Y-%m-%d') AS DATE) "
                 f"WHEN regexp_full_match({_STRIP_DATE}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
                 f"THEN CAST(try_strptime({_STRIP_DATE}, '%Y/%m/%d') AS DATE) END")
_DATED_SQL = f"SELECT *, strftime(ship_day, '%Y-%m') AS month FROM (SELECT *, {_SHIP_DAY_SQL} AS ship_day FROM parcels) WHERE ship_day IS NOT NULL"


def _r(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0 + 0.0)"


def _mean(x: str, d: int) -> str:
    """Exact half-even rounding of a mean, by integer arithmetic on the micro-unit sum."""
    num = f"(CAST(round(sum(CAST({x} AS DECIMAL(30,6))) * 1000000) AS HUGEINT) * {10 ** d})"
    den = f"(CAST(count({x}) AS HUGEINT) * 1000000)"
    q, r = f"({num} // {den})", f"({num} % {den})"
    return (f"CASE WHEN count({x}) = 0 THEN NULL ELSE CAST(({q} + CASE WHEN 2 * {r} > {den} THEN 1 "
            f"WHEN 2 * {r} = {den} THEN {q} % 2 ELSE 0 END) AS DOUBLE) / {10 ** d}.0 END")


def _features_sql(source: str, form: str) -> str:
    d = 2 if form == "percent" else 4
    den = "count(*)" if form == "percent" else "count(package_id)"
    scale = "100.0 * " if form == "percent" else ""
    cod = "upper(cod) = 'Y'" if form == "percent" else "cod = 'Y'"
    redel = "coalesce(attempts, 1) >= 2" if form == "percent" else "attempts >= 2"
    tests = {"s60_ratio": "size_band = 's60'", "s90_ratio": "size_band = 's90'", "s120_ratio": "size_band = 's120'",
             "s150_ratio": "size_band = 's150'", "remote_ratio": "area_type = '偏遠'", "cold_ratio": "temperature = '低溫'",
             "cod_ratio": cod, "timeslot_ratio": "time_slot IS DISTINCT FROM '無'", "redelivery_ratio": redel,
             "failure_ratio": "outcome = '配送失敗'"}
    ratios = ",\n".join(
        f"CASE WHEN {den} = 0 THEN NULL ELSE {_r(f'{scale}count(*) FILTER (WHERE {t}) / {den}', d)} END AS {n}"
        for n, t in tests.items())
    return f"""
SELECT customer_id, customer_name, month, count(package_id) AS monthly_volume,
  {_mean('weight_kg', d)} AS avg_weight, {_mean('size_sum_cm', d)} AS avg_size,
  count(DISTINCT dest_city) AS delivery_city_count,
  {ratios}
FROM ({source}) WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
GROUP BY customer_id, customer_name, month
"""


CUSTOMER_MONTH_FEATURES_PERCENT_SQL = _features_sql(_DATED_SQL, "percent")
CUSTOMER_MONTH_FEATURES_FRACTION_SQL = _features_sql(
    f"SELECT *, strftime(ship_day, '%Y-%m') AS month FROM (SELECT *, {_SHIP_DAY_SQL} AS ship_day FROM "
    f"(SELECT DISTINCT * FROM parcels)) WHERE ship_day IS NOT NULL", "fraction")

CUSTOMER_PROFILE_SQL = f"""
SELECT customer_id, customer_name, count(*) AS months, {_mean('monthly_volume', 2)} AS avg_monthly_volume,
  {', '.join(f"{_mean(c, 2)} AS {c}" for c in PROFILE_MEANS)}
FROM ({CUSTOMER_MONTH_FEATURES_PERCENT_SQL}) GROUP BY customer_id, customer_name
"""

CUSTOMER_VOLUME_PIVOT_SQL = f"""
SELECT customer_id, customer_name,
  {', '.join(f"max(monthly_volume) FILTER (WHERE month = '{m}') AS v_{m.replace('-', '_')}" for m in PIVOT_MONTHS)}
FROM ({CUSTOMER_MONTH_FEATURES_PERCENT_SQL}) GROUP BY customer_id, customer_name
"""

PARCEL_DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM parcels) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM parcels)) AS distinct_rows,
  (SELECT count(*) FROM parcels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM parcels)) AS duplicate_rows
"""

PARCEL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) "
    f"+ count(*) FILTER (WHERE {'isnan(' + c + ')' if c in ('size_sum_cm', 'weight_kg') else 'false'}) AS null_count, "
    f"count(DISTINCT {'CASE WHEN NOT isnan(' + c + ') THEN ' + c + ' END' if c in ('size_sum_cm', 'weight_kg') else c}) "
    f"AS distinct_count FROM parcels" for c in PARCEL_COLUMNS)

PARCEL_VALIDATION_SQL = f"""
WITH v AS (SELECT *, {_SHIP_DAY_SQL} AS ship_day,
             row_number() OVER (PARTITION BY package_id, ship_date, customer_id, customer_name, size_band, size_sum_cm,
               weight_kg, dest_city, area_type, temperature, cod, time_slot, outcome, attempts, loaded_at) AS copy_no
           FROM parcels)
SELECT package_id, customer_id, ship_date, loaded_at, ship_day,
  list_filter([CASE WHEN ship_day IS NULL THEN 'bad_date' END,
               CASE WHEN package_id IS NULL THEN 'no_package_id' END,
               CASE WHEN customer_id IS NULL OR customer_name IS NULL THEN 'no_customer' END,
               CASE WHEN size_band IS NULL OR size_band NOT IN ('s60', 's90', 's120', 's150') THEN 'bad_size_band' END,
               CASE WHEN copy_no > 1 THEN 'duplicate' END], lambda x: x IS NOT NULL) AS reasons,
  ship_day IS NOT NULL AND package_id IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL
    AND coalesce(size_band IN ('s60', 's90', 's120', 's150'), false) AND copy_no = 1 AS valid
FROM v
"""

LATE_PARCEL_REPORT_SQL = f"""
WITH d AS (SELECT *, epoch_us(loaded_at) - epoch_us(CAST(ship_day AS TIMESTAMPTZ)) AS lag
           FROM ({_DATED_SQL}) WHERE customer_id IS NOT NULL)
SELECT month, customer_id, count(*) AS rows, count(*) FILTER (WHERE lag >= 5 * 86400000000) AS late_rows,
  CAST(floor(max(lag) / 86400000000.0) AS BIGINT) AS max_lag_days
FROM d GROUP BY month, customer_id
"""

SHIPPER_COST_SUMMARY_SQL = f"""
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY package_id) AS k FROM costed_packages) WHERE k = 1),
c AS (SELECT customer_id, count(*) AS packages, avg(actual_operational_cost) AS mean_cost,
        count(current_quoted_price) AS quoted_packages, avg(current_quoted_price) AS mean_quoted,
        sum(current_quoted_price) AS price,
        sum(actual_operational_cost) FILTER (WHERE current_quoted_price IS NOT NULL) AS cost FROM p GROUP BY customer_id),
v AS (SELECT customer_id, count(*) / count(DISTINCT month) AS parcels_per_month FROM ({_DATED_SQL})
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, packages, mean_cost, quoted_packages, mean_quoted,
  CASE WHEN coalesce(price, 0) = 0 THEN NULL ELSE 100.0 * (price - cost) / price END AS realized_margin_pct,
  parcels_per_month
FROM c LEFT JOIN v USING (customer_id)
"""
