"""Quote requests unlike the packages that the cost model learned from, per month and model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import month_key, nan_to_null
from ..operators.ordering import running_total
from ..sources.tables import read_table
from .packages import CATEGORICAL_INPUTS, NUMERIC_INPUTS, packages
from .pricing import request_features

INPUT = ["feature", "value"]
MONTH = ["month", "feature"]


def value_counts(df: DataFrame, inputs: list[str], read: Column, keep: list[str]) -> DataFrame:
    """Rows per value of each input, null included: one row per value, so later steps no longer grow with the rows."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), read(c).alias("value")) for c in inputs])
    return df.select(*keep, F.inline(entries)).groupBy(*keep, *INPUT).agg(F.count("*").alias("n"))


def month_sizes(asked: DataFrame) -> DataFrame:
    missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    return asked.groupBy(*MONTH).agg(F.sum("n").alias("requests"), missing.alias("missing"))


def number_drift(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Largest difference between the two shares of values up to any number (the Kolmogorov-Smirnov distance).

    Between two requested values only the packages' share moves, and only upwards, so it is enough to look at each requested value
    and just below it."""
    points = known.unionByName(asked.select(*INPUT, F.lit(0).cast("long").alias("n"))).groupBy(*INPUT).agg(F.sum("n").alias("known"))
    points = running_total(points, ["feature"], ["value"], "known", "known_to")
    domain = known.groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("packages"))
    steps = (running_total(asked, MONTH, ["value"], "n", "asked_to").join(points, INPUT).join(month_sizes(asked).drop("missing"), MONTH)
             .join(F.broadcast(domain), "feature", "left"))  # one row per input
    apart = lambda asked_part, known_part: F.abs(asked_part / F.col("requests") - known_part / F.col("packages"))
    gap = F.greatest(apart(F.col("asked_to"), F.col("known_to")), apart(F.col("asked_to") - F.col("n"), F.col("known_to") - F.col("known")))
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    return steps.groupBy(*MONTH).agg(F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outside"), F.max(gap).alias("drift"))


def category_drift(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Half the sum of all differences in share.  Categories that nobody asked for add the share they have among packages."""
    packages_of = known.groupBy("feature").agg(F.sum("n").alias("packages"))
    shares = (asked.join(known.withColumnRenamed("n", "known"), INPUT, "left").join(month_sizes(asked).drop("missing"), MONTH)
              .join(F.broadcast(packages_of), "feature", "left"))  # one row per input
    known_share = F.coalesce("known", F.lit(0)) / F.col("packages")
    return shares.groupBy(*MONTH).agg(F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("outside"),
                                      ((F.sum(F.abs(F.col("n") / F.col("requests") - known_share)) + 1 - F.sum(known_share)) / 2).alias("drift"))


def input_drift(requests: DataFrame, learned: DataFrame) -> DataFrame:
    """Per month and model input: requests, missing values, values that no package has, and the distance between the distributions."""
    number, text = lambda c: nan_to_null(F.col(c).cast("double")), lambda c: F.col(c).cast("string")
    out = []
    for inputs, read, drift in ((NUMERIC_INPUTS, number, number_drift), (CATEGORICAL_INPUTS, text, category_drift)):
        asked = value_counts(requests, inputs, read, ["month"])
        found = drift(asked.filter("value is not null"), value_counts(learned, inputs, read, []).filter("value is not null"))
        out.append(month_sizes(asked).join(found, MONTH, "left"))
    return out[0].unionByName(out[1]).select(*MONTH, "requests", "missing", F.coalesce("outside", F.lit(0).cast("long")).alias("outside"),
                                             F.when(F.col("drift").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "drift"))).alias("drift"))


def quote_input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch each month's (UTC) quote requests for inputs unlike those of the packages the cost model learned from."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int"))
    requests = request_features(read_table(spark, base_dir, "quote_requests")).withColumn("month", month_key(day))
    return input_drift(requests, packages(spark, base_dir))
