"""ABC slotting and re-slotting savings.

SKUs of each uploaded sheet are classed A, B or C by cumulative share of daily picks, given a
storage zone from class and handling needs, and moved no farther than the zone's ideal
distance.  Picker travel cost is picks x distance, before and after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.exprs import round_half_even, safe_div
from ..operators.ordering import exact_percentiles, rank_within, running_total, top_k
from ..session import ensure_checkpoint_dir
from .sku_sheets import CLEAN_SKU_LINES_SQL, sku_lines, with_slotting_defaults

# Cumulative pick-share limits of classes A and B; the rest is C.
CLASS_A_LIMIT = 0.80
CLASS_B_LIMIT = 0.95
# Ideal distance in metres from the main work area by zone prefix.
IDEAL_DISTANCE_M = {"near": 15.0, "mid": 35.0, "far": 60.0}

SLOTTING_COLUMNS = ["upload_id", "sku_id", "daily_picks", "cum_share", "abc_class", "zone", "distance_m",
                    "ideal_m", "target_m", "move", "cost_before", "cost_after", "saved"]


def abc_classify(skus: DataFrame, by: str = "upload_id") -> DataFrame:
    """Add cum_share and abc_class.  Groups whose total picks are 0 give no rows."""
    totals = skus.groupBy(by).agg(F.sum("picks").alias("_total_picks")).filter(F.col("_total_picks") > 0)
    ranked = running_total(skus, [by], [F.col("picks").desc(), F.col("sku_id").asc()], "picks", "_cum_picks")
    share = ranked.join(totals, by).withColumn("cum_share", F.col("_cum_picks") / F.col("_total_picks"))
    return share.withColumn(
        "abc_class",
        F.when(F.col("cum_share") <= CLASS_A_LIMIT, "A").when(F.col("cum_share") <= CLASS_B_LIMIT, "B").otherwise("C"),
    ).drop("_cum_picks", "_total_picks")


def recommend_zone(classified: DataFrame) -> DataFrame:
    cls = F.col("abc_class")
    zone = (F.when(cls == "A", F.when(F.col("heavy") | F.col("is_liquid"), "near_low_pallet")
                   .when(F.col("large"), "near_bulky").otherwise("near_general"))
            .when(cls == "B", F.when(F.col("heavy") | F.col("is_liquid") | F.col("is_fragile"), "mid_low")
                  .when(F.col("large"), "mid_bulky").otherwise("mid_general"))
            .otherwise(F.when(F.col("is_seasonal"), "far_flexible")
                       .when(F.col("large"), "far_bulky").otherwise("far_or_high")))
    return classified.withColumn("zone", zone)


def reslot_savings(zoned: DataFrame) -> DataFrame:
    prefix = F.substring_index(F.col("zone"), "_", 1)
    ideal = (F.when(prefix == "near", IDEAL_DISTANCE_M["near"]).when(prefix == "mid", IDEAL_DISTANCE_M["mid"])
             .when(prefix == "far", IDEAL_DISTANCE_M["far"]).otherwise(50.0))
    return (zoned.withColumn("ideal_m", ideal)
            .withColumn("target_m", F.least(F.col("dist"), F.col("ideal_m")))
            .withColumn("move", F.col("target_m") < F.col("dist"))
            .withColumn("cost_before", F.col("picks") * F.col("dist"))
            .withColumn("cost_after", F.col("picks") * F.col("target_m"))
            .withColumn("saved", F.greatest(F.col("cost_before") - F.col("cost_after"), F.lit(0.0))))


def slot_skus(cleaned: DataFrame) -> DataFrame:
    """The ABC slotting detail for cleaned SKU lines of any number of uploads."""
    skus = with_slotting_defaults(cleaned)
    out = reslot_savings(recommend_zone(abc_classify(skus)))
    return out.select("upload_id", "sku_id", F.col("picks").alias("daily_picks"), "cum_share", "abc_class", "zone",
                      F.col("dist").alias("distance_m"), "ideal_m", "target_m", "move", "cost_before",
                      "cost_after", "saved")


def abc_slotting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded sheet: ABC class, zone, target distance and picker travel saved, one row per SKU."""
    return slot_skus(sku_lines(spark, base_dir))


def class_summary(cleaned: DataFrame, slotted: DataFrame) -> DataFrame:
    slotted = slotted.join(cleaned.select("upload_id", "sku_id", "daily_boxes"), ["upload_id", "sku_id"])
    per_class = slotted.groupBy("upload_id", "abc_class").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.sum(F.coalesce(F.col("daily_boxes"), F.lit(0.0))).alias("total_boxes"),
        F.sum("daily_picks").alias("total_picks"),
        F.sum("cost_before").alias("cost_before"), F.sum("cost_after").alias("cost_after"), F.sum("saved").alias("saved"),
        F.avg("distance_m").alias("avg_distance_m"), F.avg("ideal_m").alias("avg_ideal_m"),
        F.avg("target_m").alias("avg_target_m"))
    upload_picks = per_class.groupBy("upload_id").agg(F.sum("total_picks").alias("_upload_picks"))
    return (per_class.join(upload_picks, "upload_id")
            .withColumn("pick_share", F.col("total_picks") / F.col("_upload_picks"))
            .select("upload_id", "abc_class", "sku_count", "total_boxes", "total_picks", "pick_share",
                    "cost_before", "cost_after", "saved", "avg_distance_m", "avg_ideal_m", "avg_target_m"))


def abc_class_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet and class: SKU count, boxes, picks, pick share, travel costs and mean distances."""
    cleaned = sku_lines(spark, base_dir)
    return class_summary(cleaned, slot_skus(cleaned))


SAVINGS_COLUMNS = ["upload_id", "cost_before", "cost_after", "saved", "saving_rate"]


def savings_totals(slotted: DataFrame) -> DataFrame:
    sums = slotted.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("cost_before").alias("cost_before"), F.sum("cost_after").alias("cost_after"), F.sum("saved").alias("saved"))
    return sums.withColumn("saving_rate", safe_div("saved", "cost_before"))


def reslot_savings_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total picker travel cost before and after ABC re-slotting per sheet, with the saving rate."""
    return savings_totals(abc_slotting(spark, base_dir)).select(*SAVINGS_COLUMNS)


def warehouse_savings_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each warehouse's saving rate per upload in as-of order, with the change from the previous upload.

    A late upload takes its as-of place, whatever its arrival time."""
    cleaned = sku_lines(spark, base_dir, keep=("loaded_at",))
    uploads = cleaned.groupBy("upload_id").agg(
        F.first("warehouse_id").alias("warehouse_id"), F.first("as_of_date").alias("as_of_date"),
        F.max("loaded_at").alias("loaded_at"))
    totals = savings_totals(slot_skus(cleaned))
    w = Window.partitionBy("warehouse_id").orderBy("as_of_date", "loaded_at", "upload_id")
    return (totals.join(uploads, "upload_id")
            .withColumn("prev_saving_rate", F.lag("saving_rate").over(w))
            .withColumn("change", F.col("saving_rate") - F.col("prev_saving_rate"))
            .select("warehouse_id", "upload_id", "as_of_date", "skus", "cost_before", "saved", "saving_rate",
                    "prev_saving_rate", "change"))


# Distance percentile targeted by each of the three busiest activity tiers; tier 4 keeps its place.
TIER_TARGET_PERCENTILES = {1: 0.20, 2: 0.40, 3: 0.50}
# Activity percentiles that separate tiers 1 | 2 | 3 | 4.
TIER_CUTS = {"p75": 0.75, "p50": 0.50, "p25": 0.25}


def percentile_reslot_detail(cleaned: DataFrame) -> DataFrame:
    skus = cleaned.select(
        "upload_id", "sku_id",
        F.coalesce(F.col("daily_boxes"), F.lit(0.0)).alias("boxes"),
        F.coalesce(F.col("daily_picks"), F.lit(0.0)).alias("picks"),
        F.coalesce(F.col("distance_m"), F.lit(50.0)).alias("dist"))
    stats = skus.groupBy("upload_id").agg(
        F.avg("boxes").alias("_mb"), F.stddev_pop("boxes").alias("_sb"),
        F.avg("picks").alias("_mp"), F.stddev_pop("picks").alias("_sp"))
    z = lambda c, m, s: F.when(F.col(s) == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(m)) / F.col(s))
    scored = (skus.join(stats, "upload_id")
              .withColumn("activity", z("boxes", "_mb", "_sb") + z("picks", "_mp", "_sp"))
              .drop("_mb", "_sb", "_mp", "_sp"))
    ensure_checkpoint_dir(cleaned.sparkSession)
    scored = scored.checkpoint()  # summed anew, an activity could differ in its last digit and miss its own percentile
    cuts = exact_percentiles(scored, ["upload_id"], "activity", TIER_CUTS, "sku_id")
    targets = exact_percentiles(scored, ["upload_id"], "dist",
                                {f"t{t}": p for t, p in TIER_TARGET_PERCENTILES.items()}, "sku_id")
    tier = (F.when(F.col("activity") >= F.col("p75"), 1).when(F.col("activity") >= F.col("p50"), 2)
            .when(F.col("activity") >= F.col("p25"), 3).otherwise(4))
    joined = scored.join(cuts, "upload_id").join(targets, "upload_id").withColumn("tier", tier)
    tier_target = (F.when(F.col("tier") == 1, F.col("t1")).when(F.col("tier") == 2, F.col("t2"))
                   .when(F.col("tier") == 3, F.col("t3")).otherwise(F.col("dist")))
    return (joined.withColumn("target_m", F.least(F.col("dist"), tier_target))
            .withColumn("cost_before", F.col("picks") * F.col("dist"))
            .withColumn("cost_after", F.col("picks") * F.col("target_m"))
            .withColumn("saved", F.col("cost_before") - F.col("cost_after"))
            .withColumn("pct_saved", F.when(F.col("cost_before") == 0, F.lit(0.0)).otherwise(
                round_half_even(F.lit(100.0) * F.col("saved") / F.col("cost_before"), 2)))
            .select("upload_id", "sku_id", "activity", F.col("tier").cast("int").alias("tier"),
                    F.col("dist").alias("distance_m"), "target_m", "cost_before", "cost_after", "saved", "pct_saved", "boxes", "picks"))


def percentile_reslot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-slot by activity tier: busier tiers move to fixed distance percentiles of their sheet, never farther."""
    return percentile_reslot_detail(sku_lines(spark, base_dir)).drop("boxes", "picks")


# The short and the long list of the re-slotting move report.
TOP_MOVES_SHORT = 3
TOP_MOVES_LONG = 10


def reslot_top_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet, the ten SKUs whose percentile re-slotting saves the most walking per day, ranked.

    `in_short_list` marks the first three.  Ties on savings go to the lower SKU id.  The row-number
    filter runs as a per-task limit before the shuffle, so each task sends at most ten rows per sheet."""
    moved = percentile_reslot(spark, base_dir).filter(F.col("saved") > 0)
    ranked = top_k(moved, ["upload_id"], [F.col("saved").desc(), F.col("sku_id").asc()], TOP_MOVES_LONG, "move_rank")
    return ranked.select("upload_id", F.col("move_rank").cast("int").alias("move_rank"), "sku_id", "tier",
                         "distance_m", "target_m", "saved", "pct_saved",
                         (F.col("move_rank") <= TOP_MOVES_SHORT).alias("in_short_list"))


# Working days per month and per year used to scale daily savings.
WORKDAYS_PER_MONTH = 22
WORKDAYS_PER_YEAR = 264


def reslot_benefits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet and tier: SKUs, moves, cost before and after, savings per day, month and year."""
    detail = percentile_reslot(spark, base_dir)
    return (detail.groupBy("upload_id", "tier").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.count(F.when(F.col("target_m") < F.col("distance_m"), 1)).alias("moves"),
        F.sum("cost_before").alias("cost_before"), F.sum("cost_after").alias("cost_after"),
        F.sum("saved").alias("saved_per_day"))
        .withColumn("saved_per_month", F.col("saved_per_day") * WORKDAYS_PER_MONTH)
        .withColumn("saved_per_year", F.col("saved_per_day") * WORKDAYS_PER_YEAR))


def reslot_tier_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet and activity tier: mean boxes, picks and distance, the saving per day, the tier's place by each, and its SKUs.

    Place 1 by picks is the busiest tier, by distance the farthest, and by saving the one to re-slot first."""
    tiers = percentile_reslot_detail(sku_lines(spark, base_dir)).groupBy("upload_id", "tier").agg(
        F.avg("boxes").alias("mean_boxes"), F.avg("picks").alias("mean_picks"), F.avg("distance_m").alias("mean_distance_m"),
        F.sum("saved").alias("saved_per_day"), F.sort_array(F.collect_list("sku_id")).alias("sku_ids"))
    place = lambda c: F.row_number().over(Window.partitionBy("upload_id").orderBy(round_half_even(c, 6).desc(), "tier"))
    return tiers.select("upload_id", "tier", "mean_boxes", "mean_picks", "mean_distance_m", "saved_per_day",
                        place("mean_boxes").alias("boxes_rank"), place("mean_picks").alias("picks_rank"),
                        place("mean_distance_m").alias("distance_rank"), place("saved_per_day").alias("saving_rank"), "sku_ids")


def swap_slots(cleaned: DataFrame) -> DataFrame:
    """Share out each sheet's slots anew: the busiest SKU takes the nearest slot, the next one the next nearest.

    A SKU whose slot stays as far away keeps it.  The others take over the slots that SKUs leave at their new distance."""
    skus = with_slotting_defaults(cleaned).select("upload_id", "sku_id", F.col("picks").alias("daily_picks"), F.col("dist").alias("distance_m"))
    busiest = rank_within(skus, ["upload_id"], [F.col("daily_picks").desc(), F.col("distance_m").asc(), F.col("sku_id").asc()], "_place")
    nearest = rank_within(skus.select("upload_id", "sku_id", F.col("distance_m").alias("new_distance_m")), ["upload_id"],
                          [F.col("new_distance_m").asc(), F.col("sku_id").asc()], "_place").drop("sku_id")
    placed = busiest.join(nearest, ["upload_id", "_place"]).withColumn("move", F.col("new_distance_m") != F.col("distance_m"))
    movers = placed.filter("move")
    takers = rank_within(movers.select("upload_id", "new_distance_m", "sku_id"), ["upload_id", "new_distance_m"], ["sku_id"], "_turn")
    leavers = rank_within(movers.select("upload_id", F.col("distance_m").alias("new_distance_m"), F.col("sku_id").alias("_left_by")),
                          ["upload_id", "new_distance_m"], ["_left_by"], "_turn")
    taken = takers.join(leavers, ["upload_id", "new_distance_m", "_turn"]).select("upload_id", "sku_id", "_left_by")
    return (placed.join(taken, ["upload_id", "sku_id"], "left")
            .withColumn("cost_before", F.col("daily_picks") * F.col("distance_m"))
            .withColumn("cost_after", F.col("daily_picks") * F.col("new_distance_m"))
            .select("upload_id", "sku_id", "daily_picks", "distance_m", F.coalesce("_left_by", "sku_id").alias("slot_of"), "new_distance_m",
                    "move", "cost_before", "cost_after", (F.col("cost_before") - F.col("cost_after")).alias("saved")))


def slot_swap_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-slot each sheet within the slots it really has: which slot every SKU takes over, and what that saves or costs."""
    return swap_slots(sku_lines(spark, base_dir))


# Reference SQL (DuckDB dialect) over a view named sku_sheets, used by the tests.
ABC_SLOTTING_SQL = f"""
WITH s AS (
  SELECT upload_id, sku_id, coalesce(daily_picks, 0) AS picks, coalesce(distance_m, 50) AS dist,
         coalesce(weight_score = 3, false) AS heavy, coalesce(volume_score = 3, false) AS large,
         coalesce(liquid, 0) = 1 AS liq, coalesce(fragile, 0) = 1 AS frag, coalesce(seasonal, 0) = 1 AS seas
  FROM ({CLEAN_SKU_LINES_SQL})
), c AS (
  SELECT *, sum(picks) OVER (PARTITION BY upload_id ORDER BY picks DESC, sku_id ROWS UNBOUNDED PRECEDING)
            / sum(picks) OVER (PARTITION BY upload_id) AS cum_share,
         sum(picks) OVER (PARTITION BY upload_id) AS total
  FROM s
), k AS (
  SELECT *, CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM c
  WHERE total > 0
), z AS (
  SELECT *, CASE abc_class
      WHEN 'A' THEN CASE WHEN heavy OR liq THEN 'near_low_pallet' WHEN large THEN 'near_bulky' ELSE 'near_general' END
      WHEN 'B' THEN CASE WHEN heavy OR liq OR frag THEN 'mid_low' WHEN large THEN 'mid_bulky' ELSE 'mid_general' END
      ELSE CASE WHEN seas THEN 'far_flexible' WHEN large THEN 'far_bulky' ELSE 'far_or_high' END END AS zone
  FROM k
), t AS (
  SELECT *, CASE split_part(zone, '_', 1) WHEN 'near' THEN 15.0 WHEN 'mid' THEN 35.0 WHEN 'far' THEN 60.0 ELSE 50.0 END
            AS ideal_m FROM z
)
SELECT upload_id, sku_id, picks AS daily_picks, cum_share, abc_class, zone, dist AS distance_m, ideal_m,
       least(dist, ideal_m) AS target_m, least(dist, ideal_m) < dist AS move,
       picks * dist AS cost_before, picks * least(dist, ideal_m) AS cost_after,
       greatest(picks * dist - picks * least(dist, ideal_m), 0) AS saved
FROM t
"""

RESLOT_SAVINGS_TOTALS_SQL = f"""
SELECT upload_id, sum(cost_before) AS cost_before, sum(cost_after) AS cost_after, sum(saved) AS saved,
       CASE WHEN sum(cost_before) = 0 THEN 0 ELSE sum(saved) / sum(cost_before) END AS saving_rate
FROM ({ABC_SLOTTING_SQL}) GROUP BY upload_id
"""

ABC_CLASS_SUMMARY_SQL = f"""
WITH d AS (
  SELECT a.*, coalesce(c.daily_boxes, 0) AS boxes
  FROM ({ABC_SLOTTING_SQL}) a JOIN ({CLEAN_SKU_LINES_SQL}) c USING (upload_id, sku_id)
)
SELECT upload_id, abc_class, count(*) AS sku_count, sum(boxes) AS total_boxes, sum(daily_picks) AS total_picks,
       sum(daily_picks) / sum(sum(daily_picks)) OVER (PARTITION BY upload_id) AS pick_share,
       sum(cost_before) AS cost_before, sum(cost_after) AS cost_after, sum(saved) AS saved,
       avg(distance_m) AS avg_distance_m, avg(ideal_m) AS avg_ideal_m, avg(target_m) AS avg_target_m
FROM d GROUP BY upload_id, abc_class
"""

WAREHOUSE_SAVINGS_TREND_SQL = f"""
WITH u AS (SELECT upload_id, any_value(warehouse_id) AS warehouse_id, any_value(as_of_date) AS as_of_date,
                  max(loaded_at) AS loaded_at FROM sku_sheets GROUP BY upload_id),
s AS (SELECT upload_id, count(*) AS skus, sum(cost_before) AS cost_before, sum(saved) AS saved,
             CASE WHEN sum(cost_before) = 0 THEN 0 ELSE sum(saved) / sum(cost_before) END AS saving_rate
      FROM ({ABC_SLOTTING_SQL}) GROUP BY upload_id)
SELECT warehouse_id, upload_id, as_of_date, skus, cost_before, saved, saving_rate,
  lag(saving_rate) OVER (PARTITION BY warehouse_id ORDER BY as_of_date, loaded_at, upload_id) AS prev_saving_rate,
  saving_rate - lag(saving_rate) OVER (PARTITION BY warehouse_id ORDER BY as_of_date, loaded_at, upload_id) AS change
FROM s JOIN u USING (upload_id)
"""

PERCENTILE_RESLOT_SQL = f"""
WITH s AS (SELECT upload_id, sku_id, coalesce(daily_boxes, 0) AS boxes, coalesce(daily_picks, 0) AS picks,
                  coalesce(distance_m, 50) AS dist FROM ({CLEAN_SKU_LINES_SQL})),
st AS (SELECT upload_id, avg(boxes) AS mb, stddev_pop(boxes) AS sb, avg(picks) AS mp, stddev_pop(picks) AS sp,
              quantile_cont(dist, 0.2) AS t1, quantile_cont(dist, 0.4) AS t2, quantile_cont(dist, 0.5) AS t3
       FROM s GROUP BY upload_id),
a AS (SELECT s.*, t1, t2, t3, (CASE WHEN sb = 0 THEN 0 ELSE (boxes - mb) / sb END)
                 + (CASE WHEN sp = 0 THEN 0 ELSE (picks - mp) / sp END) AS activity FROM s JOIN st USING (upload_id)),
q AS (SELECT upload_id, quantile_cont(activity, 0.75) AS p75, quantile_cont(activity, 0.5) AS p50,
             quantile_cont(activity, 0.25) AS p25 FROM a GROUP BY upload_id),
t AS (SELECT a.*, CASE WHEN activity >= p75 THEN 1 WHEN activity >= p50 THEN 2 WHEN activity >= p25 THEN 3 ELSE 4 END
             AS tier FROM a JOIN q USING (upload_id)),
g AS (SELECT *, least(dist, CASE tier WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 ELSE dist END) AS target_m FROM t)
SELECT upload_id, sku_id, activity, tier, dist AS distance_m, target_m, picks * dist AS cost_before,
  picks * target_m AS cost_after, picks * dist - picks * target_m AS saved,
  CASE WHEN picks * dist = 0 THEN 0.0
       ELSE round_even(100.0 * (picks * dist - picks * target_m) / (picks * dist) * 100, 0) / 100 + 0.0 END AS pct_saved
FROM g
"""

RESLOT_BENEFITS_SQL = f"""
SELECT upload_id, tier, count(*) AS sku_count, count(*) FILTER (WHERE target_m < distance_m) AS moves,
  sum(cost_before) AS cost_before, sum(cost_after) AS cost_after, sum(saved) AS saved_per_day,
  22 * sum(saved) AS saved_per_month, 264 * sum(saved) AS saved_per_year
FROM ({PERCENTILE_RESLOT_SQL}) GROUP BY upload_id, tier
"""

RESLOT_TIER_RANKING_SQL = f"""
WITH t AS (
  SELECT p.upload_id, tier, avg(coalesce(daily_boxes, 0)) AS mean_boxes, avg(coalesce(daily_picks, 0)) AS mean_picks,
         avg(p.distance_m) AS mean_distance_m, sum(saved) AS saved_per_day, list(p.sku_id ORDER BY p.sku_id) AS sku_ids
  FROM ({PERCENTILE_RESLOT_SQL}) p JOIN ({CLEAN_SKU_LINES_SQL}) c USING (upload_id, sku_id) GROUP BY p.upload_id, tier)
SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY round(mean_boxes, 6) DESC, tier) AS boxes_rank,
  row_number() OVER (PARTITION BY upload_id ORDER BY round(mean_picks, 6) DESC, tier) AS picks_rank,
  row_number() OVER (PARTITION BY upload_id ORDER BY round(mean_distance_m, 6) DESC, tier) AS distance_rank,
  row_number() OVER (PARTITION BY upload_id ORDER BY round(saved_per_day, 6) DESC, tier) AS saving_rank
FROM t
"""

SLOT_SWAP_PLAN_SQL = f"""
WITH s AS (SELECT upload_id, sku_id, coalesce(daily_picks, 0) AS daily_picks, coalesce(distance_m, 50) AS distance_m
           FROM ({CLEAN_SKU_LINES_SQL})),
b AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY daily_picks DESC, distance_m, sku_id) AS place FROM s),
n AS (SELECT upload_id, distance_m AS new_distance_m,
             row_number() OVER (PARTITION BY upload_id ORDER BY distance_m, sku_id) AS place FROM s),
p AS (SELECT *, new_distance_m <> distance_m AS move FROM b JOIN n USING (upload_id, place)),
t AS (SELECT *, row_number() OVER (PARTITION BY upload_id, new_distance_m ORDER BY sku_id) AS turn FROM p WHERE move),
l AS (SELECT upload_id, distance_m AS new_distance_m, sku_id AS left_by,
             row_number() OVER (PARTITION BY upload_id, distance_m ORDER BY sku_id) AS turn FROM p WHERE move)
SELECT upload_id, sku_id, daily_picks, distance_m, left_by AS slot_of, new_distance_m, move, daily_picks * distance_m AS cost_before,
  daily_picks * new_distance_m AS cost_after, daily_picks * distance_m - daily_picks * new_distance_m AS saved
FROM t JOIN l USING (upload_id, new_distance_m, turn)
UNION ALL SELECT upload_id, sku_id, daily_picks, distance_m, sku_id, new_distance_m, move, daily_picks * distance_m,
  daily_picks * new_distance_m, 0 FROM p WHERE NOT move
"""
