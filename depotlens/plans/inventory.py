"""Stock policy, pallet planning and inventory risk indicators per SKU of each uploaded sheet.

Demand comes from a fixed formula (the model-based variant lives in demand.py).  All rules are
column expressions, so the whole chain is one pass with no shuffle beyond cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import ceil_div, round_half_even, safe_div
from ..operators.ordering import equal_width_histogram, rank_within, running_total, top_k
from ..operators.relational import grouped_counts_with_pct
from .sku_sheets import CLEAN_SKU_LINES_SQL, sku_lines, with_inventory_defaults

r0 = lambda c: round_half_even(c, 0)
r2 = lambda c: round_half_even(c, 2)
r3 = lambda c: round_half_even(c, 3)


def formula_demand() -> Column:
    """Next-period boxes from the planning formula, terms added in this order, at least 1, rounded half-even."""
    c = F.col
    total = (F.lit(100.0) + F.lit(11.5) * c("boxes")) + F.lit(4.5) * c("picks")
    total = total + F.lit(0.28) * c("stock")
    total = total + F.lit(25.0) * c("volume")
    total = total + F.lit(20.0) * c("weight")
    total = total + F.lit(60.0) * c("liq")
    total = total + F.lit(45.0) * c("frag")
    total = total + (c("seas") * (c("factor") - F.lit(1.0))) * F.lit(900.0)
    return r0(F.greatest(F.lit(1.0), total))


def with_stock_policy(df: DataFrame, demand: Column) -> DataFrame:
    """Add demand, daily demand, replenishment and safety days, target stock and pallet counts."""
    picks, seasonal = F.col("picks"), F.col("seas") == 1
    out = df.withColumn("demand", demand).withColumn("daily_demand", r2(F.col("demand") / 30.0))
    repl = (F.when(picks >= 100, 3).when(picks >= 70, 4).when(picks >= 50, 5).when(seasonal, 10).otherwise(7))
    safety = F.when(seasonal, 5).when(picks >= 70, 3).otherwise(2)
    out = out.withColumns({"repl_days": repl.cast("int"), "safety_days": safety.cast("int")})
    out = out.withColumn("target_stock", r0(F.greatest(
        F.lit(1.0), F.col("daily_demand") * (F.col("repl_days") + F.col("safety_days")))))
    return (out.withColumn("current_pallets", ceil_div("stock", "per_pallet"))
            .withColumn("suggested_pallets", ceil_div("target_stock", "per_pallet"))
            .withColumn("delta", F.col("suggested_pallets") - F.col("current_pallets")))


POLICY_COLUMNS = ["upload_id", "sku_id", "demand", "daily_demand", "repl_days", "safety_days", "target_stock",
                  "current_pallets", "suggested_pallets", "delta"]
PLACEMENT_COLUMNS = ["upload_id", "sku_id", "delta", "zone", "move", "move_reason"]


def plan_lines(cleaned: DataFrame) -> DataFrame:
    """Cleaned SKU lines with inventory defaults and the formula-demand stock policy."""
    return with_stock_policy(with_inventory_defaults(cleaned), formula_demand())


def planned_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_lines(sku_lines(spark, base_dir))


def stock_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Formula demand, daily demand, replenishment and safety days, target stock and pallets per SKU."""
    return planned_skus(spark, base_dir).select(*POLICY_COLUMNS)


def with_indicators(df: DataFrame) -> DataFrame:
    """Nine stock and placement risk indicators; a division by zero gives 0."""
    c = F.col
    out = df.withColumns({
        "cover_days": r2(safe_div("stock", "daily_demand")),
        "stock_gap": r0(c("stock") - c("target_stock")),
    })
    out = out.withColumn("stock_gap_ratio", r3(safe_div("stock_gap", "target_stock")))
    return out.withColumns({
        "pallet_gap_ratio": r3((c("current_pallets") - c("suggested_pallets")).cast("double")
                               / F.when(c("suggested_pallets") == 0, F.lit(1)).otherwise(c("suggested_pallets"))),
        "travel_load": r0(c("picks") * c("dist")),
        "fast_far": F.when(c("picks") >= 70, r2(c("dist"))).otherwise(F.lit(0.0)),
        "slow_near": F.when((c("picks") <= 10) & (c("dist") <= 20), 1).otherwise(0).cast("int"),
        "season_pressure": r3(c("seas") * c("factor") * F.greatest(F.lit(0.0), -c("stock_gap_ratio"))),
        "liquid_risk": r2(c("liq") * c("weight") * c("dist")),
    })


INDICATOR_COLUMNS = ["cover_days", "stock_gap", "stock_gap_ratio", "pallet_gap_ratio", "travel_load", "fast_far",
                     "slow_near", "season_pressure", "liquid_risk"]


def inventory_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine stock and placement risk indicators per SKU of each sheet, from formula demand."""
    return with_indicators(planned_skus(spark, base_dir)).select("upload_id", "sku_id", *INDICATOR_COLUMNS)


def with_pallet_placement(df: DataFrame) -> DataFrame:
    """Pallet zone and move-forward advice for palletized SKUs (first matching rule wins)."""
    c = F.col
    seasonal, heavy, large, liquid = c("seas") == 1, c("weight") == 3, c("volume") == 3, c("liq") == 1
    zone = (F.when(seasonal & (c("delta") >= 1), "seasonal_flexible")
            .when((c("picks") >= 70) & (heavy | liquid), "near_low_pallet")
            .when((c("picks") >= 70) & large, "near_bulky")
            .when((c("picks") >= 40) & large, "mid_bulky")
            .when(c("delta") <= -3, "far_pallet")
            .otherwise("mid_pallet"))
    reason = (F.when(seasonal & (c("delta") >= 2), "seasonal_peak")
              .when((c("picks") >= 70) & (c("dist") >= 40) & (c("delta") >= 0), "fast_mover_far")
              .when((c("picks") >= 50) & (c("delta") >= 3), "pallet_growth"))
    return (df.filter(c("pallet_flag") == 1)
            .withColumn("zone", zone).withColumn("move_reason", reason)
            .withColumn("move", c("move_reason").isNotNull()))


def placed_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_pallet_placement(planned_skus(spark, base_dir))


def pallet_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pallet zone and move-forward advice, with the reason, for each palletized SKU."""
    return placed_skus(spark, base_dir).select(*PLACEMENT_COLUMNS)


# Bands of pallet change (suggested minus current pallets): order, label, lowest and highest delta.
PALLET_CHANGE_BANDS = [
    (1, "<=-6", None, -6), (2, "-5..-3", -5, -3), (3, "-2..-1", -2, -1), (4, "0", 0, 0), (5, "1", 1, 1),
    (6, "2..3", 2, 3), (7, "4..5", 4, 5), (8, "6..10", 6, 10), (9, ">10", 11, None),
]


def band_of(delta: Column) -> Column:
    expr = None
    for order, _label, lo, hi in PALLET_CHANGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delta >= lo)
        if hi is not None:
            cond = cond & (delta <= hi)
        expr = F.when(cond, order) if expr is None else expr.when(cond, order)
    return expr


def change_bands(placed: DataFrame) -> DataFrame:
    spark = placed.sparkSession
    bands = spark.createDataFrame([(o, l) for o, l, _, _ in PALLET_CHANGE_BANDS], "band_order int, band string")
    counts = (placed.withColumn("band_order", band_of(F.col("delta")))
              .groupBy("upload_id", "band_order").agg(F.count(F.lit(1)).alias("_n")))
    uploads = placed.select("upload_id").distinct()
    return (uploads.crossJoin(F.broadcast(bands))
            .join(counts, ["upload_id", "band_order"], "left")
            .select("upload_id", "band_order", "band", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("sku_count")))


def pallet_change_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Palletized SKUs per band of pallet change in each sheet, empty bands kept."""
    return change_bands(placed_skus(spark, base_dir))


def move_priority(placed: DataFrame) -> DataFrame:
    movers = placed.filter(F.col("move"))
    ranked = rank_within(movers, ["upload_id"], [F.col("delta").desc(), F.col("picks").desc(),
                                                 F.col("dist").desc(), F.col("sku_id").asc()], "priority")
    return ranked.select("upload_id", "sku_id", "priority", "move_reason", "delta",
                         F.col("picks").alias("daily_picks"), F.col("dist").alias("distance_m"))


def forward_move_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """The move-forward work list: every palletized SKU to move nearer, numbered by urgency per sheet."""
    return move_priority(placed_skus(spark, base_dir))


# Pallet positions per stretch of an upload's line in which released and needed positions are matched.
STRETCH_POSITIONS = 32


def transfer_positions(placed: DataFrame) -> DataFrame:
    """Pass released pallet positions on: the nearest to the busiest SKU in need, until either line of positions ends.

    Each SKU holds a run of places in its line.  Lines are cut into stretches of STRETCH_POSITIONS places, and runs meet stretch by
    stretch, so a large upload is spread over many tasks and no task pairs more than a stretch holds."""
    def line(side: DataFrame, order: list, sku: str) -> DataFrame:
        runs = running_total(side, ["upload_id"], order, "_n", "_end").withColumn("_start", F.col("_end") - F.col("_n"))
        stretches = F.sequence(F.floor(F.col("_start") / STRETCH_POSITIONS), F.floor((F.col("_end") - 1) / STRETCH_POSITIONS))
        return (runs.withColumn("_stretch", F.explode(stretches))
                .select("upload_id", "_stretch", F.col("sku_id").alias(sku), F.greatest("_start", F.col("_stretch") * STRETCH_POSITIONS).alias(f"{sku}_start"),
                        F.least("_end", (F.col("_stretch") + 1) * STRETCH_POSITIONS).alias(f"{sku}_end"), F.col("dist").alias(f"{sku}_distance")))

    released = line(placed.filter("delta < 0").withColumn("_n", -F.col("delta")), [F.col("dist").asc(), F.col("sku_id").asc()], "from_sku")
    needed = line(placed.filter("delta > 0").withColumn("_n", F.col("delta")), [F.col("picks").desc(), F.col("sku_id").asc()], "to_sku")
    shared = F.least("from_sku_end", "to_sku_end") - F.greatest("from_sku_start", "to_sku_start")
    return (released.join(needed, ["upload_id", "_stretch"]).withColumn("_shared", shared).filter("_shared > 0")
            .groupBy("upload_id", "from_sku", "to_sku").agg(F.sum("_shared").alias("positions"), F.first("from_sku_distance").alias("distance_m")))


def pallet_position_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which overstocked SKU hands how many pallet positions to which SKU that needs more, per sheet."""
    return transfer_positions(placed_skus(spark, base_dir))


def largest_pallet_increases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten palletized SKUs per sheet that need the most additional pallets."""
    ranked = top_k(placed_skus(spark, base_dir), ["upload_id"], [F.col("delta").desc(), F.col("sku_id").asc()], 10)
    return ranked.select("upload_id", F.col("rank").cast("int").alias("rank"), "sku_id", "delta")


def cover_days_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of stock cover per sheet in thirty equal-width bins, empty bins kept."""
    ind = with_indicators(planned_skus(spark, base_dir))
    return equal_width_histogram(ind, ["upload_id"], "cover_days", 30)


# Inventory risk rules in reporting order: tag and test.
def risk_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("stockout_risk", (c("cover_days") <= 2) & (c("daily_demand") >= 20)),
        ("overstock", (c("cover_days") >= 45) & (c("picks") <= 20)),
        ("pallet_shortage", c("delta") >= 5),
        ("pallet_excess", c("delta") <= -5),
        ("fast_mover_far", (c("picks") >= 70) & (c("dist") >= 50)),
        ("slow_mover_near", (c("picks") <= 10) & (c("dist") <= 20)),
        ("seasonal_understock", (c("seas") == 1) & (c("factor") >= 1.8) & (c("delta") >= 5)),
        ("heavy_liquid_far", (c("liq") == 1) & (c("weight") == 3) & (c("dist") >= 45)),
    ]


def with_rule_tags(df: DataFrame) -> DataFrame:
    tags = F.filter(F.array(*[F.when(test, F.lit(tag)) for tag, test in risk_rules()]), lambda x: x.isNotNull())
    return df.withColumn("tags", tags).withColumn("tag_count", F.size("tags").cast("int"))


def tagged_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_rule_tags(with_indicators(planned_skus(spark, base_dir)))


def anomaly_rule_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every SKU of each sheet with the inventory risk rules it meets, in rule order."""
    return tagged_skus(spark, base_dir).select("upload_id", "sku_id", "tags", "tag_count")


def sku_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs per product category in each sheet, with percentages; a missing category is its own row."""
    return grouped_counts_with_pct(sku_lines(spark, base_dir), ["upload_id"], "category").select(
        "upload_id", "category", "sku_count", "pct")


def prior_cluster_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of each earlier SKU cluster per sheet: count, codes, and names in code order."""
    lines = sku_lines(spark, base_dir).filter(F.col("prior_cluster").isNotNull())
    grouped = lines.groupBy("upload_id", "prior_cluster").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sort_array(F.collect_list(F.struct("sku_id", "sku_name"))).alias("_m"))
    return grouped.select("upload_id", "prior_cluster", "member_count",
                          F.col("_m.sku_id").alias("sku_ids"), F.col("_m.sku_name").alias("sku_names"))


def strategy_usual_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each storage strategy, the earlier cluster its labelled SKUs most often belong to."""
    train = sku_lines(spark, base_dir).filter((F.col("role") == "Train") & F.col("strategy").isNotNull())
    rows = train.groupBy("strategy").agg(F.count(F.lit(1)).alias("rows"))
    per = (train.filter(F.col("prior_cluster").isNotNull())
           .groupBy("strategy", "prior_cluster").agg(F.count(F.lit(1)).alias("_n")))
    best = per.groupBy("strategy").agg(
        F.min_by("prior_cluster", F.struct(-F.col("_n"), F.col("prior_cluster"))).alias("usual_cluster"))
    return rows.join(best, "strategy", "left").select("strategy", "rows", "usual_cluster")


# Reference SQL (DuckDB dialect) over a view named sku_sheets, used by the tests.
def _r(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0 + 0.0)"


def _cdiv(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"


_INV_BASE_SQL = f"""
SELECT upload_id, sku_id, coalesce(daily_boxes, 0) AS boxes, coalesce(daily_picks, 0) AS picks,
  coalesce(stock_boxes, 0) AS stock, CAST(coalesce(volume_score, 2) AS DOUBLE) AS volume,
  CAST(coalesce(weight_score, 2) AS DOUBLE) AS weight, CAST(coalesce(liquid, 0) AS DOUBLE) AS liq,
  CAST(coalesce(fragile, 0) AS DOUBLE) AS frag, CAST(coalesce(seasonal, 0) AS DOUBLE) AS seas,
  coalesce(palletized, 0) AS pallet_flag, coalesce(distance_m, 0) AS dist,
  CASE WHEN coalesce(boxes_per_pallet, 0) = 0 THEN 1.0 ELSE boxes_per_pallet END AS per_pallet,
  CASE WHEN coalesce(seasonal, 0) <> 1 THEN 1.0 ELSE coalesce(season_factor, 1.0) END AS factor
FROM ({CLEAN_SKU_LINES_SQL})
"""

_POLICY_SQL = f"""
WITH b AS ({_INV_BASE_SQL}),
d AS (SELECT *, {_r("greatest(1.0, 100.0 + 11.5 * boxes + 4.5 * picks + 0.28 * stock + 25.0 * volume + 20.0 * weight"
                    " + 60.0 * liq + 45.0 * frag + seas * (factor - 1.0) * 900.0)", 0)} AS demand FROM b),
e AS (SELECT *, {_r("demand / 30.0", 2)} AS daily_demand,
        CASE WHEN picks >= 100 THEN 3 WHEN picks >= 70 THEN 4 WHEN picks >= 50 THEN 5 WHEN seas = 1 THEN 10 ELSE 7 END
          AS repl_days,
        CASE WHEN seas = 1 THEN 5 WHEN picks >= 70 THEN 3 ELSE 2 END AS safety_days FROM d),
f AS (SELECT *, {_r("greatest(1.0, daily_demand * (repl_days + safety_days))", 0)} AS target_stock FROM e)
SELECT *, CAST(ceil(stock / per_pallet) AS BIGINT) AS current_pallets,
  CAST(ceil(target_stock / per_pallet) AS BIGINT) AS suggested_pallets,
  CAST(ceil(target_stock / per_pallet) AS BIGINT) - CAST(ceil(stock / per_pallet) AS BIGINT) AS delta
FROM f
"""

STOCK_POLICY_SQL = f"""
SELECT upload_id, sku_id, demand, daily_demand, repl_days, safety_days, target_stock, current_pallets,
       suggested_pallets, delta FROM ({_POLICY_SQL})
"""

_INDICATORS_SQL = f"""
WITH p AS ({_POLICY_SQL}),
q AS (SELECT *, {_r(_cdiv("stock", "daily_demand"), 2)} AS cover_days,
        {_r("stock - target_stock", 0)} AS stock_gap FROM p),
r AS (SELECT *, {_r(_cdiv("stock_gap", "target_stock"), 3)} AS stock_gap_ratio FROM q)
SELECT *,
  {_r("(current_pallets - suggested_pallets) / CASE WHEN suggested_pallets = 0 THEN 1 ELSE suggested_pallets END", 3)}
    AS pallet_gap_ratio,
  {_r("picks * dist", 0)} AS travel_load,
  CASE WHEN picks >= 70 THEN {_r("dist", 2)} ELSE 0.0 END AS fast_far,
  CASE WHEN picks <= 10 AND dist <= 20 THEN 1 ELSE 0 END AS slow_near,
  {_r("seas * factor * greatest(0.0, -stock_gap_ratio)", 3)} AS season_pressure,
  {_r("liq * weight * dist", 2)} AS liquid_risk
FROM r
"""

INVENTORY_INDICATORS_SQL = f"""
SELECT upload_id, sku_id, cover_days, stock_gap, stock_gap_ratio, pallet_gap_ratio, travel_load, fast_far,
       slow_near, season_pressure, liquid_risk FROM ({_INDICATORS_SQL})
"""

_PLACEMENT_SQL = f"""
SELECT *,
  CASE WHEN seas = 1 AND delta >= 1 THEN 'seasonal_flexible'
       WHEN picks >= 70 AND (weight = 3 OR liq = 1) THEN 'near_low_pallet'
       WHEN picks >= 70 AND volume = 3 THEN 'near_bulky'
       WHEN picks >= 40 AND volume = 3 THEN 'mid_bulky'
       WHEN delta <= -3 THEN 'far_pallet' ELSE 'mid_pallet' END AS zone,
  CASE WHEN seas = 1 AND delta >= 2 THEN 'seasonal_peak'
       WHEN picks >= 70 AND dist >= 40 AND delta >= 0 THEN 'fast_mover_far'
       WHEN picks >= 50 AND delta >= 3 THEN 'pallet_growth' END AS move_reason
FROM ({_POLICY_SQL}) WHERE pallet_flag = 1
"""

PALLET_PLACEMENT_SQL = f"""
SELECT upload_id, sku_id, delta, zone, move_reason IS NOT NULL AS move, move_reason FROM ({_PLACEMENT_SQL})
"""

PALLET_CHANGE_BANDS_SQL = f"""
WITH p AS ({_PLACEMENT_SQL}),
bands(band_order, band, lo, hi) AS (VALUES (1, '<=-6', NULL, -6), (2, '-5..-3', -5, -3), (3, '-2..-1', -2, -1),
  (4, '0', 0, 0), (5, '1', 1, 1), (6, '2..3', 2, 3), (7, '4..5', 4, 5), (8, '6..10', 6, 10), (9, '>10', 11, NULL))
SELECT u.upload_id, b.band_order, b.band,
  (SELECT count(*) FROM p WHERE p.upload_id = u.upload_id AND (b.lo IS NULL OR p.delta >= b.lo)
     AND (b.hi IS NULL OR p.delta <= b.hi)) AS sku_count
FROM (SELECT DISTINCT upload_id FROM p) u, bands b
"""

FORWARD_MOVE_PRIORITY_SQL = f"""
SELECT upload_id, sku_id,
  CAST(row_number() OVER (PARTITION BY upload_id ORDER BY delta DESC, picks DESC, dist DESC, sku_id) AS INTEGER)
    AS priority, move_reason, delta, picks AS daily_picks, dist AS distance_m
FROM ({_PLACEMENT_SQL}) WHERE move_reason IS NOT NULL
"""

LARGEST_PALLET_INCREASES_SQL = f"""
SELECT * FROM (
  SELECT upload_id, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY delta DESC, sku_id) AS INTEGER) AS rank,
         sku_id, delta
  FROM ({_PLACEMENT_SQL})) WHERE rank <= 10
"""

COVER_DAYS_HISTOGRAM_SQL = f"""
WITH v AS (SELECT upload_id, cover_days AS x FROM ({_INDICATORS_SQL})),
g AS (SELECT upload_id, min(x) AS lo, max(x) AS hi FROM v GROUP BY upload_id),
b AS (SELECT v.upload_id, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 30.0)) AS INTEGER) + 1, 30) END
        AS bin FROM v JOIN g USING (upload_id)),
c AS (SELECT upload_id, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT g.upload_id, s.bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (s.bin - 1) * ((hi - lo) / 30.0) END AS lower,
  CASE WHEN hi = lo THEN lo ELSE lo + s.bin * ((hi - lo) / 30.0) END AS upper,
  coalesce(c.n, 0) AS sku_count
FROM g CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) s
LEFT JOIN c ON c.upload_id = g.upload_id AND c.bin = s.bin
"""

ANOMALY_RULE_TAGS_SQL = f"""
WITH i AS ({_INDICATORS_SQL}),
t AS (SELECT upload_id, sku_id, list_filter([
    CASE WHEN cover_days <= 2 AND daily_demand >= 20 THEN 'stockout_risk' END,
    CASE WHEN cover_days >= 45 AND picks <= 20 THEN 'overstock' END,
    CASE WHEN delta >= 5 THEN 'pallet_shortage' END,
    CASE WHEN delta <= -5 THEN 'pallet_excess' END,
    CASE WHEN picks >= 70 AND dist >= 50 THEN 'fast_mover_far' END,
    CASE WHEN picks <= 10 AND dist <= 20 THEN 'slow_mover_near' END,
    CASE WHEN seas = 1 AND factor >= 1.8 AND delta >= 5 THEN 'seasonal_understock' END,
    CASE WHEN liq = 1 AND weight = 3 AND dist >= 45 THEN 'heavy_liquid_far' END], lambda x: x IS NOT NULL) AS tags FROM i)
SELECT upload_id, sku_id, tags, CAST(len(tags) AS INTEGER) AS tag_count FROM t
"""

SKU_CATEGORY_COUNTS_SQL = f"""
WITH c AS ({CLEAN_SKU_LINES_SQL})
SELECT upload_id, category, count(*) AS sku_count,
  {_r("100.0 * count(*) / sum(count(*)) OVER (PARTITION BY upload_id)", 2)} AS pct
FROM c GROUP BY upload_id, category
"""

PRIOR_CLUSTER_MEMBERS_SQL = f"""
SELECT upload_id, prior_cluster, count(*) AS member_count,
  list(sku_id ORDER BY sku_id) AS sku_ids, list(sku_name ORDER BY sku_id) AS sku_names
FROM ({CLEAN_SKU_LINES_SQL}) WHERE prior_cluster IS NOT NULL GROUP BY upload_id, prior_cluster
"""

STRATEGY_USUAL_CLUSTER_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_SKU_LINES_SQL}) WHERE role = 'Train' AND strategy IS NOT NULL),
n AS (SELECT strategy, prior_cluster, count(*) AS k FROM t WHERE prior_cluster IS NOT NULL GROUP BY ALL),
m AS (SELECT strategy, arg_min(prior_cluster, (-k, prior_cluster)) AS usual_cluster FROM n GROUP BY strategy)
SELECT strategy, count(*) AS rows, any_value(m.usual_cluster) AS usual_cluster
FROM t LEFT JOIN m USING (strategy) GROUP BY strategy
"""

PALLET_POSITION_TRANSFERS_SQL = f"""
WITH p AS ({_PLACEMENT_SQL}),
r AS (SELECT upload_id, sku_id AS from_sku, dist, sum(-delta) OVER w AS stop, sum(-delta) OVER w + delta AS start FROM p WHERE delta < 0
      WINDOW w AS (PARTITION BY upload_id ORDER BY dist, sku_id ROWS UNBOUNDED PRECEDING)),
n AS (SELECT upload_id, sku_id AS to_sku, sum(delta) OVER w AS stop, sum(delta) OVER w - delta AS start FROM p WHERE delta > 0
      WINDOW w AS (PARTITION BY upload_id ORDER BY picks DESC, sku_id ROWS UNBOUNDED PRECEDING))
SELECT upload_id, from_sku, to_sku, CAST(least(r.stop, n.stop) - greatest(r.start, n.start) AS BIGINT) AS positions, dist AS distance_m
FROM r JOIN n USING (upload_id) WHERE least(r.stop, n.stop) > greatest(r.start, n.start)
"""
