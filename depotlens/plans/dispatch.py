"""Dispatch planning: fleet plans of each depot-month scenario and their time-cost trade-off.

For n vehicles and e extra trips per day a plan takes
    days = s/H + Q / (n·C·(b + e))
and costs handling Q·h + vehicles n·v + trips t·n·(b + e)·days + labour (w·H)·n·days
+ surcharge (t·(m − 1))·n·e·days.  Plans are enumerated with `sequence`/`explode` per
scenario, the non-dominated front is found with one ordered window, and the cheapest,
fastest and compromise plans are picked with `min_by`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.exprs import min_max_scaled, ratio_or_zero, round_half_even
from ..sources.tables import read_table

# Parameter defaults of a dispatch scenario.
DEFAULTS = {
    "demand": 600, "trip_capacity": 50, "base_trips": 2, "setup_hours": 2.0, "hours_per_day": 8.0,
    "handling_cost": 15.0, "vehicle_cost": 1200.0, "trip_cost": 800.0, "hourly_wage": 250.0,
    "extra_trip_multiplier": 1.5, "min_vehicles": 1, "max_vehicles": 8, "min_extra_trips": 0, "max_extra_trips": 3,
}
COUNT_PARAMETERS = ["demand", "trip_capacity", "base_trips", "min_vehicles", "max_vehicles", "min_extra_trips",
                    "max_extra_trips"]
PARAMETERS = list(DEFAULTS)


def with_defaults(scenarios: DataFrame) -> DataFrame:
    cols = {}
    for name, default in DEFAULTS.items():
        kind = "long" if name in COUNT_PARAMETERS else "double"
        cols[name] = F.coalesce(F.col(name).cast(kind), F.lit(default).cast(kind))
    return scenarios.withColumns(cols)


def range_rules() -> list[tuple[str, Column]]:
    """The ten parameter range rules, in reporting order, each named by its parameter."""
    c = F.col
    return [
        ("demand", c("demand") > 0), ("trip_capacity", c("trip_capacity") > 0), ("base_trips", c("base_trips") > 0),
        ("hours_per_day", c("hours_per_day") > 0), ("min_vehicles", c("min_vehicles") > 0),
        ("setup_hours", c("setup_hours") >= 0), ("min_extra_trips", c("min_extra_trips") >= 0),
        ("max_vehicles", c("max_vehicles") >= c("min_vehicles")),
        ("max_extra_trips", c("max_extra_trips") >= c("min_extra_trips")),
        ("extra_trip_multiplier", c("extra_trip_multiplier") >= 1),
    ]


def validate(scenarios: DataFrame) -> DataFrame:
    """Add `violations` (broken rules in order) and `valid`."""
    broken = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in range_rules()]), lambda x: x.isNotNull())
    return with_defaults(scenarios).withColumn("violations", broken).withColumn("valid", F.size("violations") == 0)


def scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dispatch_scenarios")


def scenario_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dispatch scenario with every range rule it breaks."""
    return validate(scenarios(spark, base_dir)).select("scenario_id", "valid", "violations")


def plan_grid(validated: DataFrame) -> DataFrame:
    """Every (vehicles, extra trips) plan of each valid scenario, with days and the five cost parts."""
    c = F.col
    ok = validated.filter(c("valid"))
    grid = (ok.withColumn("vehicles", F.explode(F.sequence(c("min_vehicles"), c("max_vehicles"))))
            .withColumn("extra_trips", F.explode(F.sequence(c("min_extra_trips"), c("max_extra_trips")))))
    n, e = c("vehicles"), c("extra_trips")
    plan_no = (n - c("min_vehicles")) * (c("max_extra_trips") - c("min_extra_trips") + 1) + (e - c("min_extra_trips")) + 1
    days = c("setup_hours") / c("hours_per_day") + c("demand").cast("double") / (
        n * c("trip_capacity") * (c("base_trips") + e)).cast("double")
    out = (grid.withColumn("plan_no", plan_no.cast("long"))
           .withColumn("plan_id", F.format_string("P%02d", c("plan_no")))
           .withColumn("days", days))
    out = out.withColumns({
        "handling": c("demand") * c("handling_cost"),
        "vehicles_cost": n * c("vehicle_cost"),
        "trips": c("trip_cost") * n * (c("base_trips") + e) * c("days"),
        "labour": (c("hourly_wage") * c("hours_per_day")) * n * c("days"),
        "surcharge": (c("trip_cost") * (c("extra_trip_multiplier") - 1)) * n * e * c("days"),
    })
    return out.withColumn("total_cost", c("handling") + c("vehicles_cost") + c("trips") + c("labour") + c("surcharge"))


PLAN_COLUMNS = ["scenario_id", "plan_id", "vehicles", "extra_trips", "days", "handling", "vehicles_cost", "trips",
                "labour", "surcharge", "total_cost"]


def dispatch_plan_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fleet plan of each valid scenario with its delivery days and cost parts."""
    return plan_grid(validate(scenarios(spark, base_dir))).select(*PLAN_COLUMNS)


def mark_front(plans: DataFrame, by: str = "scenario_id") -> DataFrame:
    """Add `on_front`: no other plan of the scenario is at least as fast and as cheap and better in one.

    In (days, cost) order a plan is on the front exactly when the running minimum of
    (cost, days) is the plan's own point, which keeps equal points and needs one sort."""
    w = Window.partitionBy(by).orderBy("days", "total_cost", "plan_no").rowsBetween(Window.unboundedPreceding, 0)
    point = F.struct(F.col("total_cost").alias("c"), F.col("days").alias("d"))
    return plans.withColumn("on_front", F.min(point).over(w) == point)


def front_plans(plans: DataFrame) -> DataFrame:
    front = mark_front(plans).filter(F.col("on_front"))
    w = Window.partitionBy("scenario_id").orderBy("days", "plan_no")
    return front.withColumn("front_rank", F.row_number().over(w).cast("int"))


def _plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_grid(validate(scenarios(spark, base_dir)))


def dispatch_pareto_front(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scenario, the plans no other plan beats on both delivery time and cost."""
    return front_plans(_plans(spark, base_dir)).select("scenario_id", "plan_id", "days", "total_cost", "front_rank")


def dominated_plans(plans: DataFrame) -> DataFrame:
    """Plans off the front, each with the cheapest plan that is no slower: that one is never dearer, and better on one of the two."""
    w = Window.partitionBy("scenario_id").orderBy("days", "total_cost", "plan_no").rowsBetween(Window.unboundedPreceding, 0)
    better = F.min(F.struct("total_cost", "days", "plan_no", "plan_id")).over(w)
    return (mark_front(plans).withColumn("_better", better).filter(~F.col("on_front"))
            .select("scenario_id", "plan_id", "days", "total_cost", F.col("_better.plan_id").alias("dominated_by"),
                    (F.col("days") - F.col("_better.days")).alias("days_lost"), (F.col("total_cost") - F.col("_better.total_cost")).alias("cost_lost")))


def dispatch_dominated_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dominated fleet plan with one plan that beats it, and what it loses against that."""
    return dominated_plans(_plans(spark, base_dir))


def dominance_summary(plans: DataFrame) -> DataFrame:
    marked = mark_front(plans)
    counts = marked.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("plans"),
                                                F.count_if("on_front").alias("front_plans"))
    pct = lambda c: round_half_even(F.lit(100.0) * F.col(c) / F.col("plans"), 2)
    return (counts.withColumn("dominated_plans", F.col("plans") - F.col("front_plans"))
            .select("scenario_id", "plans", "front_plans", "dominated_plans", pct("front_plans").alias("front_pct"),
                    pct("dominated_plans").alias("dominated_pct")))


def dispatch_dominance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scenario: plans, plans on the time-cost front, dominated plans and their shares."""
    return dominance_summary(_plans(spark, base_dir))


def normalized_front(front: DataFrame, by: str = "scenario_id") -> DataFrame:
    w = Window.partitionBy(by)
    out = (front.withColumn("norm_days", min_max_scaled("days", F.min("days").over(w), F.max("days").over(w)))
           .withColumn("norm_cost", min_max_scaled("total_cost", F.min("total_cost").over(w), F.max("total_cost").over(w))))
    return out.withColumn("distance", F.sqrt(F.col("norm_days") ** 2 + F.col("norm_cost") ** 2))


def dispatch_normalized_front(spark: SparkSession, base_dir: str) -> DataFrame:
    """Front plans with days and cost scaled to 0-1 per scenario and their distance from the ideal point."""
    return normalized_front(front_plans(_plans(spark, base_dir))).select(
        "scenario_id", "plan_id", "norm_days", "norm_cost", "distance")


_PLAN_STRUCT = ["plan_id", "plan_no", "vehicles", "extra_trips", "days", "total_cost"]


def representatives(plans: DataFrame) -> DataFrame:
    """Cheapest and fastest plan over all plans and the compromise plan of the front, one row each per scenario."""
    plan = F.struct(*_PLAN_STRUCT)
    ends = plans.groupBy("scenario_id").agg(
        F.min_by(plan, F.struct("total_cost", "plan_no")).alias("cheapest"),
        F.min_by(plan, F.struct("days", "plan_no")).alias("fastest"))
    comp = (normalized_front(front_plans(plans)).groupBy("scenario_id")
            .agg(F.min_by(F.struct(*_PLAN_STRUCT, "distance"), F.struct("distance", "days", "plan_no")).alias("compromise")))
    joined = ends.join(comp, "scenario_id")
    null_d = F.lit(None).cast("double")
    roles = F.array(
        F.struct(F.lit("cheapest").alias("role"), F.col("cheapest").alias("p"), null_d.alias("distance")),
        F.struct(F.lit("fastest").alias("role"), F.col("fastest").alias("p"), null_d.alias("distance")),
        F.struct(F.lit("compromise").alias("role"),
                 F.struct(*[F.col(f"compromise.{c}").alias(c) for c in _PLAN_STRUCT]).alias("p"),
                 F.col("compromise.distance").alias("distance")))
    return (joined.select("scenario_id", F.inline(roles))
            .select("scenario_id", "role", "p.plan_id", "p.plan_no", "p.vehicles", "p.extra_trips", "p.days",
                    "p.total_cost", "distance"))


REPRESENTATIVE_COLUMNS = ["scenario_id", "role", "plan_id", "vehicles", "extra_trips", "days", "total_cost", "distance"]


def dispatch_representative_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scenario: the cheapest, the fastest and the compromise plan nearest the ideal point."""
    return representatives(_plans(spark, base_dir)).select(*REPRESENTATIVE_COLUMNS)


def front_tradeoffs(plans: DataFrame) -> DataFrame:
    cheapest = plans.groupBy("scenario_id").agg(
        F.min_by(F.struct("days", "total_cost"), F.struct("total_cost", "plan_no")).alias("ch"))
    front = front_plans(plans).join(cheapest, "scenario_id")
    saved = F.col("ch.days") - F.col("days")
    added = F.col("total_cost") - F.col("ch.total_cost")
    return front.select("scenario_id", "plan_id", saved.alias("time_saved_days"), added.alias("cost_added"),
                        ratio_or_zero(F.lit(100.0) * saved, "ch.days").alias("time_saved_pct"),
                        ratio_or_zero(F.lit(100.0) * added, "ch.total_cost").alias("cost_added_pct"))


def dispatch_front_tradeoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each front plan: days saved and cost added against the cheapest plan, also in percent."""
    return front_tradeoffs(_plans(spark, base_dir))


# Strategy names and the representative plan each one follows.
STRATEGIES = [("cost_led", "cheapest"), ("speed_led", "fastest"), ("balanced", "compromise")]


def advice(reps: DataFrame) -> DataFrame:
    wide = reps.groupBy("scenario_id").pivot("role", [r for _, r in STRATEGIES]).agg(
        F.first(F.struct("plan_id", "days", "total_cost")))
    days_pct = ratio_or_zero(F.lit(100.0) * (F.col("cheapest.days") - F.col("compromise.days")), "cheapest.days")
    money_pct = ratio_or_zero(F.lit(100.0) * (F.col("fastest.total_cost") - F.col("compromise.total_cost")),
                              "fastest.total_cost")
    rows = F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(f"{r}.plan_id").alias("plan_id")) for s, r in STRATEGIES])
    return wide.select("scenario_id", F.inline(rows), days_pct.alias("days_saved_pct"),
                       money_pct.alias("money_saved_pct"))


def dispatch_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scenario: one plan for the cost-led, speed-led and balanced strategies, and what the compromise gains."""
    return advice(representatives(_plans(spark, base_dir)))


def standing_plans(validated: DataFrame) -> DataFrame:
    """Per depot, the plans open to all its valid scenarios that no other such plan beats on total cost and longest delivery time.

    `chosen` marks the one nearest the ideal point: the plan to keep in all periods."""
    counts = validated.filter("valid").groupBy("depot_id").agg(F.count("*").alias("scenarios"))
    plans = plan_grid(validated).groupBy("depot_id", "vehicles", "extra_trips").agg(
        F.count("*").alias("_found"), round_half_even(F.max("days"), 6).alias("days"), round_half_even(F.sum("total_cost"), 6).alias("total_cost"))
    lasting = plans.join(counts, "depot_id").filter("_found = scenarios").withColumn("plan_no", F.struct("vehicles", "extra_trips"))
    front = normalized_front(mark_front(lasting, "depot_id").filter("on_front"), "depot_id")
    best = Window.partitionBy("depot_id").orderBy(round_half_even("distance", 9), "days", "plan_no")
    return front.select("depot_id", "vehicles", "extra_trips", "scenarios", F.col("days").alias("longest_days"), "total_cost", "distance",
                        (F.row_number().over(best) == 1).alias("chosen"))


def depot_standing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fleet plan per depot to keep in all its periods, among those no other beats on cost and longest delivery time."""
    return standing_plans(validate(scenarios(spark, base_dir)))


def advice_sentence(strategy: Column, plan_id: Column, days: Column, cost: Column) -> Column:
    """A readable sentence for a strategy row, for reports."""
    return F.format_string("%s: plan %s finishes in %.2f days for %s", strategy, plan_id, days,
                           F.format_number(cost, 0))


# Reference SQL (DuckDB dialect) over a view named dispatch_scenarios, used by the tests.
def _defaults_sql(source: str) -> str:
    cols = []
    for name, default in DEFAULTS.items():
        kind = "BIGINT" if name in COUNT_PARAMETERS else "DOUBLE"
        cols.append(f"coalesce(CAST({name} AS {kind}), CAST({default} AS {kind})) AS {name}")
    return f"SELECT scenario_id, {', '.join(cols)} FROM ({source})"


def _validated_sql(source: str) -> str:
    rules = [("demand", "demand > 0"), ("trip_capacity", "trip_capacity > 0"), ("base_trips", "base_trips > 0"),
             ("hours_per_day", "hours_per_day > 0"), ("min_vehicles", "min_vehicles > 0"),
             ("setup_hours", "setup_hours >= 0"), ("min_extra_trips", "min_extra_trips >= 0"),
             ("max_vehicles", "max_vehicles >= min_vehicles"), ("max_extra_trips", "max_extra_trips >= min_extra_trips"),
             ("extra_trip_multiplier", "extra_trip_multiplier >= 1")]
    arr = ", ".join(f"CASE WHEN NOT ({t}) THEN '{n}' END" for n, t in rules)
    return (f"SELECT *, len(violations) = 0 AS valid FROM (SELECT *, list_filter([{arr}], lambda x: x IS NOT NULL) "
            f"AS violations FROM ({_defaults_sql(source)}))")


def _grid_sql(source: str) -> str:
    return f"""
SELECT *, handling + vehicles_cost + trips + labour + surcharge AS total_cost FROM (
  SELECT scenario_id, vehicles, extra_trips, plan_no, printf('P%02d', plan_no) AS plan_id, days,
    demand * handling_cost AS handling, vehicles * vehicle_cost AS vehicles_cost,
    trip_cost * vehicles * (base_trips + extra_trips) * days AS trips,
    (hourly_wage * hours_per_day) * vehicles * days AS labour,
    (trip_cost * (extra_trip_multiplier - 1)) * vehicles * extra_trips * days AS surcharge
  FROM (
    SELECT *, (vehicles - min_vehicles) * (max_extra_trips - min_extra_trips + 1) + (extra_trips - min_extra_trips) + 1
                AS plan_no,
              setup_hours / hours_per_day + CAST(demand AS DOUBLE)
                / CAST(vehicles * trip_capacity * (base_trips + extra_trips) AS DOUBLE) AS days
    FROM ({_validated_sql(source)}) v,
         LATERAL (SELECT unnest(range(v.min_vehicles, v.max_vehicles + 1)) AS vehicles) a,
         LATERAL (SELECT unnest(range(v.min_extra_trips, v.max_extra_trips + 1)) AS extra_trips) b
    WHERE valid))
"""


def _front_sql(grid: str) -> str:
    return f"""
WITH g AS ({grid})
SELECT *, CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY days, plan_no) AS INTEGER) AS front_rank
FROM g p WHERE NOT EXISTS (
  SELECT 1 FROM g q WHERE q.scenario_id = p.scenario_id AND q.days <= p.days AND q.total_cost <= p.total_cost
    AND (q.days < p.days OR q.total_cost < p.total_cost))
"""


_GRID = _grid_sql("SELECT * FROM dispatch_scenarios")
SCENARIO_VALIDATION_SQL = f"SELECT scenario_id, valid, violations FROM ({_validated_sql('SELECT * FROM dispatch_scenarios')})"
DISPATCH_PLAN_GRID_SQL = f"SELECT {', '.join(PLAN_COLUMNS)} FROM ({_GRID})"
DISPATCH_PARETO_FRONT_SQL = f"SELECT scenario_id, plan_id, days, total_cost, front_rank FROM ({_front_sql(_GRID)})"


def _normalized_sql(grid: str) -> str:
    scaled = ("CASE WHEN max({x}) OVER w - min({x}) OVER w <= 1e-8 + 1e-5 * abs(min({x}) OVER w) THEN 0.0 "
              "ELSE ({x} - min({x}) OVER w) / (max({x}) OVER w - min({x}) OVER w) END")
    return f"""
SELECT *, sqrt(norm_days * norm_days + norm_cost * norm_cost) AS distance FROM (
  SELECT *, {scaled.format(x='days')} AS norm_days, {scaled.format(x='total_cost')} AS norm_cost
  FROM ({_front_sql(grid)}) WINDOW w AS (PARTITION BY scenario_id))
"""


def _representatives_sql(grid: str) -> str:
    return f"""
WITH g AS ({grid}), n AS ({_normalized_sql(grid)}),
c AS (SELECT scenario_id, 'cheapest' AS role, arg_min(plan_no, (total_cost, plan_no)) AS plan_no, NULL::DOUBLE AS distance
      FROM g GROUP BY scenario_id
      UNION ALL SELECT scenario_id, 'fastest', arg_min(plan_no, (days, plan_no)), NULL FROM g GROUP BY scenario_id
      UNION ALL SELECT scenario_id, 'compromise', arg_min(plan_no, (distance, days, plan_no)),
                       arg_min(distance, (distance, days, plan_no)) FROM n GROUP BY scenario_id)
SELECT c.scenario_id, role, plan_id, vehicles, extra_trips, days, total_cost, distance
FROM c JOIN g USING (scenario_id, plan_no)
"""


DISPATCH_REPRESENTATIVE_PLANS_SQL = _representatives_sql(_GRID)
DISPATCH_NORMALIZED_FRONT_SQL = f"SELECT scenario_id, plan_id, norm_days, norm_cost, distance FROM ({_normalized_sql(_GRID)})"

DISPATCH_DOMINANCE_SUMMARY_SQL = f"""
WITH g AS (SELECT scenario_id, count(*) AS plans FROM ({_GRID}) GROUP BY scenario_id),
f AS (SELECT scenario_id, count(*) AS front_plans FROM ({_front_sql(_GRID)}) GROUP BY scenario_id)
SELECT scenario_id, plans, front_plans, plans - front_plans AS dominated_plans,
  round_even(100.0 * front_plans / plans * 100, 0) / 100 + 0.0 AS front_pct,
  round_even(100.0 * (plans - front_plans) / plans * 100, 0) / 100 + 0.0 AS dominated_pct
FROM g JOIN f USING (scenario_id)
"""

DISPATCH_FRONT_TRADEOFFS_SQL = f"""
WITH r AS ({DISPATCH_REPRESENTATIVE_PLANS_SQL}), ch AS (SELECT * FROM r WHERE role = 'cheapest')
SELECT f.scenario_id, f.plan_id, ch.days - f.days AS time_saved_days, f.total_cost - ch.total_cost AS cost_added,
  CASE WHEN abs(ch.days) <= 1e-12 THEN 0.0 ELSE 100.0 * (ch.days - f.days) / ch.days END AS time_saved_pct,
  CASE WHEN abs(ch.total_cost) <= 1e-12 THEN 0.0 ELSE 100.0 * (f.total_cost - ch.total_cost) / ch.total_cost END
    AS cost_added_pct
FROM ({DISPATCH_PARETO_FRONT_SQL}) f JOIN ch USING (scenario_id)
"""

DISPATCH_ADVICE_SQL = f"""
WITH r AS ({DISPATCH_REPRESENTATIVE_PLANS_SQL}),
w AS (SELECT scenario_id,
        any_value(plan_id) FILTER (WHERE role = 'cheapest') AS ch_id, any_value(days) FILTER (WHERE role = 'cheapest') AS ch_days,
        any_value(plan_id) FILTER (WHERE role = 'fastest') AS fa_id,
        any_value(total_cost) FILTER (WHERE role = 'fastest') AS fa_cost,
        any_value(plan_id) FILTER (WHERE role = 'compromise') AS co_id,
        any_value(days) FILTER (WHERE role = 'compromise') AS co_days,
        any_value(total_cost) FILTER (WHERE role = 'compromise') AS co_cost FROM r GROUP BY scenario_id),
g AS (SELECT *, CASE WHEN abs(ch_days) <= 1e-12 THEN 0.0 ELSE 100.0 * (ch_days - co_days) / ch_days END AS d,
             CASE WHEN abs(fa_cost) <= 1e-12 THEN 0.0 ELSE 100.0 * (fa_cost - co_cost) / fa_cost END AS m FROM w)
SELECT scenario_id, 'cost_led' AS strategy, ch_id AS plan_id, d AS days_saved_pct, m AS money_saved_pct FROM g
UNION ALL SELECT scenario_id, 'speed_led', fa_id, d, m FROM g
UNION ALL SELECT scenario_id, 'balanced', co_id, d, m FROM g
"""

DEPOT_STANDING_PLAN_SQL = f"""
WITH d AS (SELECT DISTINCT scenario_id, depot_id FROM dispatch_scenarios),
n AS (SELECT depot_id, count(*) AS scenarios FROM ({SCENARIO_VALIDATION_SQL}) JOIN d USING (scenario_id) WHERE valid GROUP BY depot_id),
p AS (SELECT depot_id, vehicles, extra_trips, any_value(scenarios) AS scenarios, round_even(max(days) * 1e6, 0) / 1e6 AS days,
             round_even(sum(total_cost) * 1e6, 0) / 1e6 AS cost
      FROM ({_GRID}) JOIN d USING (scenario_id) JOIN n USING (depot_id) GROUP BY depot_id, vehicles, extra_trips HAVING count(*) = any_value(scenarios)),
f AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.depot_id = p.depot_id AND q.days <= p.days AND q.cost <= p.cost
                                        AND (q.days < p.days OR q.cost < p.cost))),
b AS (SELECT depot_id, min(days) AS d0, max(days) AS d1, min(cost) AS c0, max(cost) AS c1 FROM f GROUP BY depot_id),
s AS (SELECT f.*, sqrt(power(CASE WHEN d1 - d0 <= 1e-8 + 1e-5 * abs(d0) THEN 0 ELSE (days - d0) / (d1 - d0) END, 2)
                     + power(CASE WHEN c1 - c0 <= 1e-8 + 1e-5 * abs(c0) THEN 0 ELSE (cost - c0) / (c1 - c0) END, 2)) AS distance
      FROM f JOIN b USING (depot_id))
SELECT depot_id, vehicles, extra_trips, scenarios, days AS longest_days, cost AS total_cost, distance,
  row_number() OVER (PARTITION BY depot_id ORDER BY round(distance, 9), days, vehicles, extra_trips) = 1 AS chosen
FROM s
"""
