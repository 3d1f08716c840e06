"""The pallet plan under model demand."""

from table_checks import data_dir

from depotlens.plans import demand


def test_a_filter_on_the_advice_does_not_repeat_the_prediction(spark):
    movers = demand.forecast_plan_rows(spark, data_dir("sf0.001")).filter("move")
    assert len(movers._jdf.queryExecution().optimizedPlan().toString()) < 20_000
