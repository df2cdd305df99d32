"""Forecasts of the coming days, repeated backtests and the stock plans built on them, on small made-up sales."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stockplan.operators import policy as pol
from stockplan.operators.boosting import BoostingParams
from stockplan.plans import forecasting, stocking
from stockplan.plans.run import Run
from stockplan.settings import PlanConfig

D = dt.date
SMALL = BoostingParams(max_iter=3, max_depth=3, min_instances_per_node=1)
DAYS, HORIZON = 900, 28
LAST = D(2015, 1, 1) + dt.timedelta(days=DAYS - 1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two stores with three items each, 900 days; store 2 closes and item 3 ends soon after the last day."""
    path = str(tmp_path_factory.mktemp("ahead"))
    n, day = F.col("id") % DAYS, F.date_add(F.lit("2015-01-01").cast("date"), (F.col("id") % DAYS).cast("int"))
    series = (F.col("id") / DAYS).cast("bigint")
    spark.range(6 * DAYS).select(
        day.alias("date"), (series % 2 + 1).alias("store"), (series % 3 + 1).alias("item"),
        (10 + 5 * series + 4 * (n % 7)).alias("sales"), F.lit("2018-01-01 00:00:00").cast("timestamp_ntz").alias("ingested_at"),
    ).write.parquet(f"{path}/sales_daily.parquet")
    closed, ended = LAST + dt.timedelta(days=11), LAST + dt.timedelta(days=1)
    spark.createDataFrame([(1, None), (2, closed)], "store bigint, closed_on date").write.parquet(f"{path}/stores.parquet")
    spark.createDataFrame([(1, None), (2, None), (3, ended)], "item bigint, discontinued_on date").withColumn("case_pack", F.lit(6)).write.parquet(f"{path}/products.parquet")
    names = "config_id int, horizon_days int, lead_time_days int, review_days int, service_level double, z double"
    costs = "unit_cost double, holding_rate double, order_cost double"
    spark.createDataFrame([(1, HORIZON, 7, 7, 0.95, 1.6449, 8.0, 0.25, 60.0)], f"{names}, {costs}").write.parquet(f"{path}/plan_configs.parquet")
    return path


def test_coming_days_end_where_a_series_does(spark, root):
    run = Run(spark, root)
    rows = forecasting.future(run, SMALL)
    counts = {(r.store, r.item): r["count"] for r in rows.groupBy("store", "item").count().collect()}
    assert counts == {(1, 1): 28, (1, 2): 28, (2, 1): 10, (2, 2): 10}
    first, last, least = rows.agg(F.min("date"), F.max("date"), F.min("forecast")).first()
    assert (first, last) == (LAST + dt.timedelta(days=1), LAST + dt.timedelta(days=28)) and least >= 0
    assert rows.filter("forecast is null").count() == 0


def test_replenishment_levels_by_hand(spark):
    cfg = PlanConfig(horizon_days=21)
    days = [(1, 1, D(2017, 1, 1) + dt.timedelta(days=d), float(d)) for d in range(1, 22)] + [(1, 2, D(2017, 1, 2), 5.0)]
    forecasts = spark.createDataFrame(days, "store bigint, item bigint, date date, forecast double")
    errors = spark.createDataFrame([(1, 1, 2.0)], "store bigint, item bigint, sigma_fcast double")
    rows = pol.replenishment_plan(forecasts, errors, F.lit("2017-01-01").cast("date"), cfg).collect()
    got = {(r.item, r.review_date): (r.expected_demand, r.safety_stock, r.order_up_to) for r in rows}
    buffer = 1.6449 * 2 * math.sqrt(14)
    assert got == {
        (1, D(2017, 1, 1)): (105.0, pytest.approx(buffer), pytest.approx(105 + buffer)),
        (1, D(2017, 1, 8)): (203.0, pytest.approx(buffer), pytest.approx(203 + buffer)),
        (2, D(2017, 1, 1)): (5.0, None, None),
        (2, D(2017, 1, 8)): (0.0, None, None),
    }


def test_each_holdout_is_forecast_from_earlier_days_only(spark, root):
    scores = forecasting.rolling_backtest(spark, root, SMALL).collect()
    starts = {r.fold: r.fold_start for r in scores}
    assert starts == {fold: LAST - dt.timedelta(days=28 * (5 - fold) - 1) for fold in (1, 2, 3, 4)}
    assert len(scores) == 16 and {r.n_rows for r in scores} == {2 * HORIZON}
    # Sales repeat every week, so those of 364 days earlier are exact.
    assert {r.mae for r in scores if r.model == "Seasonal naive"} == {0.0}
    assert Run(spark, root, days_back=28).panel.agg(F.max("date")).first()[0] == LAST - dt.timedelta(days=28)


def test_policies_are_replayed_after_the_period_they_were_sized_on(spark, root):
    rows = stocking.rolling_policy_pilot(spark, root, SMALL).collect()
    assert sorted((r.fold, r.policy) for r in rows) == [(k, p) for k in (2, 3, 4) for p in ("forecast", "historical")]
    assert {r.n_series for r in rows} == {6} and all(0 < r.fill_rate_pct <= 100 for r in rows)
    plan = stocking.replenishment_plan(spark, root, SMALL)
    assert plan.count() == 4 * 3 and plan.filter("order_up_to < expected_demand").count() == 0
    orders = stocking.store_order_list(spark, root, SMALL).collect()
    assert len(orders) == 4
    for r in orders:
        stock = r.on_hand + r.on_order
        assert r.units == 6 * r.cases and stock + r.units >= r.order_up_to and (not r.cases or stock + r.units - 6 < r.order_up_to)
    equal = {r.policy: r for r in stocking.equal_service_comparison(spark, root, SMALL).collect()}
    assert equal["historical"].z == 1.6449 and equal["historical"].savings == 0 and equal["forecast"].n_series == 6


def test_every_series_is_smoothed_as_in_the_cohort(spark, root):
    rows = stocking.holt_winters_all_series(spark, root).collect()
    assert len(rows) == 6 and {(r.status, r.n_rows) for r in rows} == {("ok", HORIZON)}
    every = forecasting.smoother_of_all(Run(spark, root)).withColumnRenamed("forecast", "other")
    both = forecasting.holt_winters_forecast(spark, root).join(every, ["store", "item", "date"])
    assert both.count() == 2 * HORIZON and both.filter(F.abs(F.col("forecast") - F.col("other")) > 1e-6).count() == 0
