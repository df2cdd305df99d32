"""Hand-worked cases for the operators, on small tables built in the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockplan.operators import features, forecast, panel, policy, profile
from stockplan.settings import PlanConfig

D = dt.date


def _daily(spark, values, start=D(2017, 1, 2), store=1, item=1):
    rows = [(start + dt.timedelta(days=i), store, item, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, store bigint, item bigint, sales bigint")


def test_cutoff_is_in_the_holdout(spark):
    p = _daily(spark, [1] * 10, start=D(2017, 12, 22))
    row = panel.holdout_cutoff(p, 90).collect()[0]
    assert row.cutoff == D(2017, 10, 3) and row.last_date == D(2017, 12, 31)
    assert row.holdout_rows == 10 and row.history_rows == 0


def test_calendar_parts_start_the_week_on_monday(spark):
    p = spark.createDataFrame([(D(2017, 10, 2), 1, 1, 1), (D(2017, 10, 7), 1, 1, 1)], "date date, store bigint, item bigint, sales bigint")
    got = {r.date: (r.dow, r.weekend) for r in features.calendar_features(p).collect()}
    assert got == {D(2017, 10, 2): (0, 0), D(2017, 10, 7): (5, 1)}


def test_clip_keeps_missing_forecasts_missing(spark):
    df = spark.createDataFrame([(-1.5,), (2.0,), (None,)], "f double")
    assert [r[0] for r in df.select(forecast.clip_forecast(F.col("f"))).collect()] == [0.0, 2.0, None]


def test_regularize_inserts_null_days(spark):
    p = spark.createDataFrame([(D(2017, 1, 1), 1, 1, 4), (D(2017, 1, 3), 1, 1, 6)], "date date, store bigint, item bigint, sales bigint")
    got = [(r.sales, r.inserted) for r in panel.regularize_daily(p).orderBy("date").collect()]
    assert got == [(4, False), (None, True), (6, False)]
    assert [r.sales for r in panel.regularize_daily(p, fill=0).orderBy("date").collect()] == [4, 0, 6]


def test_profile_series_multiplies_distinct_counts(spark):
    p = spark.createDataFrame([(D(2017, 1, 1), 1, 1, 4), (D(2017, 1, 1), 2, 2, 6)], "date date, store bigint, item bigint, sales bigint")
    row = profile.panel_profile(p).collect()[0]
    assert (row.series, row.observed_series, row.rows) == (4, 2, 2)


def test_growth_is_compound_and_null_for_one_year(spark):
    yearly = spark.createDataFrame([(2015, 100), (2016, 110), (2017, 121)], "year int, sales bigint")
    assert profile.annual_growth(yearly).collect()[0].growth_pct == pytest.approx(10.0)
    one = spark.createDataFrame([(2017, 121)], "year int, sales bigint")
    assert profile.annual_growth(one).collect()[0].growth_pct is None


def test_weekend_uplift_is_a_mean_of_weekday_means(spark):
    start = D(2017, 10, 2)
    rows = [(start + dt.timedelta(days=i), 1, 1, 10) for i in range(5)]
    rows += [(D(2017, 10, 7), 1, 1, 20), (D(2017, 10, 14), 1, 1, 20), (D(2017, 10, 8), 1, 1, 10)]
    p = spark.createDataFrame(rows, "date date, store bigint, item bigint, sales bigint")
    assert profile.weekend_uplift(profile.weekday_profile(p)).collect()[0].uplift_pct == pytest.approx(50.0)


def test_centered_mean_needs_the_whole_window(spark):
    daily = _daily(spark, list(range(40))).select("date", "sales")
    got = [r.trend for r in profile.centered_mean(daily, 30).orderBy("date").collect()]
    assert all(v is None for v in got[:15]) and all(v is None for v in got[26:])
    assert got[15:26] == pytest.approx([14.5 + i for i in range(11)])


def test_lagged_rolling_mean_starts_when_complete(spark):
    daily = panel.regularize_daily(_daily(spark, list(range(900))))
    got = [r.roll_90 for r in features.lagged_rolling_means(daily, offsets=(90,)).orderBy("date").collect()]
    assert all(v is None for v in got[:117]) and got[117] == pytest.approx(13.5)


def test_lags_shorter_than_the_horizon_are_rejected():
    with pytest.raises(ValueError):
        features.lag_columns((30,), horizon=90)


def test_pareto_curve_and_top_share(spark):
    stats = spark.createDataFrame([(1, i, float(m)) for i, m in enumerate([50, 20, 15, 10, 5])], "store bigint, item bigint, mu double")
    curve = policy.pareto_curve(stats, unit_cost=8.0, buckets=3)
    assert [round(r.cum_pct, 6) for r in curve.orderBy("rank").collect()] == [50.0, 70.0, 85.0, 95.0, 100.0]
    assert policy.top_share(curve).collect()[0].share_pct == 70.0
    assert policy.top_share(curve, strict=True).collect()[0].share_pct == 50.0
    counted = policy.pareto_curve(stats, unit_cost=8.0, buckets=3, with_total=True)
    assert {r.n_series for r in counted.collect()} == {5}
    assert [tuple(r) for r in policy.top_share(counted).collect()] == [(5, 2, 70.0)]
    assert [tuple(r) for r in policy.top_share(counted, strict=True).collect()] == [(5, 1, 50.0)]


def test_naive_skips_trailing_nulls(spark):
    p = spark.createDataFrame(
        [(D(2017, 1, 1), 1, 1, 5), (D(2017, 1, 2), 1, 1, None), (D(2017, 1, 3), 1, 1, 7)],
        "date date, store bigint, item bigint, sales bigint",
    )
    got = forecast.naive_forecast(panel.regularize_daily(p), F.lit(D(2017, 1, 3))).collect()
    assert [(r.date, r.forecast) for r in got] == [(D(2017, 1, 3), 5.0)]


def _scored(spark, actual, fc):
    rows = [(1, 1, D(2017, 1, 1) + dt.timedelta(days=i), "M", a, f) for i, (a, f) in enumerate(zip(actual, fc))]
    return spark.createDataFrame(rows, "store bigint, item bigint, date date, model string, sales bigint, forecast double")


def test_policy_sizing(spark):
    stats = spark.createDataFrame([(1, 1, 10.0, 2.0)], "store bigint, item bigint, mu double, sigma_hist double")
    resid = spark.createDataFrame([(1, 1, 2.0)], "store bigint, item bigint, sigma_fcast double")
    rows = policy.policy_table(stats, resid, PlanConfig()).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.safety_stock == pytest.approx(12.309304, abs=1e-6)
        assert r.order_up_to == pytest.approx(152.309304, abs=1e-6)
        assert r.eoq == pytest.approx(467.974358, abs=1e-6)


def test_one_history_row_drops_the_series(spark):
    history = spark.createDataFrame([(D(2017, 1, 1), 1, 1, 5)], "date date, store bigint, item bigint, sales bigint")
    stats = policy.demand_stats(history)
    resid = spark.createDataFrame([(1, 1, 2.0)], "store bigint, item bigint, sigma_fcast double")
    assert policy.policy_table(stats, resid, PlanConfig()).count() == 0


LEDGER_TRACE = [
    # t, received, demand, shipped, lost, on_hand, ordered
    (0, 0, 4, 4, 0, 6, 4),
    (1, 0, 3, 3, 0, 3, 0),
    (2, 0, 5, 3, 2, 0, 6),
    (3, 4, 2, 2, 0, 2, 0),
    (4, 0, 6, 2, 4, 0, 4),
    (5, 6, 1, 1, 0, 5, 0),
    (6, 0, 0, 0, 0, 5, 1),
    (7, 4, 7, 7, 0, 2, 0),
]


def test_lead_time_must_be_positive(spark):
    with pytest.raises(ValueError):
        PlanConfig(lead_time_days=0)


def test_policy_summary_rounds_half_to_even_against_history(spark):
    rows = [
        (1, 1, "historical", 10.0, 100.0), (1, 2, "historical", 20.0, None),
        (1, 1, "forecast", 4.5, 0.25), (1, 2, "forecast", 6.0, 0.35),
    ]
    policies = spark.createDataFrame(rows, "store bigint, item bigint, policy string, safety_stock double, eoq double")
    got = {r.policy: r for r in policy.policy_summary(policies).collect()}
    assert (got["historical"].n_series, got["historical"].avg_safety_stock) == (2, 15.0)
    assert (got["historical"].reduction_pct, got["historical"].avg_eoq) == (0.0, 100.0)
    # 5.25 rounds to 5.2 (half to even); the reduction uses the unrounded means: 100 (1 - 5.25 / 15).
    assert (got["forecast"].avg_safety_stock, got["forecast"].reduction_pct, got["forecast"].avg_eoq) == (5.2, 65.0, 0.3)
    zero = policies.withColumn("safety_stock", F.when(F.col("policy") == "historical", 0.0).otherwise(F.col("safety_stock")))
    got = {r.policy: r.reduction_pct for r in policy.policy_summary(zero).collect()}
    assert got == {"historical": 0.0, "forecast": None}


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    stats = spark.range(1_200_000).selectExpr("id % 1000 as store", "id as item", "cast(hash(id) % 5000 + 5000 as double) as mu")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = policy.pareto_curve(stats).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ranks) == (1_200_000, 1, 1_200_000)
