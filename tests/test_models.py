"""Model quality on a made-up seasonal panel with weekly and yearly patterns and a trend.

The panel: stores 1 to 5, items 1 to 10, days 0 to 1825 from 2013-01-01, with noise from a hash so
it does not depend on engine or partitioning:

    u     = first 4 hex digits of md5("<store>-<item>-<n>") / 65535
    sales = floor((8 + 2 store)(1 + item / 10) 1.08^(n / 365) (1.25 on weekends)
                  (1 + 0.25 cos(2 pi (day_of_year - 196) / 365)) (0.75 + 0.5 u) + 0.5)
"""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from stockplan.plans import forecasting, profiling
from stockplan.plans.run import Run


@pytest.fixture(scope="module")
def seasonal_root(spark, data_root):
    root = tempfile.mkdtemp(prefix="stockplan-seasonal-")
    days = spark.range(0, 1826).select(F.col("id").cast("int").alias("n"))
    keys = spark.range(1, 6).select(F.col("id").alias("store")).crossJoin(spark.range(1, 11).select(F.col("id").alias("item")))
    grid = keys.crossJoin(days).withColumn("date", F.date_add(F.lit("2013-01-01").cast("date"), F.col("n")))
    u = F.conv(F.substring(F.md5(F.concat_ws("-", "store", "item", "n")), 1, 4), 16, 10).cast("double") / 65535.0
    level = (
        (8 + 2 * F.col("store")) * (1 + F.col("item") / 10.0) * F.pow(F.lit(1.08), F.col("n") / 365.0)
        * F.when(F.weekday("date") >= 5, 1.25).otherwise(1.0)
        * (1 + 0.25 * F.cos(2 * math.pi * (F.dayofyear("date") - 196) / 365.0))
        * (0.75 + 0.5 * u)
    )
    sales = grid.select(
        "date", "store", "item", F.floor(level + 0.5).cast("bigint").alias("sales"),
        F.lit("2018-01-01 00:00:00").cast("timestamp_ntz").alias("ingested_at"),
    )
    sales.write.parquet(f"{root}/sales_daily.parquet")
    keys.select("store").distinct().withColumn("region", F.lit("r")).write.parquet(f"{root}/stores.parquet")
    keys.select("item").distinct().withColumn("category", F.lit("c")).write.parquet(f"{root}/products.parquet")
    spark.read.parquet(os.path.join(data_root, "sf0.01", "plan_configs.parquet")).write.parquet(f"{root}/plan_configs.parquet")
    return root


def test_profile_recovers_the_planted_patterns(spark, seasonal_root):
    panel = Run(spark, seasonal_root).panel
    assert panel.count() == 91300 and panel.agg(F.sum("sales")).collect()[0][0] == 2590153
    assert profiling.annual_growth(spark, seasonal_root).collect()[0].growth_pct == pytest.approx(8.049254, abs=1e-6)
    assert profiling.weekend_uplift(spark, seasonal_root).collect()[0].uplift_pct == pytest.approx(25.172990, abs=1e-6)
    assert profiling.peak_month(spark, seasonal_root).collect()[0].month == 7
    assert profiling.store_spread_ratio(spark, seasonal_root).collect()[0].max_min_ratio == pytest.approx(1.796286, abs=1e-6)


def test_baselines_score_as_computed_by_hand(spark, seasonal_root):
    got = {r.model: (r.mae, r.wmape_pct) for r in forecasting.baseline_scorecard(spark, seasonal_root).collect()}
    assert got == {"Naive": (6.35, 22.14), "Seasonal naive": (4.93, 17.17)}


def test_learned_models_beat_the_seasonal_baseline(spark, seasonal_root):
    scores = {r.model: r for r in forecasting.forecast_scorecard(spark, seasonal_root).collect()}
    assert scores["Global ML"].wmape_pct < scores["Seasonal naive"].wmape_pct
    assert scores["Global ML"].n_rows == scores["Seasonal naive"].n_rows
    assert scores["ETS"].n_series == 15 and scores["ETS"].wmape_pct < scores["Naive"].wmape_pct
    ml = forecasting.global_ml_forecast(spark, seasonal_root)
    assert ml.filter(F.col("forecast").isNull() | (F.col("forecast") < 0)).count() == 0
    hw = forecasting.holt_winters_forecast(spark, seasonal_root)
    assert hw.filter(F.col("status") != "ok").count() == 0
    assert hw.filter(F.col("forecast") < 0).count() == 0
    # Every holdout row once per model, learned forecasts as stored, ETS only for the cohort.
    aligned = forecasting.aligned_forecasts(spark, seasonal_root)
    assert aligned.count() == 4 * 50 * 90
    filled = {r.model: r.n for r in aligned.groupBy("model").agg(F.count("forecast").alias("n")).collect()}
    assert filled == {"Naive": 4500, "Seasonal naive": 4500, "ETS": 15 * 90, "Global ML": 4500}
    stored = aligned.filter(F.col("model") == "Global ML").join(ml.withColumnRenamed("forecast", "ml"), ["store", "item", "date"])
    assert stored.filter(F.col("forecast") != F.col("ml")).count() == 0 and stored.count() == 4500
    # 120 days before the cutoff and the 90 holdout days, the forecast only on holdout days.
    recent = forecasting.forecast_vs_actual(spark, seasonal_root)
    assert recent.count() == 50 * 210
    assert recent.filter(F.col("is_holdout") != F.col("forecast").isNotNull()).count() == 0
    assert recent.filter(F.col("is_holdout")).count() == 4500


def _dates(n):
    import datetime as dt

    return [dt.date(2017, 1, 1) + dt.timedelta(days=i) for i in range(n)]
