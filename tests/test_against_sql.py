"""Jobs against their SQL statements, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from stockplan.plans import feeds, forecasting, history, loading, profiling, stocking
from tests.compare import assert_same, duck

CASES = {
    "load_sales_panel": (loading.load_sales_panel, loading.LOAD_SALES_PANEL_SQL),
    "load_quality_summary": (loading.load_quality_summary, loading.LOAD_QUALITY_SUMMARY_SQL),
    "panel_profile": (profiling.panel_profile, profiling.PANEL_PROFILE_SQL),
    "daily_totals": (profiling.daily_totals, profiling.DAILY_TOTALS_SQL),
    "daily_trend": (profiling.daily_trend, profiling.DAILY_TREND_SQL),
    "yearly_totals": (profiling.yearly_totals, profiling.YEARLY_TOTALS_SQL),
    "annual_growth": (profiling.annual_growth, profiling.ANNUAL_GROWTH_SQL),
    "weekday_profile": (profiling.weekday_profile, profiling.WEEKDAY_PROFILE_SQL),
    "month_profile": (profiling.month_profile, profiling.MONTH_PROFILE_SQL),
    "weekend_uplift": (profiling.weekend_uplift, profiling.WEEKEND_UPLIFT_SQL),
    "peak_month": (profiling.peak_month, profiling.PEAK_MONTH_SQL),
    "store_totals": (profiling.store_totals, profiling.STORE_TOTALS_SQL),
    "store_spread_ratio": (profiling.store_spread_ratio, profiling.STORE_SPREAD_RATIO_SQL),
    "store_item_mean_matrix": (profiling.store_item_mean_matrix, profiling.STORE_ITEM_MEAN_MATRIX_SQL),
    "sales_by_region_category": (profiling.sales_by_region_category, profiling.SALES_BY_REGION_CATEGORY_SQL),
    "category_month_profile": (profiling.category_month_profile, profiling.CATEGORY_MONTH_PROFILE_SQL),
    "holdout_cutoff": (profiling.holdout_cutoff, profiling.HOLDOUT_CUTOFF_SQL),
    "series_cohort": (profiling.series_cohort, profiling.SERIES_COHORT_SQL),
    "regularize_daily_panel": (profiling.regularize_daily_panel, profiling.REGULARIZE_DAILY_PANEL_SQL),
    "calendar_features": (profiling.calendar_features, profiling.CALENDAR_FEATURES_SQL),
    "lag_features": (profiling.lag_features, profiling.LAG_FEATURES_SQL),
    "lagged_rolling_means": (profiling.lagged_rolling_means, profiling.LAGGED_ROLLING_MEANS_SQL),
    "feature_table": (profiling.feature_table, profiling.FEATURE_TABLE_SQL),
    "training_rows": (profiling.training_rows, profiling.TRAINING_ROWS_SQL),
    "naive_forecast": (forecasting.naive_forecast, forecasting.NAIVE_FORECAST_SQL),
    "seasonal_naive_forecast": (forecasting.seasonal_naive_forecast, forecasting.SEASONAL_NAIVE_FORECAST_SQL),
    "baseline_scorecard": (forecasting.baseline_scorecard, forecasting.BASELINE_SCORECARD_SQL),
    "store_error_breakdown": (forecasting.store_error_breakdown, forecasting.STORE_ERROR_BREAKDOWN_SQL),
    "horizon_backtest_by_config": (forecasting.horizon_backtest_by_config, forecasting.HORIZON_BACKTEST_BY_CONFIG_SQL),
    "demand_stats": (stocking.demand_stats, stocking.DEMAND_STATS_SQL),
    "holdout_demand": (stocking.holdout_demand, stocking.HOLDOUT_DEMAND_SQL),
    "pareto_curve": (stocking.pareto_curve, stocking.PARETO_CURVE_SQL),
    "top_share": (stocking.top_share, stocking.TOP_SHARE_SQL),
    "policy_grid_by_config": (stocking.policy_grid_by_config, stocking.POLICY_GRID_BY_CONFIG_SQL),
    "policy_comparison_seasonal_naive": (stocking.policy_comparison_seasonal_naive, stocking.POLICY_COMPARISON_SEASONAL_NAIVE_SQL),
    "service_by_config": (stocking.service_by_config, stocking.SERVICE_BY_CONFIG_SQL),
    "multi_year_replay": (stocking.multi_year_replay, stocking.MULTI_YEAR_REPLAY_SQL),
    "promotion_uplift": (profiling.promotion_uplift, profiling.PROMOTION_UPLIFT_SQL),
    "ingest_feed_files": (feeds.ingest_feed_files, feeds.INGEST_FEED_FILES_SQL),
    "feed_restatement_changes": (feeds.feed_restatement_changes, feeds.FEED_RESTATEMENT_CHANGES_SQL),
    "upsert_feed_restatements": (feeds.upsert_feed_restatements, feeds.UPSERT_FEED_RESTATEMENTS_SQL),
    "report_scorecards": (history.report_scorecards, history.REPORT_SCORECARDS_SQL),
    "model_win_counts": (history.model_win_counts, history.MODEL_WIN_COUNTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)
