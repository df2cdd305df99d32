"""Forecast backtest jobs: baselines, Holt-Winters, the global boosted model, alignment and scores.

Learned forecasts (Holt-Winters and the global model) are fitted once per run and stored in the run
folder, so every job of the run scores, sizes and replays the same predictions.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.operators import evaluate, policy
from stockplan.operators import features as feat
from stockplan.operators.boosting import BoostingParams, fit_global_model, global_forecast
from stockplan.operators.forecast import MODELS, baseline_forecasts, seasonal_column, to_long
from stockplan.operators.panel import series_slice
from stockplan.operators.smoothing import holt_winters_forecast as fit_smoother
from stockplan.plans.loading import CUTOFF_CTE, PANEL_CTE
from stockplan.plans.run import Run
from stockplan.workspace import shared_dir

COHORT_START, COHORT_STEP = 1, 4
DEFAULT_BOOSTING = BoostingParams()


def in_cohort(item: Column | None = None) -> Column:
    """The evaluation cohort as a predicate: items one more than a multiple of four, in every store."""
    item = F.col("item") if item is None else item
    return F.pmod(item - F.lit(COHORT_START), F.lit(COHORT_STEP)) == 0


def baselines(run: Run) -> DataFrame:
    """Holdout panel rows with sales and both baseline forecasts, from one window pass."""
    return baseline_forecasts(run.daily, run.cutoff, 364, run.horizon)


def fit_and_forecast(run: Run, daily: DataFrame, start: Column, params: BoostingParams) -> DataFrame:
    """Fit the global model on the days before ``start`` and forecast (store, item, date, forecast) from there on.

    The features are written once, so the fit and the forecast each read only their own days. With no day
    to learn from, forecasts are null.
    """
    shared_dir(run.spark)
    path = run.folder("features", uuid.uuid4().hex)
    feat.feature_table(daily, horizon=run.horizon, extra=feat.fallback_columns(start)).write.parquet(path)
    features = run.spark.read.parquet(path)
    training, ahead = feat.training_rows(features, start), features.filter(F.col("date") >= start)
    if training.isEmpty():
        return ahead.select(*KEYS, "date", F.lit(None).cast("double").alias("forecast"))
    mean = features.filter(F.col("date") < start).agg(F.avg("sales")).scalar()
    scored = global_forecast(fit_global_model(training, params), feat.fill_missing_features(ahead, overall_mean=mean))
    return scored.select(*KEYS, "date", F.col("forecast").cast("double"))


def _tag(params: BoostingParams) -> str:
    return hashlib.sha1(repr(astuple(params)).encode()).hexdigest()[:10]


def global_ml(run: Run, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """The global model's holdout forecasts (store, item, date, forecast), fitted once per run."""
    return run.stored(f"global_ml_forecast_{_tag(params)}", lambda: fit_and_forecast(run, run.daily, run.cutoff, params))


def future(run: Run, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Forecasts (store, item, date, forecast) of the days after the panel's last, by a model of all its days."""

    def build() -> DataFrame:
        return fit_and_forecast(run, run.daily_with_coming_days, F.date_add(run.last_day, 1), params)

    return run.stored(f"future_forecast_{_tag(params)}", build)


def smoother(run: Run) -> DataFrame:
    """Holt-Winters holdout forecasts of the cohort series, fitted once per run."""

    def build() -> DataFrame:
        history = run.panel.filter(in_cohort() & (F.col("date") < run.cutoff))
        return fit_smoother(history, run.cutoff, run.horizon, 7)

    return run.stored("holt_winters_forecast", build)


def smoother_of_all(run: Run) -> DataFrame:
    """Holt-Winters holdout forecasts of every series with history, fitted once per run."""

    def build() -> DataFrame:
        return fit_smoother(run.panel.filter(F.col("date") < run.cutoff), run.cutoff, run.horizon, 7)

    return run.stored("holt_winters_all_series", build)


def aligned(run: Run, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Every holdout panel row once per model with that model's forecast (null where it has none)."""
    ets = smoother(run).select(*KEYS, "date", F.col("forecast").alias("ets"))
    ml = global_ml(run, params).select(*KEYS, "date", F.col("forecast").alias("ml"))
    wide = baselines(run).join(ets, [*KEYS, "date"], "left").join(ml, [*KEYS, "date"], "left")
    return to_long(wide, {"Naive": "naive", "Seasonal naive": "seasonal_naive", "ETS": "ets", "Global ML": "ml"})


def naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every holdout panel row forecast as the series' last known history value."""
    return baselines(Run(spark, root)).select(*KEYS, "date", F.col("naive").alias("forecast"))


def seasonal_naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every holdout panel row forecast as the same series' sales 364 days earlier."""
    return baselines(Run(spark, root)).select(*KEYS, "date", F.col("seasonal_naive").alias("forecast"))


def holt_winters_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Holt-Winters forecasts of the cohort series over the holdout, with fit status."""
    return smoother(Run(spark, root))


def global_ml_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The global boosted-tree model's forecast of every holdout series-day."""
    return global_ml(Run(spark, root))


def aligned_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Holdout rows against the forecasts of all four models."""
    return aligned(Run(spark, root)).select(*KEYS, "date", "model", "sales", "forecast")


def baseline_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """MAE and WMAPE of the two baselines on the cohort holdout."""
    rows = to_long(baselines(Run(spark, root)).filter(in_cohort()), {"Naive": "naive", "Seasonal naive": "seasonal_naive"})
    return evaluate.scorecard(rows, models=("Naive", "Seasonal naive"))


def forecast_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """MAE and WMAPE of all four models on the cohort holdout."""
    return evaluate.scorecard(aligned(Run(spark, root)).filter(in_cohort()), models=MODELS)


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The model with the lowest rounded WMAPE, and the global model's error reduction over seasonal naive."""
    return evaluate.best_model(forecast_scorecard(spark, root))


def future_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of the coming days for every series still on sale, learned from all sales."""
    return future(Run(spark, root))


def rolling_runs(spark: SparkSession, root: str, folds: int = 4) -> dict[int, Run]:
    """Runs over back-to-back holdouts, numbered from the oldest; the last is the standard run.

    Holdouts that leave no day before them are left out, and the others keep their numbers.
    """
    run = Run(spark, root)
    days = spark.range(1).select(F.datediff(run.last_day, run.first_day)).first()[0]
    if days is None:
        return {}
    back = {fold: (folds - fold) * run.horizon for fold in range(1, folds + 1)}
    return {fold: Run(spark, root, days_back=n) for fold, n in back.items() if n + run.horizon <= days}


def fit_all(runs: dict[int, Run], params: BoostingParams = DEFAULT_BOOSTING) -> None:
    """Fit the global model of every run that has none stored. A round of boosting is many short jobs, so
    the fits go on side by side and fill the cores that each leaves idle."""
    if runs:
        fit = inheritable_thread_target(next(iter(runs.values())).spark)(lambda run: global_ml(run, params))
        with ThreadPoolExecutor(len(runs)) as pool:
            list(pool.map(fit, runs.values()))


def rolling_backtest(spark: SparkSession, root: str, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """MAE and WMAPE of all four models on the cohort in each of the last four holdouts, each fitted afresh.

    Writes the daily forecasts of all holdouts and models to the run folder as one table.
    """
    runs = rolling_runs(spark, root)
    fit_all(runs, params)
    path = Run(spark, root).folder("rolling_forecasts", uuid.uuid4().hex)
    scores = spark.createDataFrame([], "fold int, fold_start date, model string, n_series bigint, n_rows bigint, mae double, wmape_pct double")
    for fold, run in runs.items():
        aligned(run, params).withColumn("fold", F.lit(fold)).write.partitionBy("fold").mode("append").parquet(path)
        rows = spark.read.parquet(path).filter((F.col("fold") == fold) & in_cohort())
        scored = evaluate.scorecard(rows, models=MODELS)
        scores = scores.unionByName(scored.select(F.lit(fold).alias("fold"), run.cutoff.alias("fold_start"), *scored.columns))
    return scores


def forecast_vs_actual(
    spark: SparkSession, root: str, lookback: int = 120, series: Iterable[tuple[int, int]] | None = None
) -> DataFrame:
    """Recent actuals of every series, or of the given (store, item) pairs, beside the global model's holdout forecast."""
    run = Run(spark, root)
    cutoff = run.cutoff
    recent = series_slice(run.panel, series, F.date_sub(cutoff, lookback)).select(*KEYS, "date", "sales")
    return recent.join(global_ml(run), [*KEYS, "date"], "left").select(
        *KEYS, "date", "sales", "forecast", (F.col("date") >= cutoff).alias("is_holdout")
    )


def worst_series_review(spark: SparkSession, root: str, top: int = 10, named: DataFrame | None = None) -> DataFrame:
    """Recent actuals and forecasts of the ``top`` series each store's forecasts missed most, or of ``named`` ones."""
    return evaluate.worst_series(forecast_vs_actual(spark, root), top, named)


def store_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal naive error per store over all series."""
    rows = baselines(Run(spark, root)).select("store", "item", "sales", F.col("seasonal_naive").alias("forecast"))
    return evaluate.error_by(rows, "store", "item")


def horizon_backtest_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal naive accuracy over all series for each parameter set's horizon."""
    run = Run(spark, root)
    configs = run.configs
    longest = configs.agg(F.max("horizon_days")).scalar()
    first_cutoff = F.date_sub(run.last_day, longest - 1)
    tail = (
        run.daily.select(*KEYS, "date", "sales", "inserted", seasonal_column(364, 1).alias("forecast"))
        .filter((F.col("date") >= first_cutoff) & ~F.col("inserted"))
    )
    return evaluate.horizon_backtest(tail, configs, run.last_day)


def holdout_errors(run: Run, forecasts: DataFrame) -> DataFrame:
    """Per series with a holdout row, the number of errors of ``forecasts`` and their sample standard deviation."""
    holdout = run.panel.filter(F.col("date") >= run.cutoff).select(*KEYS, "date", "sales")
    return policy.residual_sigma(holdout.join(forecasts.select(*KEYS, "date", "forecast"), [*KEYS, "date"], "left"))


def residual_sigma_of(run: Run, params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Per series, the sample standard deviation of the global model's holdout errors."""
    return holdout_errors(run, global_ml(run, params))


def residual_sigma(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the standard deviation of the global model's holdout errors."""
    return residual_sigma_of(Run(spark, root)).select(*KEYS, "n_rows", "sigma_fcast")


NAIVE_FORECAST_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE},
last_known AS (
    SELECT store, item, arg_max(sales, date) AS v FROM panel, cut
    WHERE date < cut.cutoff AND sales IS NOT NULL GROUP BY store, item
)
SELECT p.store, p.item, p.date, CAST(l.v AS DOUBLE) AS forecast
FROM panel p CROSS JOIN cut LEFT JOIN last_known l ON l.store = p.store AND l.item = p.item
WHERE p.date >= cut.cutoff"""

SEASONAL_CTE = """
seasonal AS (
    SELECT p.store, p.item, p.date, p.sales, CAST(o.sales AS DOUBLE) AS forecast
    FROM panel p CROSS JOIN cut
    LEFT JOIN panel o ON o.store = p.store AND o.item = p.item AND o.date = p.date - 364
    WHERE p.date >= cut.cutoff
)
"""

SEASONAL_NAIVE_FORECAST_SQL = f"WITH {PANEL_CTE}, {CUTOFF_CTE}, {SEASONAL_CTE} SELECT store, item, date, forecast FROM seasonal"

BASELINE_SCORECARD_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE}, {SEASONAL_CTE},
last_known AS (
    SELECT store, item, arg_max(sales, date) AS v FROM panel, cut
    WHERE date < cut.cutoff AND sales IS NOT NULL GROUP BY store, item
),
rows AS (
    SELECT 'Naive' AS model, s.store, s.item, s.sales, CAST(l.v AS DOUBLE) AS forecast
    FROM seasonal s LEFT JOIN last_known l USING (store, item)
    UNION ALL
    SELECT 'Seasonal naive', store, item, sales, forecast FROM seasonal
),
ok AS (SELECT * FROM rows WHERE (item - 1) % 4 = 0 AND sales IS NOT NULL AND forecast IS NOT NULL)
SELECT model, count(DISTINCT (store, item)) AS n_series, count(*) AS n_rows,
       round_even(avg(abs(sales - forecast)), 2) AS mae,
       round_even(100 * sum(abs(sales - forecast)) / NULLIF(sum(abs(sales)), 0), 2) AS wmape_pct
FROM ok GROUP BY model"""

STORE_ERROR_BREAKDOWN_SQL = f"""WITH {PANEL_CTE}, {CUTOFF_CTE}, {SEASONAL_CTE}
SELECT store, count(DISTINCT item) AS n_series, count(*) AS n_rows,
       CAST(sum(abs(sales - forecast)) AS DOUBLE) AS abs_error, CAST(sum(abs(sales)) AS BIGINT) AS demand,
       100 * sum(abs(sales - forecast)) / NULLIF(sum(abs(sales)), 0) AS wmape_pct
FROM seasonal WHERE sales IS NOT NULL AND forecast IS NOT NULL GROUP BY store"""

HORIZON_BACKTEST_BY_CONFIG_SQL = f"""WITH {PANEL_CTE},
last AS (SELECT max(date) AS d FROM panel),
cfg AS (SELECT config_id, (SELECT d FROM last) - CAST(horizon_days - 1 AS INTEGER) AS cutoff FROM plan_configs),
scored AS (
    SELECT c.config_id, c.cutoff, p.store, p.item, p.sales, o.sales AS forecast
    FROM cfg c JOIN panel p ON p.date >= c.cutoff
    LEFT JOIN panel o ON o.store = p.store AND o.item = p.item AND o.date = p.date - 364
),
ok AS (SELECT * FROM scored WHERE sales IS NOT NULL AND forecast IS NOT NULL)
SELECT c.config_id, c.cutoff, count(DISTINCT (ok.store, ok.item)) AS n_series, count(ok.sales) AS n_rows,
       round_even(avg(abs(ok.sales - ok.forecast)), 2) AS mae,
       round_even(100 * sum(abs(ok.sales - ok.forecast)) / NULLIF(sum(abs(ok.sales)), 0), 2) AS wmape_pct
FROM cfg c LEFT JOIN ok USING (config_id) GROUP BY c.config_id, c.cutoff"""
