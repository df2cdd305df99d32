"""Baseline forecasts and the alignment of all models' forecasts with the holdout.

Both baselines are window expressions over the series partitioning, computed in the same pass as the
model features, so no self-join is needed:

* naive: the last non-null history value of the series, repeated over the holdout;
* seasonal naive: the value ``period`` days earlier (364 keeps the weekday).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.operators.panel import series_window

MODELS = ("Naive", "Seasonal naive", "ETS", "Global ML")
"""Forecast models in reporting order; ties between equal scores go to the earlier one."""


def naive_column(cutoff: Column) -> Column:
    """Last non-null sales before ``cutoff`` in the series, on every row (over the series window)."""
    w = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history_value = F.when(F.col("date") < cutoff, F.col("sales"))
    return F.last(history_value, ignorenulls=True).over(w).cast("double")


def seasonal_column(period: int = 364, horizon: int = 90) -> Column:
    """Sales ``period`` days earlier in the series, on the regularised panel."""
    if period < horizon:
        raise ValueError(f"a seasonal period of {period} days is shorter than the {horizon}-day horizon")
    return F.lag("sales", period).over(series_window()).cast("double")


def baseline_forecasts(daily: DataFrame, cutoff: Column, period: int = 364, horizon: int = 90) -> DataFrame:
    """Holdout panel rows (not inserted days) with ``sales``, ``naive`` and ``seasonal_naive``."""
    return (
        daily.select(
            *KEYS, "date", "sales", "inserted",
            naive_column(cutoff).alias("naive"),
            seasonal_column(period, horizon).alias("seasonal_naive"),
        )
        .filter((F.col("date") >= cutoff) & ~F.col("inserted"))
        .drop("inserted")
    )


def naive_forecast(daily: DataFrame, cutoff: Column) -> DataFrame:
    """(store, item, date, forecast) for every holdout panel row: the last known history value."""
    return baseline_forecasts(daily, cutoff).select(*KEYS, "date", F.col("naive").alias("forecast"))


def seasonal_naive_forecast(daily: DataFrame, cutoff: Column, period: int = 364, horizon: int = 90) -> DataFrame:
    """(store, item, date, forecast) for every holdout panel row: the value ``period`` days earlier."""
    return baseline_forecasts(daily, cutoff, period, horizon).select(*KEYS, "date", F.col("seasonal_naive").alias("forecast"))


def clip_forecast(c: Column, lower: float = 0.0) -> Column:
    """Floor a forecast at ``lower``; a missing forecast stays missing."""
    return F.when(c < lower, F.lit(lower)).otherwise(c)


def to_long(wide: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Holdout rows with one forecast column per model, turned into one row per model.

    ``columns`` maps a model name to its column in ``wide``; a null stays a null forecast.
    """
    entries = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).cast("double").alias("forecast")) for m, c in columns.items()])
    return wide.select(*KEYS, "date", "sales", F.inline(entries))
