"""Leak-free model inputs: lags, lagged rolling means and calendar parts of every series-day.

All window features share one window specification (series, date order), so Spark computes them in
a single sort and window pass over the series partitioning. They are computed on the regularised
panel, where one row is one calendar day, so a lag of k rows is a lag of k days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.functions import weekday, weekend_flag
from stockplan.operators.panel import series_window

LAGS = (90, 180, 364, 728)
ROLL_OFFSETS = (90, 364)
ROLL_WINDOW = 28
CALENDAR = ("dow", "month", "day", "doy", "year", "weekend")


def feature_names(lags: Sequence[int] = LAGS, offsets: Sequence[int] = ROLL_OFFSETS) -> list[str]:
    """The model inputs in order: store, item, lags, rolling means, calendar parts."""
    return [*KEYS, *(f"lag_{k}" for k in lags), *(f"roll_{k}" for k in offsets), *CALENDAR]


def _check_reach(values: Sequence[int], horizon: int, what: str) -> None:
    short = [v for v in values if v < horizon]
    if short:
        raise ValueError(f"{what} {short} shorter than the {horizon}-day horizon would leak holdout values")


def lag_columns(lags: Sequence[int] = LAGS, horizon: int = 90) -> list[Column]:
    """``lag_k``: sales of the same series k days earlier."""
    _check_reach(lags, horizon, "lags")
    w = series_window()
    return [F.lag("sales", k).over(w).alias(f"lag_{k}") for k in lags]


def _days_present(back: int, window: int) -> tuple[Column, Column]:
    """Total and number of the known sales of the ``window`` days ending ``back`` days ago.

    Each is a running total less an older one, so a day costs the same however long the window. The totals of
    whole units are exact.
    """
    newer, older = (series_window().rowsBetween(Window.unboundedPreceding, -k) for k in (back, back + window))
    units = F.sum(F.col("sales").cast("double"))
    total = F.coalesce(units.over(newer), F.lit(0.0)) - F.coalesce(units.over(older), F.lit(0.0))
    return total, F.count("sales").over(newer) - F.count("sales").over(older)


def rolling_columns(offsets: Sequence[int] = ROLL_OFFSETS, window: int = ROLL_WINDOW, horizon: int = 90) -> list[Column]:
    """``roll_k``: mean of the ``window`` days ending k days back; null unless all are present."""
    _check_reach(offsets, horizon, "rolling offsets")
    cols = []
    for k in offsets:
        total, days = _days_present(k, window)
        cols.append(F.when(days == window, total / window).alias(f"roll_{k}"))
    return cols


def calendar_columns(date: str = "date") -> list[Column]:
    """dow (0 Monday), month, day of month, day of year, year and the weekend flag."""
    return [
        weekday(date).alias("dow"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.dayofyear(date).alias("doy"),
        F.year(date).alias("year"),
        weekend_flag(date).alias("weekend"),
    ]


def calendar_features(df: DataFrame) -> DataFrame:
    """``df`` keys, date and sales with the calendar parts."""
    return df.select(*KEYS, "date", "sales", *calendar_columns())


def lag_features(daily: DataFrame, lags: Sequence[int] = LAGS, horizon: int = 90) -> DataFrame:
    """The regularised panel with ``lag_k`` columns."""
    return daily.select(*KEYS, "date", "sales", *lag_columns(lags, horizon))


def lagged_rolling_means(daily: DataFrame, offsets: Sequence[int] = ROLL_OFFSETS, window: int = ROLL_WINDOW, horizon: int = 90) -> DataFrame:
    """The regularised panel's keys and dates with ``roll_k`` columns."""
    return daily.select(*KEYS, "date", *rolling_columns(offsets, window, horizon))


def feature_table(
    daily: DataFrame,
    lags: Sequence[int] = LAGS,
    offsets: Sequence[int] = ROLL_OFFSETS,
    window: int = ROLL_WINDOW,
    horizon: int = 90,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Keys, date, target and the 14 model inputs for every day of the regularised panel.

    ``extra`` adds more columns computed in the same pass (for example a forecast over the same window).
    """
    return daily.select(
        *KEYS, "date", "sales",
        *lag_columns(lags, horizon),
        *rolling_columns(offsets, window, horizon),
        *calendar_columns(),
        *extra,
    )


def training_rows(features: DataFrame, cutoff: Column, names: Sequence[str] | None = None) -> DataFrame:
    """History rows with a known target and every feature present."""
    names = list(names) if names is not None else feature_names()
    cond = (F.col("date") < cutoff) & F.col("sales").isNotNull()
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return features.filter(cond)


def fallback_columns(cutoff: Column, offsets: Sequence[int] = ROLL_OFFSETS, window: int = ROLL_WINDOW) -> list[Column]:
    """Stand-ins for missing inputs when scoring, computed in the same window pass as the features.

    ``_history_mean``: the series' mean sales before ``cutoff``; ``_any_roll_k``: the mean of the
    days present in the rolling window, when a gap (such as a closed day) left it incomplete.
    """
    cols = [F.avg(F.when(F.col("date") < cutoff, F.col("sales"))).over(Window.partitionBy(*KEYS)).alias("_history_mean")]
    for k in offsets:
        total, days = _days_present(k, window)
        cols.append(F.when(days > 0, total / days).alias(f"_any_roll_{k}"))
    return cols


def fill_missing_features(
    rows: DataFrame, lags: Sequence[int] = LAGS, offsets: Sequence[int] = ROLL_OFFSETS, overall_mean: Column | None = None
) -> DataFrame:
    """Replace missing lags with the history mean and incomplete rolling means with the mean of the
    days present (else the history mean), so every row can be scored. Series without history take
    ``overall_mean``. Drops the stand-in columns."""
    out = rows if overall_mean is None else rows.withColumn("_history_mean", F.coalesce("_history_mean", overall_mean))
    for k in lags:
        out = out.withColumn(f"lag_{k}", F.coalesce(F.col(f"lag_{k}").cast("double"), F.col("_history_mean")))
    for k in offsets:
        out = out.withColumn(f"roll_{k}", F.coalesce(F.col(f"roll_{k}"), F.col(f"_any_roll_{k}"), F.col("_history_mean")))
    return out.drop("_history_mean", *[f"_any_roll_{k}" for k in offsets])
