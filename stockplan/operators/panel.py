"""Panel shaping: daily calendar, forecast cutoff, history/holdout split, cohorts and slices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan import KEYS


def series_window() -> Window:
    """Rows of one series in date order."""
    return Window.partitionBy(*KEYS).orderBy("date")


def regularize_daily(panel: DataFrame, fill: int | None = None) -> DataFrame:
    """Put every series on a daily calendar from its first to its last date.

    Each panel row is followed by the days missing before the series' next row; those inserted days
    carry ``sales`` null (or ``fill``) and ``inserted`` true. The gap is found with ``lead`` over the
    series window, so the work stays inside the series partitioning and needs no join.
    """
    nxt = F.lead("date").over(series_window())
    filled = F.lit(fill).cast("bigint") if fill is not None else F.lit(None).cast("bigint")
    return (
        panel.select(*KEYS, "date", "sales", F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("_until"))
        .withColumn("_day", F.explode(F.sequence(F.col("date"), F.col("_until"))))
        .select(
            F.col("_day").alias("date"),
            *KEYS,
            F.when(F.col("_day") == F.col("date"), F.col("sales")).otherwise(filled).alias("sales"),
            (F.col("_day") != F.col("date")).alias("inserted"),
        )
    )


def coming_days(panel: DataFrame, stores: DataFrame, products: DataFrame, last_day: Column, horizon: int) -> DataFrame:
    """(store, item, date) for the ``horizon`` days after ``last_day`` on which each series of ``panel`` can sell:
    before its store closes and before its item is discontinued, where these dates are known."""
    closing = stores.select(F.col("store").cast("bigint").alias("store"), F.col("closed_on").cast("date").alias("_closed"))
    ending = products.select(F.col("item").cast("bigint").alias("item"), F.col("discontinued_on").cast("date").alias("_ended"))
    days = F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon))).alias("date")
    return (
        panel.select(*KEYS).distinct().join(closing, "store").join(ending, "item")
        .select(*KEYS, "_closed", "_ended", days)
        .filter((F.col("_closed").isNull() | (F.col("date") < F.col("_closed"))) & (F.col("_ended").isNull() | (F.col("date") < F.col("_ended"))))
        .select(*KEYS, "date")
    )


def cutoff_date(panel: DataFrame, horizon: int) -> Column:
    """First holdout day: latest panel date minus (horizon - 1) days, as a scalar subquery."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return panel.agg(F.date_sub(F.max("date"), horizon - 1)).scalar()


def holdout_cutoff(panel: DataFrame, horizon: int) -> DataFrame:
    """One row: last_date, cutoff, and the panel rows before and on or after the cutoff."""
    cutoff = cutoff_date(panel, horizon)
    return panel.agg(
        F.max("date").alias("last_date"),
        F.date_sub(F.max("date"), horizon - 1).alias("cutoff"),
        F.count(F.when(F.col("date") < cutoff, True)).alias("history_rows"),
        F.count(F.when(F.col("date") >= cutoff, True)).alias("holdout_rows"),
    )


def series_cohort(panel: DataFrame, start: int = 1, step: int = 4) -> DataFrame:
    """Systematic sample of whole series: in every store, items with (item - start) mod step = 0."""
    return (
        panel.filter(F.pmod(F.col("item") - F.lit(start), F.lit(step)) == 0)
        .select(*KEYS)
        .distinct()
    )


def restrict_to(df: DataFrame, series: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (store, item) is in ``series`` (semi-join)."""
    return df.join(series.select(*KEYS), list(KEYS), "left_semi")


def series_slice(df: DataFrame, keys: Iterable[tuple[int, int]] | None = None, since: Column | str | None = None) -> DataFrame:
    """Rows of the given (store, item) pairs, optionally from a date on."""
    out = df
    if keys is not None:
        cond = None
        for store, item in keys:
            c = (F.col("store") == store) & (F.col("item") == item)
            cond = c if cond is None else cond | c
        if cond is not None:
            out = out.filter(cond)
    if since is not None:
        out = out.filter(F.col("date") >= (F.lit(since).cast("date") if isinstance(since, str) else since))
    return out
