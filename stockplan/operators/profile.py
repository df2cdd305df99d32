"""Exploratory profile of a panel: size, trend, weekly and yearly seasonality, store structure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.functions import day_name, safe_ratio, weekday


def panel_profile(panel: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, distinct stores and items, date range, ``series`` (stores x items, as usually reported,
    which overstates a ragged panel) and ``observed_series`` (distinct pairs).

    With ``approximate`` the three distinct counts use HyperLogLog++ with relative error ``rsd``,
    which needs one pass and bounded memory however large the panel.
    """
    if approximate:
        stores = F.approx_count_distinct("store", rsd)
        items = F.approx_count_distinct("item", rsd)
        pairs = F.approx_count_distinct(F.struct(*KEYS), rsd)
    else:
        stores = F.count_distinct("store")
        items = F.count_distinct("item")
        pairs = F.count_distinct(*KEYS)
    out = panel.agg(
        F.count(F.lit(1)).alias("rows"),
        stores.cast("bigint").alias("stores"),
        items.cast("bigint").alias("items"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        pairs.cast("bigint").alias("observed_series"),
    )
    return out.select(
        "rows", "stores", "items", "date_min", "date_max",
        (F.col("stores") * F.col("items")).alias("series"), "observed_series",
    )


def daily_totals(panel: DataFrame) -> DataFrame:
    """Units per day over all series (null only if every value of the day is null)."""
    return panel.groupBy("date").agg(F.sum("sales").alias("sales"))


def centered_mean(daily: DataFrame, window: int = 30, value: str = "sales", out: str = "trend") -> DataFrame:
    """Centred moving average over ``window`` rows: ``window // 2`` before and ``(window - 1) // 2`` after.

    Null unless all ``window`` rows exist and are non-null. The frame is over rows, not calendar days.
    ``daily`` has one row per day, so the unpartitioned window holds one value per calendar day:
    a few thousand rows however many series the panel has.
    """
    w = Window.orderBy("date").rowsBetween(-(window // 2), (window - 1) // 2)
    return daily.select(
        "date", value,
        F.when(F.count(value).over(w) == window, F.avg(value).over(w)).alias(out),
    )


def yearly_totals(panel_or_daily: DataFrame) -> DataFrame:
    """Units per calendar year."""
    return panel_or_daily.groupBy(F.year("date").alias("year")).agg(F.sum("sales").alias("sales"))


def annual_growth(yearly: DataFrame) -> DataFrame:
    """Compound growth from the first to the last year present, and the last year's units.

    growth_pct = 100 * ((last / first) ^ (1 / (n - 1)) - 1), null for a single year or a first year
    without positive sales. Partial years count as they are.
    """
    agg = yearly.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("sales", "year").alias("first_sales"),
        F.max_by("sales", "year").alias("last_year_units"),
        F.max("year").alias("last_year"),
    )
    growth = F.when(
        (F.col("n") > 1) & (F.col("first_sales") > 0),
        F.lit(100.0) * (F.pow(F.col("last_year_units") / F.col("first_sales"), F.lit(1.0) / (F.col("n") - 1)) - 1),
    )
    return agg.select(
        growth.cast("double").alias("growth_pct"),
        F.col("last_year").cast("int").alias("last_year"),
        F.col("last_year_units").cast("bigint").alias("last_year_units"),
    )


def weekday_profile(panel: DataFrame) -> DataFrame:
    """Mean units per series-day for each weekday, 0 Monday to 6 Sunday."""
    return panel.groupBy(weekday("date").alias("dow")).agg(
        F.first(day_name("date")).alias("dow_name"), F.avg("sales").alias("avg_sales")
    )


def month_profile(panel: DataFrame) -> DataFrame:
    """Mean units per series-day for each calendar month, pooled over years."""
    return panel.groupBy(F.month("date").alias("month")).agg(F.avg("sales").alias("avg_sales"))


def weekend_uplift(weekdays: DataFrame) -> DataFrame:
    """100 * (mean of the Saturday and Sunday means / mean of the Monday to Friday means - 1).

    A mean of the weekday means, not a mean over rows; null if either group is empty or the
    weekday mean is 0.
    """
    agg = weekdays.agg(
        F.avg(F.when(F.col("dow") >= 5, F.col("avg_sales"))).alias("we"),
        F.avg(F.when(F.col("dow") < 5, F.col("avg_sales"))).alias("wd"),
    )
    return agg.select((F.lit(100.0) * (safe_ratio(F.col("we"), F.col("wd")) - 1)).alias("uplift_pct"))


def peak_month(months: DataFrame) -> DataFrame:
    """The month with the highest mean; the smallest month wins a tie."""
    return _top_one(months, "avg_sales", "month")


def _top_one(df: DataFrame, value: str, tie: str) -> DataFrame:
    """The row with the largest ``value``, the smallest ``tie`` on a tie, as one aggregate."""
    best = F.max(F.struct(F.col(value), -F.col(tie), F.col(tie).alias("_tie")))
    return df.filter(F.col(value).isNotNull()).agg(best.alias("b")).select(
        F.col("b._tie").alias(tie), F.col(f"b.{value}").alias(value)
    )


def store_totals(panel: DataFrame, by: str = "store") -> DataFrame:
    """Total units per store (or another column)."""
    return panel.groupBy(by).agg(F.sum("sales").alias("sales"))


def store_spread(totals: DataFrame) -> DataFrame:
    """Busiest store's total over the quietest's (null if the smallest is not positive), and the two stores.

    Ties go to the smallest store id.
    """
    t = totals.filter(F.col("sales").isNotNull())
    agg = t.agg(
        F.max(F.struct(F.col("sales"), -F.col("store"), F.col("store").alias("s"))).alias("hi"),
        F.min(F.struct(F.col("sales"), F.col("store").alias("s"))).alias("lo"),
    )
    return agg.select(
        F.when(F.col("lo.sales") > 0, safe_ratio(F.col("hi.sales"), F.col("lo.sales"))).alias("max_min_ratio"),
        F.col("hi.s").alias("busiest_store"),
        F.col("lo.s").alias("quietest_store"),
    )


def store_item_means(panel: DataFrame) -> DataFrame:
    """Mean daily units and non-null day count of every (store, item) pair present: the store by item
    demand matrix in long form."""
    return panel.groupBy(*KEYS).agg(F.avg("sales").alias("avg_sales"), F.count("sales").alias("days"))


def demand_matrix(means: DataFrame, items: Sequence[int]) -> DataFrame:
    """The demand matrix in wide form: a row for each store with a mean, and a column ``item_<id>`` for each of ``items``.

    Items that a store doesn't sell are null. Naming the items keeps the columns the same from run to run.
    """
    cells = means.groupBy("store").pivot("item", list(items)).agg(F.first("avg_sales"))
    return cells.select("store", *[F.col(f"`{item}`").alias(f"item_{item}") for item in items])


def region_category_year(panel: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly units, series and stores by store region and product category."""
    dims = panel.join(stores.select("store", "region"), "store").join(products.select("item", "category"), "item")
    return dims.groupBy(F.year("date").alias("year"), "region", "category").agg(
        F.sum("sales").alias("units"),
        F.count_distinct(*KEYS).alias("series"),
        F.count_distinct("store").alias("stores"),
    )


def category_month_profile(panel: DataFrame, products: DataFrame) -> DataFrame:
    """Mean units per series-day by category and month, with ``peak`` marking each category's top month."""
    prof = (
        panel.join(products.select("item", "category"), "item")
        .groupBy("category", F.month("date").alias("month"))
        .agg(F.avg("sales").alias("avg_sales"))
    )
    w = Window.partitionBy("category").orderBy(F.col("avg_sales").desc_nulls_last(), F.col("month"))
    return prof.withColumn("peak", F.row_number().over(w) == 1)
