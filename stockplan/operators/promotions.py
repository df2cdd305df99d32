"""What promotions do to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.operators.panel import series_window

COMPARABLE_DAYS = (7, 14, 21, 28)
"""Distances, before and after, of the days that a promoted day is compared with."""


def usable_price(price: Column) -> Column:
    """The price if it is a positive finite number, else null."""
    return F.when((price > 0) & (price < float("inf")), price)


def promoted_days(promotions: DataFrame) -> DataFrame:
    """(store, item, date, regular_price, promo_price): of several promotions on a day, the one with the lowest promotion
    price, then the smallest id. Promotions without a usable price come last."""
    promo = usable_price(F.col("promo_price"))
    offer = F.struct(promo.isNull().alias("unpriced"), promo.alias("promo_price"), "promo_id", usable_price(F.col("regular_price")).alias("regular_price"))
    best = promotions.groupBy(*[F.col(k).cast("bigint").alias(k) for k in KEYS], F.col("promo_date").alias("date")).agg(F.min(offer).alias("_offer"))
    return best.select(*KEYS, "date", "_offer.regular_price", "_offer.promo_price")


def promotion_uplift(daily: DataFrame, promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: promoted days, their units, the units expected of them, the uplift in percent and the change of revenue.

    ``daily`` has every day of a series, so comparable days are found by their distance in rows. Expected are the mean
    sales of the comparable days that were not promoted; promoted days without any are left out.
    """
    marked = daily.join(promoted_days(promotions).withColumn("promoted", F.lit(True)), [*KEYS, "date"], "left")
    plain = marked.withColumn("_plain", F.when(F.col("promoted").isNull(), F.col("sales")))
    near = F.array_compact(F.array(*[F.lag("_plain", n * side).over(series_window()) for n in COMPARABLE_DAYS for side in (1, -1)]))
    mean = F.aggregate("_near", F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size("_near"), F.lit(0))
    compared = (
        plain.withColumn("_near", near).filter(F.col("promoted") & F.col("sales").isNotNull())
        .withColumn("expected", mean).filter(F.col("expected").isNotNull())
        .join(products.select(F.col("item").cast("bigint").alias("item"), "category"), "item")
    )
    revenue = F.col("promo_price") * F.col("sales") - F.col("regular_price") * F.col("expected")
    sums = compared.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("sales").alias("units"), F.sum("expected").alias("expected_units"), F.sum(revenue).alias("revenue_change")
    )
    uplift = F.when(F.col("expected_units") > 0, 100 * (F.col("units") / F.col("expected_units") - 1))
    return sums.select("category", "n_days", "units", "expected_units", uplift.alias("uplift_pct"), "revenue_change")
