"""Merging store feed restatements into the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan import KEYS


def feed_winners(feed_rows: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """One feed value per (store, item, date) with known ids: the file last in binary name order wins."""
    known = (
        feed_rows.join(stores.select(F.col("store").cast("bigint")).distinct(), "store", "left_semi")
        .join(products.select(F.col("item").cast("bigint")).distinct(), "item", "left_semi")
    )
    return known.groupBy(*KEYS, "date").agg(F.max(F.struct(F.col("file_name"), F.col("sales"))).alias("_w")).select(
        *KEYS, "date", F.col("_w.sales").alias("sales"), F.col("_w.file_name").alias("file_name")
    )


def merge_restatements(panel: DataFrame, winners: DataFrame) -> DataFrame:
    """The whole panel after the merge: feed values replace loaded ones, keys only in the feed are added.

    ``source`` is 'feed' where a feed row exists, else 'load'. Merging the same feed again changes nothing.
    """
    p = panel.select(*KEYS, "date", F.col("sales").alias("_old"))
    f = winners.select(*KEYS, "date", F.col("sales").alias("_new"), F.lit(True).alias("_fed"))
    both = p.join(f, [*KEYS, "date"], "full")
    return both.select(
        "date", *KEYS,
        F.when(F.col("_fed").isNotNull(), F.col("_new")).otherwise(F.col("_old")).alias("sales"),
        F.when(F.col("_fed").isNotNull(), F.lit("feed")).otherwise(F.lit("load")).alias("source"),
    )


def restatement_changes(panel: DataFrame, winners: DataFrame) -> DataFrame:
    """Keys whose feed value differs from the panel value, null-safe, with the winning file."""
    p = panel.select(*KEYS, "date", F.col("sales").alias("old_sales"))
    joined = winners.join(p, [*KEYS, "date"], "left")
    return joined.filter(~F.col("sales").eqNullSafe(F.col("old_sales"))).select(
        *KEYS, "date", "old_sales", F.col("sales").alias("new_sales"), "file_name"
    )
