"""The clean sales panel.

Raw loads can repeat a (store, item, date) as exact copies or as later corrections. The panel keeps
one row per key: the latest load wins, ties go to the greatest value with null lowest, and
``loads`` counts the raw rows of the key. Rows whose store or item is unknown to the dimension
tables are set aside in a quarantine with the reason.

The deduplication shuffles once, by series (store, item), and sorts by date within each series, so
every later window over a series (calendar filling, lags, rolling means, forecasts) runs on the same
partitioning with no further exchange.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan import KEYS

PANEL_COLUMNS = ("date", "store", "item", "sales", "ingested_at", "loads")


def _ids(dim: DataFrame, column: str) -> DataFrame:
    return dim.select(F.col(column).cast("bigint").alias(column))


def split_known(raw: DataFrame, stores: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those with known ids and a quarantine of the rest with a ``reason``.

    Known rows pass two semi joins, so they are never duplicated. The quarantine marks each row with what both
    dimension tables know of it, in one pass. Adaptive execution broadcasts a dimension table that is small.
    """
    store_ids, item_ids = _ids(stores, "store"), _ids(products, "item")
    good = raw.join(store_ids, "store", "left_semi").join(item_ids, "item", "left_semi")
    marked = (
        raw.join(store_ids.distinct().withColumn("_store_known", F.lit(True)), "store", "left")
        .join(item_ids.distinct().withColumn("_item_known", F.lit(True)), "item", "left")
    )
    no_store, no_item = F.col("_store_known").isNull(), F.col("_item_known").isNull()
    reason = F.when(no_store & no_item, "unknown store and item").when(no_store, "unknown store").when(no_item, "unknown item")
    bad = marked.withColumn("reason", reason).filter(no_store | no_item)
    return good.select(*raw.columns), bad.select(*raw.columns, "reason")


ROWS_PER_TASK = 1_000_000
"""Raw rows that one task aggregates, which bounds its memory however large the table."""


def spread(rows: DataFrame, size: int | None, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys``, in as many tasks as ``size`` rows need.

    Spark sizes tasks by compressed bytes, and sorted sales compress so well that a task of usual size
    would hold many millions of rows. It does choose for small tables and for those of unknown size.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = ceil((size or 0) / (ROWS_PER_TASK * cores))
    return rows.repartition(waves * cores, *keys) if waves > 1 else rows.repartition(*keys)


def latest_loads(rows: DataFrame, size: int | None = None) -> DataFrame:
    """One row per (store, item, date): the latest load, with ``loads`` counting the key's raw rows.

    ``rows`` needs date, store, item, sales and ingested_at. Ties on ``ingested_at`` go to the greatest
    sales, null lowest (the ordering of the (ingested_at, sales) pair), so the result does not depend
    on row order. The rows are hash-partitioned by series first; the aggregate by series and day then
    runs inside those partitions, and its output stays partitioned by series and sorted by date.
    ``size`` is the number of rows, where it is known.
    """
    return (
        spread(rows.select("date", *KEYS, "sales", "ingested_at"), size, *KEYS)
        .groupBy(*KEYS, "date")
        .agg(F.max(F.struct("ingested_at", "sales")).alias("_w"), F.count(F.lit(1)).alias("loads"))
        .select("date", *KEYS, F.col("_w.sales").alias("sales"), F.col("_w.ingested_at").alias("ingested_at"), "loads")
    )


def typed_sales(raw: DataFrame) -> DataFrame:
    """Raw sales rows with the panel's column types."""
    return raw.select(
        F.col("date").cast("date"),
        F.col("store").cast("bigint"),
        F.col("item").cast("bigint"),
        F.col("sales").cast("bigint"),
        F.col("ingested_at"),
    )


def build_panel(raw: DataFrame, stores: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean panel and quarantine from raw sales rows and the two dimension tables."""
    good, bad = split_known(typed_sales(raw), stores, products)
    return latest_loads(good, raw.count()), bad


def load_quality(raw: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per store, what a raw load contains: rows, distinct keys, exact repeats, corrected keys,
    null and negative values, late loads and the date range.

    A key is corrected when its rows hold more than one distinct sales value, null counting as a
    value. A row is late when it was loaded ``late_hours`` or more after midnight starting its date.
    """
    late_from = F.col("date").cast("timestamp_ntz") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    # One exchange by key-day; every grouping below refines or coarsens it without reshuffling the raw rows.
    whole_rows = (
        spread(raw.select("store", "item", "date", "sales", "ingested_at"), raw.count(), "store", "item", "date")
        .groupBy("store", "item", "date", "sales", "ingested_at")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_value = whole_rows.groupBy("store", "item", "date", "sales").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("ingested_at") >= late_from, F.col("copies")).otherwise(0)).alias("late"),
    )
    per_key = per_value.groupBy("store", "item", "date").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("values"),
        F.sum(F.when(F.col("sales").isNull(), F.col("rows")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("sales") < 0, F.col("rows")).otherwise(0)).alias("negative_rows"),
        F.sum("late").alias("late"),
    )
    return per_key.groupBy("store").agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.count(F.when(F.col("values") > 1, True)).alias("corrected_keys"),
        F.sum("null_rows").cast("bigint").alias("null_sales"),
        F.sum("negative_rows").cast("bigint").alias("negative_sales"),
        F.sum("late").cast("bigint").alias("late_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def read_sales_csv(spark: SparkSession, path: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read headed CSV sales files (date, store, item, sales in any column order) as panel rows.

    Every file is bound by its own header, never by position: files with equal headers are read
    together. Values are parsed strictly: a malformed one fails the read instead of turning into null.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).filter(F.trim("value") != "")
    starts = lines.filter("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("n")
    )
    headers = starts.groupBy("file").agg(F.min_by("value", "n").alias("header"))
    files: dict[str, list[str]] = {}
    for row in headers.collect():  # one row a file, like the list of files that Spark itself keeps
        files.setdefault(row["header"], []).append(unquote(row["file"]))
    if not files:
        return spark.createDataFrame([], "date date, store bigint, item bigint, sales bigint")
    return reduce(DataFrame.unionByName, [_read_alike(spark, files[h], date_format) for h in sorted(files)])


def _read_alike(spark: SparkSession, paths: list[str], date_format: str) -> DataFrame:
    raw = spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False).option("recursiveFileLookup", True).csv(paths)
    names = {c.strip().lower().lstrip("\ufeff"): c for c in raw.columns}
    missing = [n for n in ("date", "store", "item", "sales") if n not in names]
    if missing:
        raise ValueError(f"CSV header lacks {missing}")

    def col(n: str) -> Column:
        return F.trim(F.col(f"`{names[n]}`"))

    return raw.select(
        F.to_date(col("date"), date_format).alias("date"),
        col("store").cast("bigint").alias("store"),
        col("item").cast("bigint").alias("item"),
        col("sales").cast("bigint").alias("sales"),
    )
