"""Keeping the clean panel current from a stream of raw loads.

Every micro-batch is reduced to one row per (store, item, date) (its latest load and its raw row
count), then merged into the panel table: the later load wins (ties to the greater value, null
lowest) and ``loads`` adds up. The final table equals the batch load of the same rows, however the
rows were split into batches and in whatever order of load time they arrived. Rows with unknown
store or item go to a quarantine table, one partition per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan import KEYS
from stockplan.plans.run import Run
from stockplan.sources.sales import PANEL_COLUMNS, split_known
from stockplan.streaming.common import month_of, publish, read_published, run_until_caught_up, stream_table

STATE_COLUMNS = (*PANEL_COLUMNS, "batch", "month")


def _batch_rows(batch: DataFrame) -> DataFrame:
    typed = batch.select(
        F.col("date").cast("date"), F.col("store").cast("bigint"), F.col("item").cast("bigint"),
        F.col("sales").cast("bigint"), F.col("ingested_at"),
    )
    return typed


def reduce_batch(good: DataFrame) -> DataFrame:
    """One row per key of a batch: its latest load (``_w``) and the number of raw rows."""
    return good.groupBy(*KEYS, "date").agg(
        F.max(F.struct(F.col("ingested_at"), F.col("sales"))).alias("_w"),
        F.count(F.lit(1)).alias("_n"),
    )


def merge_into(current: DataFrame, reduced: DataFrame, batch_id: int) -> DataFrame:
    """Rows of the touched months after applying one batch.

    A row whose recorded batch is this one or later already contains the batch (a replay after a
    failure), so it is kept as it is.
    """
    cur = current.select(
        *KEYS, "date",
        F.struct(F.col("ingested_at"), F.col("sales")).alias("_cw"),
        F.col("loads").alias("_cn"), F.col("batch").alias("_cb"),
    )
    both = cur.join(reduced, [*KEYS, "date"], "full")
    applied = F.col("_cb").isNotNull() & (F.col("_cb") >= batch_id)
    winner = F.when(F.col("_cw").isNull(), F.col("_w")).when(F.col("_w").isNull() | applied, F.col("_cw")).otherwise(
        F.greatest(F.col("_cw"), F.col("_w"))
    )
    loads = F.when(F.col("_n").isNull() | applied, F.col("_cn")).otherwise(F.coalesce(F.col("_cn"), F.lit(0)) + F.col("_n"))
    batch = F.when(F.col("_n").isNull() | applied, F.col("_cb")).otherwise(F.lit(batch_id).cast("bigint"))
    return both.select(
        "date", *KEYS,
        winner["sales"].alias("sales"), winner["ingested_at"].alias("ingested_at"),
        loads.cast("bigint").alias("loads"), batch.alias("batch"), month_of().alias("month"),
    )


def upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    stores: DataFrame,
    products: DataFrame,
    panel_path: str,
    quarantine_path: str,
    staging_path: str,
    known_only: bool = True,
) -> DataFrame | None:
    """Apply one micro-batch to the panel table; returns the rewritten months (read back), or None."""
    rows = _batch_rows(batch)
    good, bad = split_known(rows, stores, products) if known_only else (rows, rows.limit(0))
    bad.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
    reduced = reduce_batch(good).persist()
    # The months a batch touches: a list bounded by the calendar, used to prune the panel's partitions.
    months = [r[0] for r in reduced.select(month_of().alias("m")).distinct().collect()]
    if not months:
        reduced.unpersist()
        return None
    current = read_published(spark, panel_path, "month")
    if current is not None:
        current = current.filter(F.col("month").isin(months))
    else:
        current = spark.createDataFrame([], "date date, store bigint, item bigint, sales bigint, ingested_at timestamp_ntz, loads bigint, batch bigint, month date")
    merged = merge_into(current, reduced, batch_id)
    merged.write.mode("overwrite").parquet(staging_path)
    reduced.unpersist()
    staged = spark.read.parquet(staging_path)
    publish(staged, panel_path, "month")
    return spark.read.parquet(staging_path)


def panel_stream_job(
    spark: SparkSession,
    root: str,
    name: str,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    max_files: int | None = None,
    known_only: bool = True,
) -> str:
    """Run the panel upsert stream over ``root``'s sales loads until it has caught up; returns the panel path.

    With ``known_only``, rows of unknown stores and items go to the quarantine instead of the panel.
    """
    run = Run(spark, root)
    base = run.folder("streams", name)
    panel_path = f"{base}/panel"
    stores, products = run.table("stores"), run.table("products")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rewritten = upsert_batch(
            spark, batch, batch_id, stores, products, panel_path, f"{base}/quarantine", f"{base}/staging/panel", known_only
        )
        if rewritten is not None and after_batch is not None:
            after_batch(rewritten, batch_id)

    writer = (
        stream_table(spark, root, "sales_daily", max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    run_until_caught_up(writer)
    return panel_path


def streaming_panel_upsert(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Keep the clean panel current from sales loads read as a stream; return the panel table."""
    path = panel_stream_job(spark, root, "panel_upsert", max_files=max_files)
    return read_published(spark, path, "month").select(*PANEL_COLUMNS)
