"""Network units per day, kept current as loads stream in.

The panel state is upserted as in ``panel_upsert``; after each batch the totals of every day in the
rewritten months are recomputed from the merged panel rows and replace those months of the totals
table. Corrections therefore replace earlier values instead of adding to them, and late rows are
applied whenever they arrive. Every loaded row counts, also those of unknown stores and items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.plans.run import Run
from stockplan.streaming.common import publish, read_published
from stockplan.streaming.panel_upsert import panel_stream_job


def day_totals(panel_rows: DataFrame) -> DataFrame:
    """Units (null if every value is null) and series with a value, per date, keeping ``month``."""
    return panel_rows.groupBy("month", "date").agg(
        F.sum("sales").alias("units"), F.count("sales").alias("series")
    )


def streaming_daily_totals(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Daily units and series over the streamed loads; return the totals table."""
    totals_path = Run(spark, root).folder("streams", "daily_totals", "totals")

    def update(rewritten: DataFrame, batch_id: int) -> None:
        publish(day_totals(rewritten), totals_path, "month")

    panel_stream_job(spark, root, "daily_totals", after_batch=update, max_files=max_files, known_only=False)
    return read_published(spark, totals_path, "month").select("date", "units", "series")
