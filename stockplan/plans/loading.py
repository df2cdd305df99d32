"""Loading jobs: the clean panel with its quarantine, and the raw load's quality profile."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.plans.run import Run
from stockplan.sources.sales import PANEL_COLUMNS, load_quality, read_sales_csv
from stockplan.workspace import table_dir

PANEL_CTE = """
known AS (
    SELECT * FROM sales_daily
    WHERE store IN (SELECT store FROM stores) AND item IN (SELECT item FROM products)
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, item, date ORDER BY ingested_at DESC, sales DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store, item, date) AS loads
    FROM known
),
panel AS (
    SELECT date, store, item, sales, ingested_at, loads FROM ranked WHERE rn = 1
)
"""
"""SQL common table expressions defining ``panel``: the clean panel, for checking jobs against."""

CUTOFF_CTE = """
cut AS (
    SELECT max(date) AS last_date,
           max(date) - CAST((SELECT horizon_days FROM plan_configs WHERE config_id = 1) - 1 AS INTEGER) AS cutoff
    FROM panel
)
"""
"""SQL expression of the standard run's cutoff, over ``panel``."""

LOAD_SALES_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

LOAD_QUALITY_SUMMARY_SQL = """
WITH keyed AS (
    SELECT store, item, date, count(*) AS rows, count(DISTINCT sales) + max(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM sales_daily GROUP BY store, item, date
),
whole AS (SELECT store, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sales_daily) GROUP BY store)
SELECT s.store,
       count(*) AS raw_rows,
       (SELECT count(*) FROM keyed k WHERE k.store = s.store) AS keys,
       count(*) - (SELECT distinct_rows FROM whole w WHERE w.store = s.store) AS exact_repeats,
       (SELECT count(*) FROM keyed k WHERE k.store = s.store AND k.n_values > 1) AS corrected_keys,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales,
       count(*) FILTER (WHERE sales < 0) AS negative_sales,
       count(*) FILTER (WHERE ingested_at >= CAST(date AS TIMESTAMP) + INTERVAL 48 HOUR) AS late_rows,
       min(date) AS first_date,
       max(date) AS last_date
FROM sales_daily s GROUP BY s.store
"""


def load_sales_panel(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean panel and the quarantine of unknown ids to the run folder; return the panel.

    The panel table replaces any earlier run's output and is the same table on a rerun.
    """
    run = Run(spark, root)
    panel_path, quarantine_path = run.folder("panel"), run.folder("panel_quarantine")
    run.quarantine.write.mode("overwrite").parquet(quarantine_path)
    run.panel.sortWithinPartitions("store", "item", "date").write.mode("overwrite").parquet(panel_path)
    return spark.read.parquet(panel_path).select(*PANEL_COLUMNS)


def load_csv_panel(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a folder of CSV sales files and write it as one table ordered by store, item and date.

    Reading spreads the table's files over tasks, so the returned rows are put in order again.
    """
    path = table_dir(spark, "csv_panels", uuid.uuid4().hex)
    order = ["store", "item", "date"]
    read_sales_csv(spark, csv_path).orderBy(*order).write.parquet(path)
    return spark.read.parquet(path).orderBy(*order)


def load_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store: raw rows, keys, exact repeats, corrected keys, null and negative values, late loads."""
    raw = Run(spark, root).table("sales_daily").select(
        F.col("date").cast("date"), F.col("store").cast("bigint"), F.col("item").cast("bigint"),
        F.col("sales").cast("bigint"), "ingested_at",
    )
    return load_quality(raw)
