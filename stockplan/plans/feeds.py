"""Store feed jobs: parse the CSV feed lines, audit their changes and merge them into the panel.

The panel table of a run is partitioned by month, so a merge rewrites only the months the feed
touches (dynamic partition overwrite) and leaves the rest of the table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators.restatements import feed_winners, merge_restatements, restatement_changes
from stockplan.plans.loading import PANEL_CTE
from stockplan.plans.run import Run
from stockplan.streaming.common import publish, read_published
from stockplan.sources.feed import ingest_feed_lines

MERGED_COLUMNS = ("date", "store", "item", "sales", "source")

FEED_ROWS_CTE = r"""
headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header
    FROM sales_feed_lines GROUP BY file_name
),
names AS (
    SELECT file_name, header_no,
           list_transform(
               string_split(CASE WHEN starts_with(header, chr(65279)) THEN substring(header, 2) ELSE header END, ','),
               lambda x: lower(trim(x))
           ) AS cols
    FROM headers
),
split_lines AS (
    SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, n.cols
    FROM sales_feed_lines l JOIN names n USING (file_name)
    WHERE l.line_no > n.header_no AND trim(l.line) <> ''
),
texts AS (
    SELECT file_name, line_no, len(f) AS n_fields,
           len(cols) = 4 AND list_position(cols, 'date') > 0 AND list_position(cols, 'store') > 0
               AND list_position(cols, 'item') > 0 AND list_position(cols, 'sales') > 0 AS header_ok,
           trim(f[list_position(cols, 'date')]) AS d,
           trim(f[list_position(cols, 'store')]) AS s,
           trim(f[list_position(cols, 'item')]) AS i,
           trim(f[list_position(cols, 'sales')]) AS q
    FROM split_lines
),
valid_lines AS (
    SELECT file_name, line_no,
           CAST(try_strptime(replace(d, '/', '-'), '%Y-%m-%d') AS DATE) AS date,
           TRY_CAST(s AS BIGINT) AS store, TRY_CAST(i AS BIGINT) AS item, TRY_CAST(q AS BIGINT) AS sales
    FROM texts
    WHERE header_ok AND n_fields = 4
      AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
      AND regexp_full_match(s, '[+-]?[0-9]+') AND regexp_full_match(i, '[+-]?[0-9]+')
      AND regexp_full_match(q, '[+-]?[0-9]+')
),
feed_rows AS (
    SELECT file_name, store, item, date, arg_max(sales, line_no) AS sales, max(line_no) AS line_no
    FROM valid_lines
    WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL
    GROUP BY file_name, store, item, date
),
winners AS (
    SELECT store, item, date, arg_max(sales, file_name) AS sales, max(file_name) AS file_name
    FROM feed_rows
    WHERE store IN (SELECT store FROM stores) AND item IN (SELECT item FROM products)
    GROUP BY store, item, date
)
"""
"""SQL common table expressions of the parsed feed rows (``feed_rows``) and of the winning feed value
of each known store-item-day (``winners``), for checking jobs against."""

INGEST_FEED_FILES_SQL = f"WITH {FEED_ROWS_CTE} SELECT * FROM feed_rows"

FEED_RESTATEMENT_CHANGES_SQL = f"""
WITH {PANEL_CTE}, {FEED_ROWS_CTE}
SELECT w.store, w.item, w.date, p.sales AS old_sales, w.sales AS new_sales, w.file_name
FROM winners w LEFT JOIN panel p USING (store, item, date)
WHERE w.sales IS DISTINCT FROM p.sales
"""

UPSERT_FEED_RESTATEMENTS_SQL = f"""
WITH {PANEL_CTE}, {FEED_ROWS_CTE}
SELECT coalesce(w.date, p.date) AS date, coalesce(w.store, p.store) AS store, coalesce(w.item, p.item) AS item,
       CASE WHEN w.store IS NOT NULL THEN w.sales ELSE p.sales END AS sales,
       CASE WHEN w.store IS NOT NULL THEN 'feed' ELSE 'load' END AS source
FROM panel p FULL JOIN winners w ON p.store = w.store AND p.item = w.item AND p.date = w.date
"""


def _parsed(run: Run) -> tuple[DataFrame, DataFrame]:
    return ingest_feed_lines(run.table("sales_feed_lines"))


def ingest_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse every feed file by its own header; write the parsed rows and the quarantine of bad lines."""
    run = Run(spark, root)
    rows, bad = _parsed(run)
    rows_path = run.folder("feed_rows")
    bad.write.mode("overwrite").parquet(run.folder("feed_quarantine"))
    rows.write.mode("overwrite").parquet(rows_path)
    return spark.read.parquet(rows_path)


def _winners(run: Run) -> DataFrame:
    rows, _ = _parsed(run)
    return feed_winners(rows, run.table("stores"), run.table("products"))


def feed_restatement_changes(spark: SparkSession, root: str) -> DataFrame:
    """Store-item-days whose feed value differs from the loaded panel value, before the merge."""
    run = Run(spark, root)
    return restatement_changes(run.panel, _winners(run))


def upsert_feed_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Merge the parsed feed into the run's panel table by key and return the table.

    The feed value of a key replaces the loaded one; of several files for a key, the last by name wins. The table
    follows the loads and files at hand, so later loads show and a file that was withdrawn has no effect. Only months
    that differ from what the table holds are written, so repeating a merge changes nothing.
    """
    run = Run(spark, root)
    path = run.folder("panel_table")
    merged = merge_restatements(run.panel, _winners(run)).select(*MERGED_COLUMNS)
    publish_changed_months(merged, path)
    table = read_published(spark, path, "month")
    return merged if table is None else table.select(*MERGED_COLUMNS)


def month_checksums(panel: DataFrame) -> DataFrame:
    """(month, n, checksum) of the rows of a panel with ``month``, whatever their order."""
    return panel.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*MERGED_COLUMNS).cast("decimal(38,0)")).alias("checksum"))


def publish_changed_months(merged: DataFrame, path: str) -> None:
    """Make the panel table at ``path`` equal to ``merged``, writing only the months that differ."""
    merged = merged.withColumn("month", F.trunc("date", "month"))
    sums, stored = month_checksums(merged), read_published(merged.sparkSession, path, "month")
    if stored is not None:
        sums = sums.union(month_checksums(stored))
    differing = sums.groupBy("month", "n", "checksum").count().filter("count = 1").select("month").distinct()
    changed = [r.month for r in differing.collect()]  # at most the months of the panel
    if changed:
        publish(merged.where(F.col("month").isin(changed)), path, "month", changed)
