"""Jobs over earlier runs' metrics documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.plans.run import Run
from stockplan.sources.reports import model_win_counts as win_counts
from stockplan.sources.reports import parse_documents, read_documents, write_documents
from stockplan.sources.reports import report_scorecards as scorecards
from stockplan.workspace import table_dir

SCORECARDS_CTE = r"""
docs AS (
    SELECT run_id, finished_at, trim(document) AS text FROM run_reports
),
valid_docs AS (
    SELECT run_id, finished_at, CAST(text AS JSON) AS doc
    FROM docs
    WHERE json_valid(text) AND json_type(CAST(text AS JSON)) = 'OBJECT'
      AND json_type(CAST(text AS JSON), '$.forecast.models') = 'OBJECT'
),
model_scores AS (
    SELECT d.run_id, d.finished_at, m.key AS model, m.value AS score,
           TRY_CAST(json_extract(d.doc, '$.forecast.horizon_days') AS INTEGER) AS horizon_days
    FROM valid_docs d, json_each(d.doc, '$.forecast.models') m
),
scorecards AS (
    SELECT run_id, finished_at, model,
           CASE WHEN json_type(score, '$.MAE') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(score ->> '$.MAE' AS DOUBLE) END AS mae,
           CASE WHEN json_type(score, '$.WMAPE_pct') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(score ->> '$.WMAPE_pct' AS DOUBLE) END AS wmape_pct,
           horizon_days
    FROM model_scores
)
"""
"""SQL common table expression ``scorecards``: per-model scores of every valid run document."""

REPORT_SCORECARDS_SQL = f"WITH {SCORECARDS_CTE} SELECT * FROM scorecards"

MODEL_WIN_COUNTS_SQL = f"""
WITH {SCORECARDS_CTE},
best AS (SELECT run_id, min(wmape_pct) AS best FROM scorecards GROUP BY run_id)
SELECT model, count(*) AS runs,
       count(*) FILTER (WHERE wmape_pct IS NOT NULL AND wmape_pct = best) AS wins,
       avg(wmape_pct) AS avg_wmape_pct, avg(mae) AS avg_mae, min(wmape_pct) AS best_wmape_pct
FROM scorecards JOIN best USING (run_id)
GROUP BY model
"""


def report_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Per-model scores of every readable run document; unreadable documents go to a quarantine table."""
    run = Run(spark, root)
    rows, bad = scorecards(run.table("run_reports"))
    bad.write.mode("overwrite").parquet(run.folder("report_quarantine"))
    return rows


def model_win_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each model had the lowest WMAPE of its run, and its mean scores."""
    rows, _ = scorecards(Run(spark, root).table("run_reports"))
    return win_counts(rows)


def load_metrics_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-model scores of a folder of JSON metrics files: file_name, model, mae, wmape_pct, horizon_days.

    A file is one document. Broken ones don't stop the load: their path and the reason go to the table ``quarantine``
    of ``out``, and the valid ones are written to its folder ``documents`` as they are, null fields included.
    ``out`` is a new folder in the shared one unless given.
    """
    out = out or table_dir(spark, "metrics_files", uuid.uuid4().hex)
    read_documents(spark, folder).write.parquet(f"{out}/read")
    documents = spark.read.parquet(f"{out}/read")
    rows, bad = scorecards(documents, ("path", "file_name"))
    bad.write.parquet(f"{out}/quarantine")
    write_documents(parse_documents(documents).filter(F.col("reason").isNull()), f"{out}/documents")
    return rows.drop("path")
