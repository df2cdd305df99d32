"""Parsing store feed lines as they stream in and merging them into the panel table.

Each line is parsed once, in the micro-batch that brings it, by its file's header, which may have come in an earlier
batch. Headers are kept in a table of their own. Should a line arrive that stands before what was taken for
a file's header, it becomes the header and the file's earlier lines are parsed again. Parsed lines carry the number of the
header they were bound by, so readers tell the outdated ones.

Every batch then merges the panel months it touches, so the table is current after each of them. Once all lines are
processed it equals the batch merge of the whole feed. What a batch stores goes to folders of its own number, so
a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators.restatements import feed_winners, merge_restatements
from stockplan.plans.feeds import MERGED_COLUMNS, publish_changed_months
from stockplan.plans.run import Run
from stockplan.sources.feed import bind_lines, file_headers, last_lines, parse_bound
from stockplan.streaming.common import month_of, publish, read_published, run_until_caught_up, stream_table

LINES = "file_name string, line_no bigint, line string, batch bigint"
HEADERS = "file_name string, header_no bigint, header string, replaces boolean, batch bigint"
PARSED = (
    "file_name string, line_no bigint, line string, header_no bigint, store bigint, item bigint, date date, "
    "sales bigint, reason string, batch bigint, month date"
)
"""Lines with a ``reason`` are invalid; their ``month`` is null."""


class FeedState:
    """The tables that the feed stream keeps under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.base}/{name}")
        except AnalysisException:  # no batch has been stored yet
            return self.spark.createDataFrame([], schema)

    def headers(self) -> DataFrame:
        """The header of each file as known by now."""
        return self.read("headers", HEADERS).groupBy("file_name").agg(
            F.min("header_no").alias("header_no"), F.min_by("header", "header_no").alias("header")
        )

    def parsed(self) -> DataFrame:
        """Data lines bound by the present header of their file."""
        return self.read("parsed", PARSED).join(self.headers().select("file_name", "header_no"), ["file_name", "header_no"], "left_semi")

    def valid(self) -> DataFrame:
        return self.parsed().filter(F.col("month").isNotNull())

    def add(self, batch: DataFrame, batch_id: int) -> list:
        """Store and parse the lines of one batch; returns the months in which feed rows came or went."""

        def store(name: str, rows: DataFrame, *parts: str) -> None:
            rows.write.mode("overwrite").partitionBy(*parts).parquet(f"{self.base}/{name}/batch={batch_id}")

        line = batch.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "line")
        store("lines", line.distinct())
        lines, parsed = self.read("lines", LINES), self.read("parsed", PARSED).filter(F.col("batch") < batch_id)
        arrived, earlier = lines.filter(F.col("batch") == batch_id), lines.filter(F.col("batch") < batch_id)

        known = self.read("headers", HEADERS).filter(F.col("batch") < batch_id).groupBy("file_name").agg(F.min("header_no").alias("_known"))
        first = file_headers(arrived).join(known, "file_name", "left").filter(F.col("_known").isNull() | (F.col("header_no") < F.col("_known")))
        store("headers", first.select("file_name", "header_no", "header", F.col("_known").isNotNull().alias("replaces")))
        replaced = self.read("headers", HEADERS).filter((F.col("batch") == batch_id) & F.col("replaces")).select("file_name")
        months = []
        if not replaced.isEmpty():
            arrived = arrived.union(earlier.join(replaced, "file_name", "left_semi"))
            months.append(parsed.join(replaced, "file_name", "left_semi").select("month"))

        rows = parse_bound(bind_lines(arrived.drop("batch"), self.headers()))
        store("parsed", rows.withColumn("month", F.when(F.col("reason").isNull(), month_of())), "month")
        months.append(self.read("parsed", PARSED).filter(F.col("batch") == batch_id).select("month"))
        touched = {r.month for m in months for r in m.distinct().collect()}  # at most the months of the feed
        return sorted(touched - {None})


def streaming_feed_ingest(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Merge the feed lines into the panel table as they stream in; return the table.

    Sales loads are taken as they are when the job starts.
    """
    run = Run(spark, root)
    base = run.folder("streams", "feed_merge")
    state, table_path = FeedState(spark, base), f"{base}/panel"
    stores, products = run.table("stores"), run.table("products")

    def merged(panel: DataFrame, valid: DataFrame) -> DataFrame:
        return merge_restatements(panel, feed_winners(last_lines(valid), stores, products)).select(*MERGED_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        months = state.add(batch, batch_id)
        if months:
            # The range lets the scan of the loads skip files and row groups.
            span = F.col("date").between(F.lit(months[0]), F.last_day(F.lit(months[-1])))
            loaded = run.panel.filter(span & month_of().isin(months))
            rows = merged(loaded, state.valid().filter(F.col("month").isin(months)))
            publish(rows.withColumn("month", month_of()), table_path, "month", months)

    publish_changed_months(merged(run.panel, state.valid()), table_path)
    writer = (
        stream_table(spark, root, "sales_feed_lines", max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    run_until_caught_up(writer)
    table = read_published(spark, table_path, "month")
    return run.panel.select("date", "store", "item", "sales", F.lit("load").alias("source")) if table is None else table.select(*MERGED_COLUMNS)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines the streaming feed job rejected: file_name, line_no, line and reason."""
    state = FeedState(spark, Run(spark, root).folder("streams", "feed_merge"))
    bad = state.parsed().filter(F.col("month").isNull())
    return bad.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line", "reason").distinct()  # a line may be sent twice
