"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``root`` as a stream of its Parquet files.

    A table stored as one file is streamed from its folder with a file-name filter, since a stream
    source must be a folder.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was completely written at ``path`` by one whole-table write."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).count()
        return True
    except AnalysisException:
        return False


def month_of(date: str = "date"):
    return F.trunc(F.col(date), "month")


def publish(df: DataFrame, path: str, column: str, values: Sequence | None = None) -> None:
    """Replace the partitions of ``column`` that ``df`` has in the table at ``path``; the rest stay.

    With ``values``, these are the partitions replaced, and those without rows are emptied.

    The rows go to a new folder, and one small file, written last, names the partitions it replaces.
    A write that is stopped at any point therefore changes nothing that readers see.
    """
    spark = df.sparkSession
    newest = _published(spark, path)
    last = newest.agg(F.max("version")).first()[0] if newest is not None else None
    version = f"v{int(last[1:10]) + 1 if last else 0:09d}-{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(f"{path}/data/version={version}")
    if values is None:
        named = df.select(F.col(column).cast("string").alias("value")).distinct()
    else:
        named = spark.createDataFrame([(str(v),) for v in values], "value string")
    named.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{path}/published")


def _published(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path}/published")
    except AnalysisException:
        return None


def read_published(spark: SparkSession, path: str, column: str) -> DataFrame | None:
    """The table at ``path`` as last published by ``column``; None if nothing was."""
    published = _published(spark, path)
    newest = defaultdict(list)
    if published is not None:
        for value, version in published.groupBy("value").agg(F.max("version")).collect():  # a row a partition
            newest[version].append(value)
    if not newest:
        return None
    current = [(F.col("version") == v) & F.col(column).cast("string").isin(values) for v, values in newest.items()]
    return spark.read.parquet(f"{path}/data").where(reduce(Column.__or__, current)).drop("version")


def run_until_caught_up(stream_writer) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
