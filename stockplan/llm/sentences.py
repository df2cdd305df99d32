"""Remove passages of several sentences that repeat across documents.

Every run of RUN consecutive sentences is hashed, and every shorter one of LONG characters or more. Runs meet on
their hash over the whole corpus. They cover all longer ones. The first place of a run, by document and position,
keeps it. Everywhere else its sentences go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir

RUN = 3
"""Sentences in a run. Two short ones in a row are often the same by chance."""

LONG = 100
"""Characters from which one or two sentences are a run too: so long a text isn't the same by chance."""

SENTENCE = r"(?s)\s*\S.*?(?:(?<=[.!?])\s+|\n\s*|\z)"
"""A sentence or line with the white space after it."""

SPACE = " \t\n\r\x0b\x0c"


def sentences(text: str) -> Column:
    """Sentences of a text column with the white space after each, so that joined they are the text.

    Null, empty and blank texts have none.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0))


def sentence_runs(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(key, at, end, run): the hash of each run, from sentence ``at`` to sentence ``end``.

    Runs that two shorter ones cover together are left out: these repeat wherever the longer run does.
    """
    trimmed = F.transform(sentences(text), lambda s: F.btrim(s, F.lit(SPACE)))
    hashed = rows.select(F.col(key).alias("key"), trimmed.alias("s")).select(
        "key", F.transform("s", lambda s: F.xxhash64(s)).alias("h"), F.transform("s", lambda s: F.length(s)).alias("n")
    )

    def is_long(at: Column, size: int) -> Column:
        return sum((F.get("n", at + i) for i in range(1, size)), F.get("n", at)) >= LONG

    def run(at: Column, size: int) -> Column:
        wanted = (at + size <= F.size("h")) & (F.lit(True) if size == RUN else is_long(at, size))
        if size > 1:
            wanted &= ~(is_long(at, size - 1) & is_long(at + 1, size - 1))
        found = F.xxhash64(*[F.get("h", at + i) for i in range(size)])
        return F.when(wanted, F.struct(at.alias("at"), (at + size - 1).alias("end"), found.alias("run")))

    at_each = F.transform("h", lambda _, at: F.array_compact(F.array(*[run(at, size) for size in range(1, RUN + 1)])))
    return hashed.select("key", F.inline(F.flatten(at_each)))


def repeated_spans(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(key, spans) for rows with repeated runs: spans of (start, end, first_keys), of any length.

    ``start`` and ``end`` are a span's first and last sentence, and ``first_keys`` lists the rows that keep them.
    A run in thousands of rows is reduced to its first place before it meets them again.
    """
    runs = sentence_runs(rows, key, text).checkpoint()
    place = F.struct("key", "at")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1").drop("places").checkpoint()
    again = runs.join(firsts, "run").where(place != F.col("first")).select("key", "at", "end", F.col("first.key").alias("first_key"))
    in_order = Window.partitionBy("key").orderBy("at")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        again.withColumn("begins", F.coalesce(F.col("at") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(in_order)).groupBy("key", "span")
        .agg(F.min("at").alias("start"), F.max("end").alias("end"), F.collect_set("first_key").alias("first_keys"))
        .groupBy("key").agg(F.collect_list(F.struct("start", "end", "first_keys")).alias("spans"))
    )


def without_repeats(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Texts that lose sentences: (key, text, removed, first_keys). What stays keeps its white space.

    ``removed`` counts the sentences that go, and ``first_keys`` lists the rows that keep them. Texts
    without later repeats, null and empty ones have no row, and an empty table has none. Keys are unique; copies
    of a row are in the same place as the row, so they don't repeat it.
    """
    texts = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = texts.join(repeated_spans(rows, key, text), "key").select("key", sentences("text").alias("s"), "spans")
    found = found.withColumn("kept", F.filter("s", lambda s, i: ~F.exists("spans", lambda span: i.between(span["start"], span["end"]))))
    return found.select(
        F.col("key").alias(key), F.array_join("kept", "").alias(text), (F.size("s") - F.size("kept")).alias("removed"),
        F.array_sort(F.array_distinct(F.flatten("spans.first_keys"))).alias("first_keys"),
    )


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that lose repeated sentences: doc_id, text without them, removed, first_doc_ids."""
    shared_dir(spark)
    found = without_repeats(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.withColumnRenamed("first_keys", "first_doc_ids")
