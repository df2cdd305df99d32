"""How quality filters interact: what each one removes in every order of applying them.

A document is described by the set of filters it fails. Filters that look at one text are computed where the text is
read. The one that looks for earlier copies is a left-semi join of the documents with themselves. The ids that fail
are brought together, and everything else follows from how many documents have each combination of failures.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir

LEAST_WORDS = 200
LEAST_DISTINCT = 50
"""Percent of a text's words that differ."""

MOST_CAPITALS = 2
"""Percent of a text's characters that are A to Z."""

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#$%&*|]"

FILTERS = "ABCDE"
"""A: too few words; B: too few distinct words; C: too many capitals; D: markup symbols; E: copy of an earlier document."""

COPY = 1 << FILTERS.index("E")


def failed_alone(text: Column) -> Column:
    """Filters A to D that a text fails, as bits; the first filter is bit 0."""
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    sizes = F.struct(F.size(words).alias("all"), F.size(F.array_distinct(words)).alias("distinct"))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))

    def bits(size: Column) -> Column:
        fails = (
            size["all"] < LEAST_WORDS, 100 * size["distinct"] < LEAST_DISTINCT * size["all"],
            100 * capitals > MOST_CAPITALS * F.char_length(text), text.rlike(SYMBOLS),
        )
        return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))

    return F.get(F.transform(F.array(sizes), bits), F.lit(0))  # splits the text once


def later_copies(texts: DataFrame) -> DataFrame:
    """Rows of (id, hash, text, ...) whose text a smaller id has too.

    Copies are reduced to their smallest id before they meet the others, so a row of a large group is compared once.
    Only texts that occur again are written for that, and Spark can split the rows of a large group over tasks.
    """
    shared_dir(texts.sparkSession)
    firsts = texts.groupBy("hash", "text").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    earlier = F.expr("t.hash = f.hash AND t.text = f.text AND f.first_id < t.id")
    return texts.alias("t").join(firsts.alias("f"), earlier, "left_semi")


def failures(rows: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """(id, part, n, failed): ``n`` rows with this id and part fail the filters in the bits ``failed``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = rows.select(
        F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.xxhash64(whole).alias("hash"), whole.alias("text")
    )
    alone = texts.select("id", "part", "hash", F.lit(1).alias("n"), failed_alone(F.col("text")).alias("failed"))
    copies = later_copies(texts).select("id", "part", "hash", F.lit(0).alias("n"), F.lit(COPY).alias("failed"))
    return alone.union(copies).groupBy("id", "part", "hash").agg(F.sum("n").alias("n"), F.bit_or("failed").alias("failed")).drop("hash")


def combinations(failed: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """(part, failed, n, good, toxic): documents, and those labelled good or toxic, by part and failed filters.

    A document is good or toxic if any of its labels says so.
    """
    known = labels.groupBy(F.col(key).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = lambda column: F.sum(F.when(F.col(column) == 1, F.col("n")).otherwise(0))
    return failed.join(known, "id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), labelled("quality").alias("good"), labelled("toxic").alias("toxic")
    )


def steps() -> list[tuple[str, int, int, int]]:
    """(filter_order, step, earlier, filter) for every step of every order; filters are bits."""
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    return [
        ("".join(order), at + 1, sum(bit[f] for f in order[:at]), bit[name])
        for order in permutations(FILTERS) for at, name in enumerate(order)
    ]


def audit_filters(rows: DataFrame, labels: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """What filters A to E do to each part of a corpus, a row for each order of the filters and step in it.

    Returns part, filter_order, step and, within the part: kept (after this step), removed (here), redundant (failing
    this filter but removed earlier), unique_fails (failing this filter alone), good_lost and toxic_lost (removed
    here, by their labels), and shapley (removed by this filter, summed over all orders).

    Null texts are empty, and so is a null part. Rows that share a key count one by one and aren't copies of each
    other; neither are rows without a key. ``labels`` has the key, quality and toxic. An empty table has no result.
    """
    found = combinations(failures(rows, key, text, part), labels, key)
    places = steps()
    outcomes = sorted({(earlier, name) for _, _, earlier, name in places})  # 80: later steps don't depend on the order of earlier ones
    choices = F.array(*[F.struct(F.lit(e).alias("earlier"), F.lit(f).alias("filter")) for e, f in outcomes])
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    orders = len(places) // len(FILTERS)
    total = lambda condition, count="n": F.sum(F.when(condition, F.col(count)).otherwise(0))
    counted = found.select("*", F.inline(choices)).groupBy("part", "earlier", "filter").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
        # Each of the filters that a document fails comes first in the same number of orders.
        F.sum(F.when(fails, F.col("n") * F.call_function("div", F.lit(orders), F.bit_count("failed"))).otherwise(0)).alias("shapley"),
    )
    table = rows.sparkSession.createDataFrame(places, "filter_order string, step int, earlier int, filter int")
    return counted.join(F.broadcast(table), ["earlier", "filter"]).select(  # 600 rows
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters on all documents, by source, as ``audit_filters`` returns it."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), "doc_id", "text", "source")
