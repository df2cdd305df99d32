"""Passages of LEAST_WORDS or more words that occur word for word in several places of a corpus.

Comparing every run of LEAST_WORDS words would take many times the corpus. Each such window belongs to one suffix,
the one in its first WINDOW words that starts where the hash of a few words is the lowest (a minimiser). That
depends on the window's text alone, so equal windows belong to equal suffixes, and the windows of suffixes whose
first KEY_WORDS words occur once are dropped. Neighbouring windows of one suffix make a block. Equal blocks are
reduced to their first place. Where a suffix has different blocks, their windows meet on their hash, and each is kept
where it stands first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir

LEAST_WORDS = 50
GRAM = 8
WINDOW = 32
KEY_WORDS = LEAST_WORDS - WINDOW + 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``values[start:end]``; equal runs have equal hashes wherever they are."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text; words are what ASCII white space separates."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    change = np.flatnonzero(space[1:] != space[:-1])
    return span_hashes(data, change[::2], change[1::2])


def window_blocks(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of a text's windows: hash of their suffix's first words, hash of all their words, first window, windows."""
    n = len(words) - LEAST_WORDS + 1
    if n < 1:
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 2
    starts = np.arange(n + WINDOW - 1)
    grams = span_hashes(words, starts, starts + GRAM)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(axis=1) + np.arange(n)
    suffix, at, size = np.unique(lowest, return_index=True, return_counts=True)
    return span_hashes(words, suffix, suffix + KEY_WORDS), span_hashes(words, at, at + size + LEAST_WORDS - 1), at, size


def blocks(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Blocks of every text: (suffix, block, key, at, size)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_blocks(word_hashes(t.as_py())) for t in batch.column(1)]
            if found:
                suffix, block, at, size = map(np.concatenate, zip(*found, strict=True))
                keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
                columns = [pa.array(suffix.view(np.int64)), pa.array(block.view(np.int64)), keys, pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["suffix", "block", "key", "at", "size"])

    schema = "suffix long, block long, key long, at int, size int"
    return rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


def windows(rows: DataFrame) -> DataFrame:
    """For rows (key, text, blocks of (at, size, block, places)): each window as (window, block, step, key, at, places).

    ``step`` counts the windows of a block from 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                at, size, block, places = (found.values.field(i).to_numpy() for i in range(4))
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                start = np.repeat(at, size) + step
                hashes = span_hashes(word_hashes(text.as_py()), start, start + LEAST_WORDS).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes), pa.array(np.repeat(block, size)), pa.array(step.astype(np.int32)),
                    pa.array(np.full(len(step), key, dtype=np.int64)), pa.array(start.astype(np.int32)), pa.array(np.repeat(places, size)),
                ], ["window", "block", "step", "key", "at", "places"])

    return rows.mapInArrow(run, "window long, block long, step int, key long, at int, places long")


def repeated_passages(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Repeated passages of every text: (key, first_word, last_word, first_key, first_at, kept), words counted from 0.

    ``first_key`` and ``first_at`` are the text and word where the passage stands first in the corpus, by key and
    position. ``kept`` marks that place; a corpus without repeats lacks the words of all other rows. A
    stretch whose parts stand first in different places has a row for each, and these may overlap. Texts without
    repeated passages, null and short ones have no row. Keys are unique long integers.
    """
    found = blocks(rows, key, text).checkpoint()
    repeated = found.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), (F.min("block") != F.max("block")).alias("mixed")).where("n > 1")
    distinct = (
        found.join(repeated, "suffix").groupBy("block", "mixed")
        .agg(F.min(F.struct("key", "at", "size")).alias("first"), F.count(F.lit(1)).alias("places")).checkpoint()
    )
    mixed = distinct.where("mixed").groupBy("first.key").agg(F.collect_list(F.struct("first.at", "first.size", "block", "places")).alias("blocks"))
    texts = rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    compared = windows(texts.join(mixed, "key").select("key", "text", "blocks")).checkpoint()
    firsts = (
        compared.groupBy("window").agg(F.min(F.struct("key", "at")).alias("first"), F.sum("places").alias("n"))
        .where("n > 1").select("window", "first").checkpoint()
    )
    spans = (  # windows of a block overlap, so those that stand first in one place have no gap between them
        compared.select("window", "block", "step").join(firsts, "window")
        .groupBy("block", F.col("first.key").alias("first_key"), (F.col("first.at") - F.col("step")).alias("origin"))
        .agg(F.min("step").alias("start"), F.max("step").alias("end"))
    ).union(distinct.where("not mixed").select("block", "first.key", "first.at", F.lit(0), F.col("first.size") - 1))
    by_place = Window.partitionBy("key", "first_key", "shift").orderBy("first", "last")
    reach = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.select("block", "key", "at").join(spans, "block")
        .select(
            "key", "first_key", (F.col("origin") - F.col("at")).alias("shift"),
            (F.col("at") + F.col("start")).alias("first"), (F.col("at") + F.col("end") + LEAST_WORDS - 1).alias("last"),
        )
        .withColumn("new", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("new").over(by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("key", "first_key", "shift", "passage").agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"))
        .select(
            F.col("key").alias(key), "first_word", "last_word", "first_key", (F.col("first_word") + F.col("shift")).alias("first_at"),
            ((F.col("key") == F.col("first_key")) & (F.col("shift") == 0)).alias("kept"),
        )
    )


def find_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents: doc_id, first_word, last_word, first_doc_id, first_at, kept."""
    shared_dir(spark)
    found = repeated_passages(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.withColumnRenamed("first_key", "first_doc_id")
