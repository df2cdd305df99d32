"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Two fingerprints within distance 2 r have a bit pattern between them within r of both. So every distinct
fingerprint emits all patterns within r, the patterns are shuffled, and fingerprints that meet on
one are near each other. Their links give connected components, each with its smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.llm.components import connected_components
from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
HASHES_AT_ONCE = 65_536


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of fewer
    than ``words`` words has one shingle, all of it. Repeated shingles count each time.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[: max(0, len(found) - words)] + 1).tolist()]
    ends = ends[min(words, len(found)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[s:e], SEED) for s, e in part], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    return hashed(F.col(text))


def near_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that join every two distinct values of column ``fingerprint`` within ``most_bits``.

    ``most_bits`` must be even: patterns within half of it are emitted, so all fingerprints that meet on
    a pattern are within ``most_bits`` of each other, and a link from each to the smallest of them
    joins them all. A pattern is met by at most as many fingerprints as it has neighbours.
    """
    if most_bits % 2:
        raise ValueError("most_bits must be even")
    flips = [sum(1 << bit for bit in bits) for n in range(most_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips])
    emitted = fingerprints.select("fingerprint", F.explode(masks).alias("_mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("_mask")).alias("_pattern")
    )
    smallest = F.min("fingerprint").over(Window.partitionBy("_pattern"))
    return (
        emitted.select(smallest.alias("a"), F.col("fingerprint").alias("b"))
        .where(F.col("a") != F.col("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
        .distinct()
    )


def near_duplicate_groups(rows: DataFrame, key: str, most_bits: int = MOST_BITS) -> DataFrame:
    """For rows (key, fingerprint): each distinct fingerprint with the smallest key of its group.

    Fingerprints are linked within ``most_bits``, directly or through others. Equal fingerprints count
    once, however many rows have them. Null keys are never the smallest unless a group has no other.
    """
    firsts = rows.groupBy("fingerprint").agg(F.min(key).alias("_first")).checkpoint()
    groups = connected_components(near_fingerprints(firsts.select("fingerprint"), most_bits)).checkpoint()
    named = firsts.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    return named.join(smallest, "component").select("fingerprint", "component_id")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document: doc_id, fingerprint (16 hex digits), component_id (its smallest doc_id)."""
    shared_dir(spark)
    documents = read_table(spark, tables_dir, "documents")
    hashed = documents.select("doc_id", fingerprint("text").alias("fingerprint")).checkpoint()
    return hashed.join(near_duplicate_groups(hashed, "doc_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
