"""Reproducible shuffle of a table into shards.

Every row gets a global number that depends on its key alone, the number goes through a keyed
permutation of 0..n-1, and the permuted number gives the shard and the slot in it. Nothing is sorted
globally, and where any row lands can be computed from its number without moving data.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table

NUMBERING_BUCKETS = 4096
"""Hash buckets in which rows are numbered side by side; the table of bucket offsets has as many rows."""

ROUNDS = 4
MOST_EXCESS = 8


def permutation_grid(n: int) -> tuple[int, int]:
    """Two near-equal factors whose product is at least ``n`` and exceeds it by at most MOST_EXCESS."""
    a = max(1, isqrt(n))
    while -n % a > MOST_EXCESS:
        a += 1
    return a, max(1, -(-n // a))


def permuted(number: Column, n: int, seed: int) -> Column:
    """Image of ``number`` (0..n-1) under a seeded permutation of 0..n-1.

    A Feistel network permutes the cells of an a x b grid. A cell outside 0..n-1 is permuted again
    until it falls inside (cycle walking); a walk meets every outside cell at most once, so
    ``a * b - n`` more steps always suffice.
    """
    a, b = permutation_grid(n)

    def round_(state: Column, i: Column) -> Column:
        left = F.pmod(state["left"] + F.pmod(F.xxhash64(state["right"], i, F.lit(seed)), F.lit(a)), F.lit(a))
        right = F.pmod(state["right"] + F.pmod(F.xxhash64(left, i, F.lit(~seed)), F.lit(b)), F.lit(b))
        return F.struct(left.alias("left"), right.alias("right"))

    def once(x: Column) -> Column:
        start = F.struct(
            F.pmod(x, F.lit(a)).cast("long").alias("left"), F.call_function("div", x, F.lit(a)).cast("long").alias("right")
        )
        rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
        return F.aggregate(rounds, start, round_, lambda s: s["right"] * a + s["left"])

    first = once(number.cast("long"))
    if a * b == n:
        return first
    steps = F.array(*[F.lit(i) for i in range(a * b - n)])
    return F.aggregate(steps, first, lambda x, _: F.when(x < n, x).otherwise(once(x)))


def number_rows(rows: DataFrame, key: str, into: str) -> DataFrame:
    """Add column ``into``: a gapless global row number from 0 that depends on the rows' content only.

    Rows are numbered within hash buckets of ``key`` and shifted by the rows of the buckets before.
    Rows with equal keys are ordered by a hash of all columns; only fully equal rows can swap places.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(NUMBERING_BUCKETS))
    sizes = rows.groupBy(bucket.alias("_bucket")).count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(key), F.xxhash64(*rows.columns))
    return (
        rows.withColumn("_bucket", bucket)
        .join(F.broadcast(offsets), "_bucket")  # at most NUMBERING_BUCKETS rows
        .withColumn(into, F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_bucket", "_offset")
    )


def assign_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (gapless from 0 in each shard) in a seeded random order.

    Shards differ by at most one row. The result depends on the rows and the seed, not on how the
    table is partitioned. A null key is a key like any other, repeated rows each get a slot of their
    own, an empty table stays empty, and input columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    place = permuted(F.col("_row"), max(1, rows.count()), seed)
    return (
        number_rows(rows, key, "_row")
        .withColumn("_row", place)
        .withColumn("shard", F.pmod("_row", F.lit(shards)).cast("int"))
        .withColumn("slot", F.call_function("div", F.col("_row"), F.lit(shards)).cast("long"))
        .drop("_row")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document into one of 40 shards of equal row counts.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law ('rows': counts at most
    one apart), shard, slot and grown_shard (null: shards are recomputed when their number changes).
    """
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(documents, "doc_id", shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
