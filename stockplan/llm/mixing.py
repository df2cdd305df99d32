"""Mix the sources of a corpus to target weights.

Each source gets a target number of words. The mix consists of blocks of one equal number of words, which are
awarded to the sources by highest quotients (Sainte-Lague), so that every source has a whole number of blocks in
every shard of the mix. A source's documents lie one after the other in a seeded random order, and the blocks
it won are cut from that line, starting over when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCKS = 20_000
"""Blocks of a mix. A source misses its target by one of them at most."""

SHARDS = 20
ORDER_BUCKETS = 1024
"""Hash ranges of the random order in which a source's running totals are taken side by side."""

MOST_BROADCAST = 20_000
"""Sources up to which their targets are broadcast; beyond, Spark chooses the join."""

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to rows (source, source_size): a weighted share of all words, within its cap.

    Sources in code-point order, null last, weigh WEIGHTS in turn. No target exceeds MOST_REPEATS times
    its source's size; what lies above is shared out among the others by weight. With sources
    ordered by cap per weight, the capped ones come first, so one pass over running totals finds the
    level at which the others settle.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    rising = Window.orderBy(F.col("_cap") / F.col("_weight"), F.asc_nulls_last("source"))
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    later = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * MOST_REPEATS)
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(later))
        .withColumn("_capped", F.col("_cap") <= F.col("_level") * F.col("_weight"))
        .withColumn("_settled", F.max(F.when(~F.col("_capped"), F.col("_level"))).over(everything))
        .withColumn("target", F.when(F.col("_capped"), F.col("_cap")).otherwise(F.col("_settled") * F.col("_weight")).cast("double"))
        .select("source", "source_size", "target")
    )


def award_blocks(targets: DataFrame, blocks: int = BLOCKS, shards: int = SHARDS) -> DataFrame:
    """Share ``blocks`` out to the sources: one row (source, block, shard) for each block awarded.

    Block j of a source has the quotient target / (2 j + 1); the highest quotients win, after one block
    for every source that has a target at all. Awards in order of quotient fill the shards one after
    the other, so each shard mixes the sources in nearly the same whole-number proportions. A source
    can't win more than its share of (blocks + sources / 2), rounded, so only so many quotients are made.
    """
    everything = Window.partitionBy()
    share = F.col("target") / F.sum("target").over(everything)
    most = F.floor(share * (blocks + F.count(F.lit(1)).over(everything) / 2) + 0.5).cast("int") + 1
    quotients = targets.where("target > 0").withColumn("_most", most).select(
        "source", "target", F.explode(F.sequence(F.lit(0), F.col("_most"))).alias("block")
    )
    order = Window.orderBy(
        (F.col("block") > 0).cast("int"), (F.col("target") / (2 * F.col("block") + 1)).desc(), F.asc_nulls_last("source"), "block"
    )
    return (
        quotients.withColumn("_rank", F.row_number().over(order) - 1)
        .where((F.col("_rank") < blocks) | (F.col("block") == 0))
        .select("source", "block", F.least(F.floor(F.col("_rank") * shards / blocks), F.lit(shards - 1)).cast("int").alias("shard"))
    )


def mix_sources(rows: DataFrame, source: str, size: str, key: str, seed: int = 0, blocks: int = BLOCKS) -> DataFrame:
    """Add _source_size, _target, _taken and _shards: how many of each row's words the mix takes.

    A source's words come from the blocks it was awarded, but none is taken more than MOST_REPEATS times. Words
    taken count repeats: where the blocks hold more than the source, the line of documents starts over.
    At most one row of each source is taken in part. ``_shards`` has an entry for each time the row is taken, the
    shard of the mix that holds its first words then.

    A null source is a source of its own, and a null size counts as 0. Repeated rows are taken row by
    row. All input columns stay as they are, but for those of the four names above; an empty table stays empty.
    """
    rows = rows.drop("_source_size", "_target", "_taken", "_shards").select(
        F.struct("*").alias("_row"), F.col(source).alias("source"), source_key(F.col(source)).alias("_source"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_words"), F.xxhash64(F.lit(seed), F.col(key)).alias("_order"),
    ).withColumn("_range", F.shiftright("_order", 64 - (ORDER_BUCKETS.bit_length() - 1)))

    ranges = rows.groupBy("_source", "_range").agg(F.first("source").alias("source"), F.sum("_words").alias("_words"))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_source", "_range", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start"))

    sizes = ranges.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size")).checkpoint()
    quotas = award_blocks(targets, blocks).groupBy("source", "shard").agg(F.count(F.lit(1)).alias("won"), F.min("block").alias("first")).groupBy("source").agg(
        F.sum("won").alias("won"), F.sort_array(F.collect_list(F.struct("first", "shard"))).alias("_firsts")  # an entry a shard
    )
    block_words = F.greatest(F.sum("target").over(Window.partitionBy()) / blocks, F.lit(1e-9))
    plan = targets.withColumn("_block_words", block_words).select(
        source_key(F.col("source")).alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), "_block_words"
    )
    plan = plan.join(quotas.select(source_key(F.col("source")).alias("_source"), "won", "_firsts"), "_source", "left").withColumn(
        "_goal", F.least(F.round(F.coalesce("won", F.lit(0)) * F.col("_block_words")), MOST_REPEATS * F.col("_source_size")).cast("long")
    )
    if targets.count() <= MOST_BROADCAST:
        plan = F.broadcast(plan)

    within = Window.partitionBy("_source", "_range").orderBy("_order", F.xxhash64("_row"))
    position = F.sum("_words").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_words")
    times = F.when(F.col("_source_size") > 0, F.call_function("div", F.col("_goal"), F.col("_source_size"))).otherwise(F.lit(0))
    rest = F.col("_goal") - F.col("_times") * F.col("_source_size")

    def shard(time: Column) -> Column:
        block = F.floor((F.col("_at") + time * F.col("_source_size")) / F.col("_block_words"))
        return F.element_at(F.filter("_firsts", lambda s: s["first"] <= block), -1)["shard"]

    last = F.ceil(F.col("_taken") / F.col("_words")) - 1
    return (
        rows.join(starts, ["_source", "_range"])
        .withColumn("_at", F.col("_start") + position)
        .join(plan, "_source")
        .withColumn("_times", times)
        .withColumn("_taken", F.col("_times") * F.col("_words") + F.greatest(F.lit(0), F.least(F.col("_words"), rest - F.col("_at"))))
        .withColumn("_shards", F.when(F.col("_taken") > 0, F.transform(F.sequence(F.lit(0).cast("long"), last), shard)).otherwise(F.array().cast("array<int>")))
        .select("_row.*", "_source_size", "_target", "_taken", "_shards")
    )


def source_key(source: Column) -> Column:
    """A source's name as a join key that holds null too."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def count_words(text: str) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target.

    Returns doc_id, size, source_size, target, taken and shards, one for each time the document is taken.
    """
    shared_dir(spark)
    documents = read_table(spark, tables_dir, "documents")
    sizes = documents.select("doc_id", "source", count_words("text").alias("size")).checkpoint()  # counts words once
    return mix_sources(sizes, "source", "size", "doc_id").select(
        "doc_id", "size", *[F.col(f"_{c}").alias(c) for c in ("source_size", "target", "taken", "shards")]
    )
