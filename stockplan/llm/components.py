"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of long ids, every id with the smallest id it can reach: (id, component).

    Each round merges every node into the neighbour with the smallest random rank, itself included,
    and carries the links over, until no links are left; long chains shrink as fast as dense groups.
    Only grouped minima and equality joins touch the links, so a node with very many links is
    pre-aggregated, or its rows are split, rather than gathered in one task. Each round is
    checkpointed.
    """
    both = links.where("a <> b").select("a", "b")
    edges = both.union(both.select("b", "a")).distinct().checkpoint()
    merges = []
    while not edges.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(F.lit(len(merges)), node).alias("rank"), F.col(node).alias("id"))
        into = (
            edges.groupBy("a").agg(F.min(rank("b")).alias("other"))
            .select("a", F.least(rank("a"), "other")["id"].alias("into"))
            .checkpoint()
        )
        merges.append(into)
        edges = (
            edges.join(into, "a").select("b", F.col("into").alias("x"))
            .join(into.select(F.col("a").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b"))
            .distinct().checkpoint()
        )
    if not merges:
        return both.select(F.col("a").alias("id"), F.col("a").alias("component"))

    def follow(found: DataFrame, into: DataFrame) -> DataFrame:
        step = into.select(F.col("a").alias("root"), "into")
        return found.join(step, "root", "left").select("id", F.coalesce("into", "root").alias("root"))

    found = reduce(follow, merges[1:], merges[0].select(F.col("a").alias("id"), F.col("into").alias("root"))).checkpoint()
    smallest = found.groupBy("root").agg(F.min("id").alias("component"))
    return found.join(smallest, "root").select("id", "component")
