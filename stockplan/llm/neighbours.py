"""Near-duplicate vectors by cosine, through a pivot-permutation index.

Every vector is described by its nearest reference vectors (pivots) in order. Vectors at a wide
angle hardly share any of their first pivots, near ones share most. Each vector is listed under its
first pivots; two vectors are compared if they share enough of them, and only in the list of the
lowest one they share. Pivots lie well apart, so the members of a dense group have the same first pivots,
however many they are. Lists are cut into tiles and compared tile by tile, so that a list of any length
spreads over many tasks. Tiles are large, since a vector is sent once for each tile of its lists, and are
compared in parts, which bounds the memory. What is compared is checked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.components import connected_components
from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir

COSINE = 0.9
LISTED = 8
SHARED = 2
MOST_PIVOTS = 16_384
"""Pivots are 2 * sqrt(n) sampled vectors at most, and no more than this; all n vectors are indexed."""

SPACING = 0.8
"""Cosine that two pivots stay below. A group too loose to be thinned by it holds hardly any links."""

TILE = 8192
PART = 1024


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a column of equally long lists, scaled to length 1 in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spaced(vectors: np.ndarray, cosine: float = SPACING) -> np.ndarray:
    """Of unit vectors, each that has a cosine below ``cosine`` to all those taken before it."""
    taken = vectors[:0]
    for at in range(0, len(vectors), PART):
        part = vectors[at : at + PART]
        part = part[(part @ taken.T).max(axis=1, initial=-1) < cosine]
        near, free = part @ part.T >= cosine, np.ones(len(part), dtype=bool)
        for i in range(len(part)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        taken = np.concatenate([taken, part[free]])
    return taken


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, n: int = LISTED) -> np.ndarray:
    """The ``n`` nearest pivots of each unit vector, nearest first."""
    cosine, n = vectors @ pivots.T, min(n, len(pivots))
    near = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, axis=1), axis=1, kind="stable"), axis=1)


def parts_of(a: pa.Table, b: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Pairs of parts that cover all pairs of rows of two tiles; within a tile, each pair of parts comes once."""
    left = [a.slice(at, PART) for at in range(0, len(a), PART)]
    right = left if a is b else [b.slice(at, PART) for at in range(0, len(b), PART)]
    for i, part in enumerate(left):
        for other in right[i:] if a is b else right:
            yield part, other


def compare_parts(pivot: int, a: pa.Table, b: pa.Table, cosine: float, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two parts of one list, or within a part if both are the same.

    Returns ids, the rows each is linked to, and the smallest id it reaches within these parts.
    """
    lists = [np.stack(t["pivots"].combine_chunks().flatten().to_numpy().reshape(len(t), -1).T) for t in (a, b)]
    common = np.zeros((len(a), len(b)), dtype=np.int8)
    lower = np.zeros((len(a), len(b)), dtype=bool)
    for p in lists[0]:
        for q in lists[1]:
            same = p[:, None] == q
            common += same
            lower |= same & (p[:, None] < pivot)
    linked = (common >= shared) & ~lower
    linked &= matrix(a["vector"]) @ matrix(b["vector"]).T >= cosine
    ids, sizes = [t["id"].to_numpy() for t in (a, b)], [t["size"].to_numpy() for t in (a, b)]
    if a is b:
        np.fill_diagonal(linked, False)
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    linked = linked[np.ix_(rows, columns)]
    left, right = ids[0][rows], ids[1][columns]
    roots, before = (left.copy(), right.copy()), -1
    far = np.iinfo(np.int64).max
    while linked.size and before != (before := int(roots[0].astype(object).sum() + roots[1].astype(object).sum())):
        np.minimum(roots[0], np.where(linked, roots[1], far).min(axis=1), out=roots[0])
        np.minimum(roots[1], np.where(linked, roots[0][:, None], far).min(axis=0), out=roots[1])
    counts = linked @ sizes[1][columns], sizes[0][rows] @ linked
    if a is b:
        return left, counts[0], np.minimum(*roots) if linked.size else roots[0]
    return np.concatenate([left, right]), np.concatenate(counts), np.concatenate(roots)


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links among distinct vectors of equal length: (id, links, root), several rows an id.

    ``vectors`` has (id, vector, size): ``size`` rows have this vector. The sum of ``links`` over an id's rows
    counts the other rows within ``cosine``; (id, root) links have the same connected components as
    all links.
    """
    spark = vectors.sparkSession
    n_pivots = min(2 * ceil(sqrt(vectors.count())), MOST_PIVOTS)
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(2 * n_pivots).toArrow()
    pivots = spaced(matrix(sample["vector"]))[:n_pivots] if len(sample) else np.zeros((0, 1))
    shared, least = spark.sparkContext.broadcast(pivots), min(SHARED, len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                near = nearest_pivots(matrix(part["vector"]), shared.value)
                lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), near.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "pivots"])

    kind = vectors.schema["vector"].dataType.simpleString()
    listed = (
        vectors.select("id", "vector", "size").mapInArrow(describe, f"id long, vector {kind}, size long, pivots array<int>")
        .checkpoint()
        # The lowest of several shared pivots is never among the last ones of a vector's own.
        .withColumn("pivot", F.explode(F.slice(F.array_sort("pivots"), 1, F.size("pivots") - (least - 1))))
    )
    tiles = listed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    own, other = F.col("tile"), F.col("other")
    dealt = (
        listed.join(F.broadcast(tiles), "pivot")  # a row for each pivot
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("id", "vector", "size", "pivots", "pivot", "tile", F.least(own, other).alias("first"), F.greatest(own, other).alias("second"))
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        pivot, first, second = (k.as_py() for k in key)
        tile = rows["tile"].to_numpy()
        a = rows.filter(pa.array(tile == first))
        b = a if first == second else rows.filter(pa.array(tile == second))
        found = [compare_parts(pivot, x, y, cosine, least) for x, y in parts_of(a, b)]
        ids, links, roots = (np.concatenate([f[i] for f in found] or [np.zeros(0)]).astype(np.int64) for i in range(3))
        return pa.table({"id": ids, "links": links, "root": roots})

    return dealt.groupBy("pivot", "first", "second").applyInArrow(compare, "id long, links long, root long")


def near_duplicate_vectors(rows: DataFrame, key: str, vector: str, cosine: float = COSINE) -> DataFrame:
    """Links and group of every row: (key, n_links, component_id, kept).

    ``n_links`` counts the other rows whose vectors are within ``cosine``; ``component_id`` is the smallest
    key reachable by links, and ``kept`` marks the row that has it. Equal vectors are compared once,
    whatever their number. Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing; vectors link only with others of their length. Keys are unique long integers.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    rows = rows.select(F.col(key).alias("key"), F.when(usable, F.col(vector)).alias("vector"))
    distinct = (
        rows.where("vector is not null").groupBy("vector").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("size")).checkpoint()
    )
    links = rows.sparkSession.createDataFrame([], "id long, links long, root long")
    for length in sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect()):
        links = links.union(link_vectors(distinct.where(F.size("vector") == length), cosine))
    links = links.checkpoint()
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (
        distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(found, "vector", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("key"), F.lit(True)).alias("kept"),
    )


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id, kept."""
    shared_dir(spark)
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
