"""Hard negatives for training embedding models.

For an anchor and one of its positives (near rows of the same label), hard negatives are the highest-scoring
rows of other labels whose inner product with the anchor lies in a window below the positive's.

Candidates that lie near each other are put side by side in a written table, and every batch of them becomes a
cover tree. One more component gives all candidates of a tree the same length, so inner products are angles on a
sphere, where a node's covering radius bounds the score of everything below it. Anchors are sent to the candidates in
blocks of a fixed size. An anchor descends to its best nodes first, skips those that are outside all its windows or
can't beat what it has found, and scores the rows of the leaves it reaches exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir

POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)
"""Least and most score of a negative, in percent of the positive's."""

CELLS = 256
"""Sampled candidates by which near ones are put side by side. They only decide the order of rows."""

BLOCK_BYTES = 1 << 25
"""Size of the anchors' vectors that are sent out at once."""

FIRST_LOOK = 16
"""One candidate in so many is searched first, to tell which scores are worth returning from the whole search."""

LEAF = 64
SHRINK = 0.7
"""How much smaller than its parent's a child's covering radius is at most."""

STEP = 32
"""Nodes that a descent opens at once."""


class Tree(NamedTuple):
    """Candidates in tree order, and nodes that each cover a slice of them around its first row.

    ``reach`` is a node's covering radius as an angle; ``first`` and ``count`` say where its children are.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float
    start: np.ndarray
    end: np.ndarray
    reach: np.ndarray
    first: np.ndarray
    count: np.ndarray


class Anchors(NamedTuple):
    """Anchors and the score windows to search for each, anchor by anchor (``window_of`` has their bounds)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    window_of: np.ndarray
    low: np.ndarray
    high: np.ndarray


def cover(points: np.ndarray, rows: np.ndarray, reach: float) -> list[np.ndarray]:
    """Rows grouped around centres that lie further than ``reach`` from each other, each group's centre first.

    Empty if that takes a centre for every few rows: the children would skip nothing that their parent doesn't.
    """
    groups = []
    while len(rows):
        near = points[rows] @ points[rows[0]] >= np.cos(reach)
        near[0] = True
        groups.append(rows[near])
        rows = rows[~near]
        if len(groups) * 4 > sum(map(len, groups)) + len(rows):
            return []
    return groups


def grow(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Cover tree over candidates, level by level."""
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    longest = float(np.sqrt(squares.max())) or 1.0
    points = np.column_stack([vectors / longest, np.sqrt(np.maximum(1 - squares / longest**2, 0))])
    order, nodes, reach, first, count = np.arange(len(ids)), [(0, len(ids))], [], [], []
    for start, end in nodes:  # grows while it is read
        rows = order[start:end]
        reach.append(float(np.arccos(np.clip((points[rows] @ points[rows[0]]).min(), -1, 1))))
        groups = cover(points, rows, SHRINK * reach[-1]) if len(rows) > LEAF and reach[-1] > 1e-6 else []
        first.append(len(nodes))
        count.append(len(groups))
        if groups:
            order[start:end] = np.concatenate(groups)
            ends = start + np.cumsum([len(g) for g in groups])
            nodes += zip([start, *ends[:-1].tolist()], ends.tolist())
    start, end = np.array(nodes).T
    return Tree(ids[order], labels[order], vectors[order], longest, start, end, np.array(reach), np.array(first), np.array(count))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Found:
    """The best ``most`` candidates of every window so far; scores below ``least`` are of no use any more."""

    def __init__(self, low: np.ndarray, most: int):
        self.least, self.most = low.copy(), most
        self.scores = [np.zeros(0, np.int64)] * len(low)
        self.ids = [np.zeros(0, np.int64)] * len(low)

    def add(self, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[window], scores]), np.concatenate([self.ids[window], ids])
        best = np.lexsort((ids, -scores))[: self.most]
        self.scores[window], self.ids[window] = scores[best], ids[best]
        if len(best) == self.most:
            self.least[window] = max(self.least[window], scores[best[-1]])


def descend(tree: Tree, anchors: Anchors, at: int, same: bool, found: Found) -> None:
    """Search a tree for the windows of one anchor."""
    windows = slice(anchors.window_of[at], anchors.window_of[at + 1])
    high, width = anchors.high[windows], min(anchors.vectors.shape[1], tree.vectors.shape[1])
    query = anchors.vectors[at, :width]
    scale = float(np.sqrt((anchors.vectors[at].astype(float) ** 2).sum())) * tree.longest

    def bounds(nodes: np.ndarray) -> np.ndarray:
        angle = np.arccos(np.clip(tree.vectors[tree.start[nodes], :width] @ query / (scale or 1.0), -1, 1))
        slack = scale * 1e-7 + 1e-3  # more than the rounding of angles
        most = scale * np.cos(np.maximum(angle - tree.reach[nodes], 0)) + slack
        least = scale * np.cos(np.minimum(angle + tree.reach[nodes], np.pi)) - slack
        return np.stack([most, least])

    nodes = np.zeros(1, dtype=int)
    most, least = bounds(nodes)
    while True:
        useful = ((most[:, None] >= found.least[windows]) & (least[:, None] <= high)).any(axis=1)
        nodes, most, least = nodes[useful], most[useful], least[useful]
        if not len(nodes):
            return
        best = np.argsort(-most)
        now, later = nodes[best[:STEP]], best[STEP:]
        leaf = tree.count[now] == 0
        rows = ranges(tree.start[now[leaf]], (tree.end - tree.start)[now[leaf]])
        scores = tree.vectors[rows, :width] @ query
        fit = (tree.labels[rows] == anchors.labels[at]) == same
        fit &= (tree.ids[rows] != anchors.ids[at]) & (scores >= found.least[windows].min()) & (scores <= high.max())
        rows, scores = rows[fit], scores[fit]
        for window in range(windows.start, windows.stop) if len(rows) else ():
            inside = (scores >= found.least[window]) & (scores <= anchors.high[window])
            if inside.any():
                found.add(window, scores[inside].astype(np.int64), tree.ids[rows[inside]])
        below = ranges(tree.first[now[~leaf]], tree.count[now[~leaf]])
        more = bounds(below)
        nodes = np.concatenate([nodes[later], below])
        most, least = np.concatenate([most[later], more[0]]), np.concatenate([least[later], more[1]])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a column of integer lists, the shorter ones filled up with zeros.

    Products of doubles are exact below 2^53; beyond, integers are used.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    rows = np.zeros((len(column), sizes.max(initial=0)), dtype=np.int64)
    rows[np.repeat(np.arange(len(column)), sizes), ranges(np.zeros(len(sizes), int), sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    return rows.astype(float) if (rows.astype(float) ** 2).sum(axis=1).max(initial=0) < 2.0**52 else rows


def percent(scores: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of each score, rounded down, for scores of any size."""
    return scores // 100 * share + scores % 100 * share // 100


def search(candidates: DataFrame, anchors: Anchors, same: bool, most: int) -> DataFrame:
    """(window, score, id): what each task found best in every window, ``most`` rows at most."""
    shared = candidates.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        found = Found(anchors.low, most)
        for batch in batches:
            if batch.num_rows:
                tree = grow(batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2)))
                for at in range(len(anchors.ids)):
                    if anchors.window_of[at] < anchors.window_of[at + 1]:
                        descend(tree, anchors, at, same, found)
        if len(anchors.low):
            windows = np.repeat(np.arange(len(anchors.low)), [len(i) for i in found.ids])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (windows, np.concatenate(found.scores), np.concatenate(found.ids))], ["window", "score", "id"])

    return candidates.select("id", "label", "vector").mapInArrow(run, "window long, score long, id long")


def best(candidates: DataFrame, anchors: Anchors, same: bool, most: int) -> DataFrame:
    """(window, rank, score, id): the ``most`` best candidates of every window, ties by smaller id.

    A look at a part of the candidates comes first. Scores below the worst of its ``most`` best can't be in the result.
    """
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    part = candidates.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0)
    known = ranked(search(part, anchors, same, most)).where(F.col("rank") == most).select("window", "score").toArrow()  # a row a window
    low = anchors.low.copy()
    low[known["window"].to_numpy()] = known["score"].to_numpy()
    return ranked(search(candidates, anchors._replace(low=low), same, most)).select("window", "rank", "score", "id")


def side_by_side(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector, ...) written so that those near the same sampled vector follow each other."""
    sample = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(CELLS).select("vector").toArrow()["vector"]).astype(float)
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1)
    shared = rows.sparkSession.sparkContext.broadcast(sample)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"])
            width = min(vectors.shape[1], shared.value.shape[1])
            cells = (vectors[:, :width] @ shared.value[:, :width].T).argmax(axis=1) if len(shared.value) else np.zeros(len(vectors), int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(assign, f"{fields}, cell long").repartitionByRange("cell", "id").sortWithinPartitions("cell", "id").checkpoint()


def anchor_blocks(rows: DataFrame) -> Iterator[pa.Table]:
    """Anchors (id, label, vector) in blocks of about BLOCK_BYTES."""
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = -(-n * width * 8 // BLOCK_BYTES) if width else min(n, 1)
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "label", "vector").orderBy("id").toArrow()


def hard_negatives(
    rows: DataFrame, key: str, vector: str, label: str, anchor: Column,
    positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Hard negatives of the rows that ``anchor`` marks: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors are lists of integers; a score is their inner product, which has to fit a long. An anchor's positives are
    its ``positives`` best other rows of the same label. For each of them, the ``negatives`` best rows of other labels
    that score from ``window[0]`` to ``window[1]`` percent of it are returned. Ties go to the smaller key.

    Keys and labels are integers. Rows with a null key, label, vector or component take no part, and of rows
    that share a key the smallest label and vector counts. A shorter vector is compared as if it went on with zeros.
    Anchors without positives, and positives without rows in their window, have no result; an empty table has none.
    """
    shared_dir(rows.sparkSession)
    whole = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    given = rows.where(whole).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<long>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    once = given.dropna().groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor"))
    candidates = side_by_side(once.select("id", "row.label", "row.vector", "anchor"))
    mined = [rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")]
    for table in anchor_blocks(candidates.where("anchor")):
        n, far = len(table), np.iinfo(np.int64).max
        block = Anchors(
            table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"]), np.arange(n + 1), np.full(n, -far), np.full(n, far)
        )
        near = best(candidates, block, True, positives).orderBy("window", "rank").toArrow()  # ``positives`` rows an anchor at most
        of, scores, ids = (near[c].to_numpy() for c in ("window", "score", "id"))
        low, high = -percent(-scores, window[0]), percent(scores, window[1])
        pairs = block._replace(window_of=np.searchsorted(of, np.arange(n + 1)), low=low, high=high)
        names = pa.table({"window": np.arange(len(of)), "anchor_id": block.ids[of], "positive_id": ids, "positive_score": scores})
        hard = best(candidates, pairs, False, negatives).join(rows.sparkSession.createDataFrame(names), "window")
        mined.append(hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).checkpoint())
    out = mined[0]
    for part in mined[1:]:
        out = out.union(part)
    return out


STEPS_A_UNIT = 256
"""Vector components are rounded down to this fraction of one, so that scores are exact."""

ONE_ANCHOR_IN = 100


def mine_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, against all embeddings, as ``hard_negatives`` returns them.

    Every seventh row takes the next label of ten, which makes near rows of other labels. Rows with a component
    that is null or not finite take no part.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_A_UNIT))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.where(finite).select("vec_id", label.alias("label"), steps.alias("steps"))
    return hard_negatives(rows, "vec_id", "steps", "label", F.col("vec_id") % ONE_ANCHOR_IN == 0)
