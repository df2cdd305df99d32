"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockplan.llm import negatives
from stockplan.workspace import shared_dir

ROWS = "id long, label int, vector array<long>, rank string"


def by_brute_force(rows, is_anchor):
    rows = {i: (label, np.array(v)) for i, label, v, *_ in rows if None not in (i, label, v) and None not in v}
    width = max((len(v) for _, v in rows.values()), default=0)
    rows = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in rows.items()}
    found = []
    for a in filter(is_anchor, rows):
        label, vector = rows[a]
        scored = sorted((-int(vector @ v), i, other) for i, (other, v) in rows.items() if i != a)
        for p, positive, _ in [r for r in scored if r[2] == label][: negatives.POSITIVES]:
            window = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            found += [(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(window[: negatives.NEGATIVES])]
    return sorted(found)


def vectors(kind):
    """Made-up rows: spread evenly, in tight clusters, or with many ties and repeats."""
    rng = np.random.default_rng(4)
    if kind == "ties":
        return rng.integers(-2, 3, size=(700, 4))
    spread = rng.normal(size=(1500, 8)) * 100
    centres = rng.normal(size=(25, 8)) * rng.uniform(50, 4000, size=(25, 1))
    return (spread if kind == "even" else centres[rng.integers(25, size=1500)] + spread * 0.05).astype(int)


@pytest.mark.parametrize("kind", ["even", "clusters", "ties"])
def test_negatives_equal_brute_force(spark, kind, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_BYTES", 600)  # several blocks of anchors
    rows = [(i, i * i % 5, v.tolist(), "old") for i, v in enumerate(vectors(kind))]
    rows += [(9001, None, [1] * 8, ""), (9002, 1, None, ""), (9003, 1, [None, 5], ""), (None, 1, [1, 2], ""), (9100, 2, [], ""), (9200, 2, [70, 9], ""), (9300, 77, [1, 2], "")]
    table = spark.createDataFrame(rows, ROWS)
    found = negatives.hard_negatives(table, "id", "vector", "label", F.col("id") % 100 == 0)
    expected = by_brute_force(rows, lambda i: i % 100 == 0)
    assert sorted(map(tuple, found.collect())) == expected and expected


def test_repeated_rows_and_tables_without_anchors(spark):
    rows = [(i, i % 2, [i, 3], "") for i in range(30)]
    twice = negatives.hard_negatives(spark.createDataFrame(rows * 2, ROWS), "id", "vector", "label", F.col("id") == 7)
    assert sorted(map(tuple, twice.collect())) == by_brute_force(rows, lambda i: i == 7)
    table = spark.createDataFrame(rows, ROWS)
    for given, anchor in ((table, F.lit(False)), (table.limit(0), F.lit(True)), (table, F.lit(None).cast("boolean"))):
        assert negatives.hard_negatives(given, "id", "vector", "label", anchor).count() == 0


def test_nodes_cover_their_rows_and_descents_skip():
    rows = vectors("clusters")
    tree = negatives.grow(np.arange(len(rows)), np.zeros(len(rows), int), rows.astype(float))
    assert sorted(tree.ids) == list(range(len(rows))) and len(tree.start) > 10
    points = np.column_stack([tree.vectors, np.sqrt(np.maximum(tree.longest**2 - (tree.vectors**2).sum(axis=1), 0))]) / tree.longest
    for start, end, reach, first, count in zip(tree.start, tree.end, tree.reach, tree.first, tree.count):
        assert np.arccos(np.clip(points[start:end] @ points[start], -1, 1)).max() <= reach + 1e-7
        below = list(zip(tree.start[first : first + count], tree.end[first : first + count]))
        assert not count or [below[0][0], *(e for _, e in below)] == [*(s for s, _ in below), end]


def test_large_components_are_scored_exactly(spark):
    shared_dir(spark)
    big = 2_000_000_000
    rows = [(0, 0, [big, 1], ""), (1, 0, [big, 7], ""), (2, 1, [big // 2, 3], ""), (3, 1, [big // 2, 4], "")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, ROWS), "id", "vector", "label", F.col("id") == 0)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, lambda i: i == 0)
