"""Regression trees grown level by level over rows that stay spread over the cluster.

Rows are kept in blocks (held_out, bins, missed): a byte for each input of each row, which says between which cuts
of the input it lies, and what the forecast still misses of the row's target. Rows are picked fastest where the bytes
of a row lie side by side (Fortran order). A level of a tree takes one pass, in which every task adds up its rows by
node, input and bin. Of two sister nodes only the smaller is added up; the other is what remains of their parent.

A tree is a pair of levels and leaf values. A level has an input and a cut for each of its nodes; rows in bins above the
cut go right. A node that isn't split sends all its rows left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import RDD

BINS = 256

FEW_TASKS = 48
"""Up to so many tasks send their totals straight to the driver; those of more are first added up in a shuffle."""


def to_bins(values: Sequence[np.ndarray], cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Each input's values as bins: the number of its cuts below the value. NaN comes last."""
    return np.stack([np.searchsorted(c, v).astype(np.uint8) for v, c in zip(values, cuts)])


def reached(bins: np.ndarray, levels: Sequence[tuple]) -> np.ndarray:
    """The node below ``levels`` that each row comes to."""
    at = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(levels)))
    columns: dict[int, np.ndarray] = {}
    for inputs, cuts in levels:
        right = np.zeros(len(at), bool)
        # Plain numbers, as NumPy would turn the bytes into long integers to compare them with its own.
        for node, (i, cut) in enumerate(zip(np.asarray(inputs).tolist(), np.asarray(cuts).tolist())):
            if cut < BINS - 1:
                if i not in columns:
                    columns[i] = np.ascontiguousarray(bins[i])
                right |= (at == node) & (columns[i] > cut)
        at = 2 * at + right
    return at


def predicted(bins: np.ndarray, trees: Iterable[tuple]) -> np.ndarray:
    """The sum of what the trees predict for each row."""
    total = np.zeros(bins.shape[1])
    for levels, values in trees:
        total += values[reached(bins, levels)]
    return total


def _totals(blocks: Iterable[tuple], levels: Sequence[tuple], counted: np.ndarray) -> Iterator[np.ndarray]:
    """Rows and the sum they miss, by input, pair of sisters and bin, over the ``counted`` nodes."""
    out = None
    for held_out, bins, missed in blocks:
        if held_out:
            continue
        at = reached(bins, levels)
        if levels:
            rows = np.flatnonzero(counted[at])
            at, bins, missed = at[rows] >> 1, bins.T.take(rows, axis=0).T, missed[rows]
        bins = np.ascontiguousarray(bins)
        size = max(len(counted) // 2, 1) * BINS
        out = np.zeros((2, len(bins), size)) if out is None else out
        first = at.astype(np.int64) * BINS
        place = np.empty_like(first)
        for i, of_input in enumerate(bins):
            np.add(first, of_input, out=place)
            out[0, i] += np.bincount(place, minlength=size)
            out[1, i] += np.bincount(place, missed, minlength=size)
    if out is not None:
        yield out


def _best_cuts(totals: np.ndarray, least_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input and cut that lower each node's squared error most, and (rows, missed) of its two children."""
    left = totals.cumsum(axis=-1)
    whole = left[..., -1:]
    right = whole - left
    with np.errstate(all="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
    gain = np.where((left[0] >= least_rows) & (right[0] >= least_rows), gain, 0.0)
    by_node = np.moveaxis(gain, 1, 0).reshape(gain.shape[1], -1)
    best = by_node.argmax(axis=1)
    nodes = np.arange(len(best))
    inputs, cuts = best // BINS, np.where(by_node[nodes, best] > 0, best % BINS, BINS - 1)
    return inputs, cuts, np.stack([left[:, inputs, nodes, cuts], right[:, inputs, nodes, cuts]], axis=-1)


def grow(blocks: RDD, depth: int, least_rows: int) -> tuple[list[tuple], np.ndarray]:
    """The tree of ``depth`` levels that best fits what the rows not held out miss."""
    levels, counted, parents = [], np.ones(1, bool), None
    for _ in range(depth):
        tasks = blocks.mapPartitions(lambda part: _totals(part, levels, counted))
        totals = tasks.treeReduce(np.add, 1 if blocks.getNumPartitions() <= FEW_TASKS else 2)
        totals = totals.reshape(*totals.shape[:2], -1, BINS)
        if parents is not None:
            pair = np.stack([totals, parents - totals], axis=3)
            pair = np.where(counted[::2, None, None], pair, pair[:, :, :, ::-1])
            totals = pair.reshape(*totals.shape[:2], -1, BINS)
        inputs, cuts, children = _best_cuts(totals, least_rows)
        levels.append((inputs, cuts))
        left_is_smaller = children[0, :, 0] <= children[0, :, 1]
        counted, parents = np.stack([left_is_smaller, ~left_is_smaller], axis=1).ravel(), totals
    rows, missed = children.reshape(2, -1)
    return levels, np.where(rows > 0, missed / np.maximum(rows, 1), 0.0)
