"""Canonical, length-limited Huffman codes for arrays of integer ids, in numpy.

A code is given by the code length of each id alone. Encoded ids lie in a bit stream with the bit
position of every ``STRIDE``-th id kept beside it, so that decoding can start at each of them: all
strides are decoded side by side, one id of each at a time, by looking up the next bits in a table.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

MOST_LENGTH = 20
STRIDE = 128


class Code(NamedTuple):
    """Per id its code length and code; per ``width`` next bits the id they start with and its length."""

    lengths: np.ndarray
    codes: np.ndarray
    width: int
    symbols: np.ndarray
    steps: np.ndarray


def code_lengths(counts: np.ndarray, most: int = MOST_LENGTH) -> np.ndarray:
    """Code length of every id from its count: 0 for unused ids, ``most`` at most.

    Lengths are those of Huffman's tree. Where it is deeper than ``most``, counts are halved (but
    kept positive) until it fits, which costs a tiny share of the optimal size.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids don't fit codes of {most} bits")
    if len(used) == 1:
        lengths[used] = 1
    weights = counts[used].astype(object)
    while len(used) > 1:
        heap = [(int(w), i) for i, w in enumerate(weights)]
        heapq.heapify(heap)
        parent = [0] * (2 * len(used) - 1)
        for node in range(len(used), 2 * len(used) - 1):
            (v, a), (w, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[a] = parent[b] = node
            heapq.heappush(heap, (v + w, node))
        depth = [0] * len(parent)
        for node in range(len(parent) - 2, -1, -1):
            depth[node] = depth[parent[node]] + 1
        if max(depth) <= most:
            lengths[used] = depth[: len(used)]
            break
        weights = [w // 2 + 1 for w in weights]
    return lengths


def build_code(lengths: np.ndarray) -> Code:
    """The canonical code for these lengths: codes ascend by length, then by id."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    width = int(lengths.max(initial=1))
    cells = np.int64(1) << (width - lengths[order].astype(np.int64))  # table cells that start with each code
    codes = np.zeros(len(lengths), dtype=np.uint32)
    codes[order] = (np.cumsum(cells) - cells) >> (width - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << width, dtype=np.uint32)
    symbols[: cells.sum()] = np.repeat(order, cells)
    steps = np.ones(1 << width, dtype=np.uint8)
    steps[: cells.sum()] = np.repeat(lengths[order], cells)
    return Code(lengths, codes, width, symbols, steps)


def encode(ids: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """Bits of ``ids``, padded to whole bytes, and the bit position of every STRIDE-th id."""
    lengths = code.lengths[ids].astype(np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ids) else 0
    starts = ends - lengths
    # Each code is shifted to its place in the 64-bit word it starts in; what runs over goes to the next.
    words = np.zeros(total // 64 + 2, dtype=np.uint64)
    values, room = code.codes[ids].astype(np.uint64), 64 - (starts & 63) - lengths
    inside = np.where(room >= 0, values << np.maximum(room, 0).astype(np.uint64), values >> np.maximum(-room, 0).astype(np.uint64))
    word = starts >> 6
    if total:
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[firsts]] = np.bitwise_or.reduceat(inside, firsts)
        over = np.flatnonzero(room < 0)
        words[word[over] + 1] |= values[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes()[: -(-total // 8)], starts[::STRIDE]


def decode(data: bytes, positions: np.ndarray, counts: np.ndarray, code: Code) -> np.ndarray:
    """Ids from a bit stream: ``counts[i]`` of them, at most STRIDE, from bit ``positions[i]`` on."""
    padded = np.frombuffer(data + b"\0" * 4, dtype=np.uint8).astype(np.uint32)
    window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    order = np.argsort(-counts, kind="stable")
    at, left = positions[order].astype(np.int64), counts[order]
    ids = np.zeros((len(counts), STRIDE), dtype=np.uint32)
    shift, mask = 32 - code.width, (1 << code.width) - 1
    for i in range(int(left.max(initial=0))):
        live = int(np.searchsorted(-left, -i, side="left"))  # strides with more than i ids come first
        now = at[:live]
        bits = (window[now >> 3] >> (shift - (now & 7)).astype(np.uint32)) & mask
        ids[:live, i] = code.symbols[bits]
        now += code.steps[bits]
    back = np.empty_like(ids)
    back[order] = ids
    return back[np.arange(STRIDE) < counts[:, None]]
