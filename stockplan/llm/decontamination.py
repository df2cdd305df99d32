"""Find documents that hold benchmark items, by BM25 search from every passage.

The items form an inverted index. Its items lie in blocks of similar content, and for each term a block
knows the most its items can gain from it. Every passage of every document is a query: blocks whose
bound stays below the threshold are skipped (block-max WAND), items of the others are scored in full,
and a document holds an item if most of the item's question and of its answer are found, in order,
where the passage was.

An item's score is divided by the score it gives its own text, so one threshold fits all items.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir

K1, B = 1.2, 0.75
THRESHOLD = 0.6
QUESTION_OVERLAP = 0.8
ANSWER_OVERLAP = 0.6
BLOCK_ITEMS = 8
INDEX_WORDS = 2_000_000
"""Words of items in one index, which bounds what is broadcast; more items make more indexes."""

WORDS_AT_ONCE = 500_000
WORD = re.compile(r"[^\W_]+")
LEAK = "item_id long, score double, question_overlap double, answer_overlap double, word long"


def words(text: str | None) -> list[str]:
    """Letters and digits of a text as lower-case words."""
    return WORD.findall((text or "").lower())


class Index(NamedTuple):
    """Terms with their postings.

    Postings of term t are ``bounds[t]:bounds[t + 1]`` of ``blocks`` and ``most``: in which blocks of
    items it occurs, and its largest impact there. ``gains`` has the impacts item by item, and ``rest``
    what a block can gain at most from all terms so common that they never start a search.
    """

    terms: dict[str, int]
    bounds: np.ndarray
    blocks: np.ndarray
    most: np.ndarray
    rare: np.ndarray
    rest: np.ndarray
    gains: list[dict[int, float]]
    items: list[tuple[int | None, list[str], list[str]]]
    span: int


class Statistics(NamedTuple):
    """What term weights depend on: items with words, their mean length, and in how many of them each term occurs."""

    items: int
    mean: float
    found_in: dict[str, int]


def build_index(items: list[tuple[int | None, list[str], list[str]]], whole: Statistics | None = None) -> Index:
    """Index items (id, question words, answer words); items without words are left out.

    If the items are a part of a benchmark, ``whole`` has the statistics of all of it.
    """
    items = sorted((i for i in items if i[1] or i[2]), key=lambda i: len(i[1]) + len(i[2]))
    terms: dict[str, int] = {}
    counts = [Counter(terms.setdefault(w, len(terms)) for w in chain(q, a)) for _, q, a in items]
    found_in = np.bincount(np.fromiter(chain.from_iterable(counts), dtype=np.int64), minlength=len(terms)) if items else np.zeros(0)
    n_items, mean, holders = len(items), np.mean([c.total() for c in counts]) if items else 1.0, found_in
    if whole:
        n_items, mean, holders = whole.items, whole.mean, np.array([whole.found_in[t] for t in terms], dtype=float)
    idf = np.log(1 + (n_items - holders + 0.5) / (holders + 0.5))
    gains = []
    for c in counts:
        norm = K1 * (1 - B + B * c.total() / mean)
        raw = {t: idf[t] * n * (K1 + 1) / (n + norm) for t, n in c.items()}
        total = sum(raw.values())
        gains.append({t: g / total for t, g in raw.items()})

    most: dict[tuple[int, int], float] = {}
    for i, gain in enumerate(gains):
        for t, g in gain.items():
            most[t, i // BLOCK_ITEMS] = max(g, most.get((t, i // BLOCK_ITEMS), 0.0))
    postings = np.array(sorted((t, b, g) for (t, b), g in most.items())).reshape(-1, 3)
    term, block = postings[:, 0].astype(np.int64), postings[:, 1].astype(np.int64)
    # The commonest terms stay out of the search as long as they can't lift any item to half the threshold.
    rest = np.zeros(len(items) // BLOCK_ITEMS + 1)
    rare = np.ones(len(terms), dtype=bool)
    bounds = np.searchsorted(term, np.arange(len(terms) + 1))
    for t in np.argsort(-found_in, kind="stable"):
        own = slice(bounds[t], bounds[t + 1])
        if (rest[block[own]] + postings[own, 2]).max() > THRESHOLD / 2:
            break
        rest[block[own]] += postings[own, 2]
        rare[t] = False
    span = max((len(q) + len(a) for _, q, a in items), default=1)
    return Index(terms, bounds, block, postings[:, 2], rare, rest, gains, items, span)


def candidates(ids: np.ndarray, index: Index) -> Iterator[tuple[int, int, float]]:
    """(passage, item, score) of every passage and item at or above the threshold.

    Passage p has the words from p * span on, 2 * span of them, so that every item that a text
    holds lies whole in one of them. ``ids`` are the text's terms, -1 for words that no item has.
    """
    at = np.flatnonzero(ids >= 0)
    at = at[index.rare[ids[at]]]
    own, n_terms = at // index.span, len(index.terms)
    keys = np.concatenate([own * n_terms + ids[at], (own[own > 0] - 1) * n_terms + ids[at][own > 0]])
    passage, term = np.divmod(np.unique(keys), n_terms)
    sizes = index.bounds[term + 1] - index.bounds[term]
    where = np.arange(sizes.sum()) + np.repeat(index.bounds[term] - np.cumsum(sizes) + sizes, sizes)
    n_blocks = len(index.rest)
    cells, cell = np.unique(np.repeat(passage, sizes) * n_blocks + index.blocks[where], return_inverse=True)
    bound = np.bincount(cell, index.most[where], len(cells)) + index.rest[cells % n_blocks]
    for p, block in zip(*(x.tolist() for x in np.divmod(cells[bound >= THRESHOLD - 1e-9], n_blocks)), strict=True):
        present = set(ids[p * index.span : (p + 2) * index.span].tolist())
        for item in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(index.items))):
            score = sum(g for t, g in index.gains[item].items() if t in present)
            if score >= THRESHOLD - 1e-9:
                yield p, item, score


def overlap(item: list[str], region: list[str]) -> tuple[np.ndarray, int]:
    """Which words of ``item`` occur in ``region`` in the same order, and where the longest run begins."""
    found, start, longest = np.zeros(len(item), dtype=bool), 0, 0
    for a, b, n in SequenceMatcher(None, item, region, autojunk=False).get_matching_blocks():
        found[a : a + n] = True
        if n > longest:
            start, longest = max(0, b - a), n
    return found, start


def find_items(texts: list[str | None], index: Index) -> list[list[dict]]:
    """Items held by each text, best place only: item_id, score, overlaps and first word."""
    out: list[list[dict]] = []
    split = [words(t) for t in texts]
    gap = 2 * index.span  # between texts, so that no passage sees two
    starts = np.cumsum([0, *(-(-len(w) // index.span) * index.span + gap for w in split)])
    ids = np.full(starts[-1], -1, dtype=np.int64)
    for at, own in zip(starts.tolist(), split, strict=False):
        ids[at : at + len(own)] = np.fromiter(map(index.terms.get, own, repeat(-1)), dtype=np.int64, count=len(own))
    held: list[dict[int, dict]] = [{} for _ in texts]
    for passage, item, score in candidates(ids, index):
        place = passage * index.span
        text = int(np.searchsorted(starts, place, side="right")) - 1
        if place - starts[text] >= len(split[text]) and text + 1 < len(texts):
            text, place = text + 1, int(starts[text + 1])
        place = int(place - starts[text])
        key, question, answer = index.items[item]
        found, start = overlap(question + answer, split[text][place : place + 2 * index.span])
        shares = [float(part.mean()) if len(part) else 1.0 for part in (found[: len(question)], found[len(question) :])]
        if shares[0] >= QUESTION_OVERLAP and shares[1] >= ANSWER_OVERLAP:
            best = held[text].get(item)
            if best is None or sum(shares) > best["question_overlap"] + best["answer_overlap"]:
                held[text][item] = {"item_id": key, "score": score, "question_overlap": shares[0], "answer_overlap": shares[1], "word": place + start}
    for own in held:
        out.append([own[i] for i in sorted(own)])
    return out


def text_batches(texts: list[str | None], most_chars: int) -> Iterator[list[str | None]]:
    """Runs of whole texts of about ``most_chars`` characters."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= most_chars or i == len(texts) - 1:
            yield texts[start : i + 1]
            start, total = i + 1, 0


def leaks(spark: SparkSession, text: str, index: Index) -> Column:
    """Array of the index's items that column ``text`` holds; empty for null, empty and clean texts."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(f"array<struct<{LEAK.replace(' ', ':').replace(',:', ', ')}>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([x for part in text_batches(list(batch), 6 * WORDS_AT_ONCE) for x in find_items(part, shared.value)], dtype=object)

    return search(F.col(text))


def statistics(items: DataFrame) -> Callable[[list[tuple]], Statistics]:
    """Count the terms of all rows (question, answer) once; returns the statistics for the terms of given items."""

    @F.pandas_udf("array<string>")
    def split(questions: pd.Series, answers: pd.Series) -> pd.Series:
        return pd.Series([words(q) + words(a) for q, a in zip(questions, answers, strict=True)], dtype=object)

    shared_dir(items.sparkSession)
    held = items.select(split("question", "answer").alias("terms")).where(F.size("terms") > 0).checkpoint()
    n_items, mean = held.agg(F.count(F.lit(1)), F.avg(F.size("terms"))).first()
    counts = held.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def of(batch: list[tuple]) -> Statistics:
        terms = pa.table({"term": pa.array(sorted({w for _, q, a in batch for w in chain(q, a)}), pa.string())})
        found = counts.join(items.sparkSession.createDataFrame(terms), "term").select("term", "n").toArrow()
        return Statistics(n_items, mean, dict(zip(*(c.to_pylist() for c in found.columns), strict=True)))

    return of


def indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes over all rows (item_id, question, answer), each of about INDEX_WORDS words at most.

    Weights are those of one index over all rows, however many there are.
    """
    batch, total, whole = [], 0, None
    for row in items.select("item_id", "question", "answer").toLocalIterator():
        if total >= INDEX_WORDS:
            whole = whole or statistics(items)
            yield build_index(batch, whole(batch))
            batch, total = [], 0
        batch.append((row["item_id"], words(row["question"]), words(row["answer"])))
        total += len(batch[-1][1]) + len(batch[-1][2])
    if batch:
        yield build_index(batch, whole and whole(batch))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split item texts into question and answer: the last sentence answers what stands before it."""
    parts = F.regexp_extract_all("text", F.lit(r"(?s)^(.*[.!?])\s+(\S.*)$"), F.lit(0))
    whole = F.size(F.coalesce(parts, F.array())) == 0
    return benchmark.select(
        "item_id",
        F.when(whole, F.col("text")).otherwise(F.regexp_extract("text", r"(?s)^(.*[.!?])\s+(\S.*)$", 1)).alias("question"),
        F.when(whole, F.lit("")).otherwise(F.regexp_extract("text", r"(?s)^(.*[.!?])\s+(\S.*)$", 2)).alias("answer"),
    )


def contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items: a row (doc_id, item_id, score, overlaps, word) for each pair.

    ``word`` is the number of words before the item. Clean documents have no row.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", F.lit(None).cast(f"struct<{LEAK.replace(' ', ':').replace(',:', ', ')}>").alias("leak")).limit(0)
    for index in indexes(benchmark_items(read_table(spark, tables_dir, "benchmark"))):
        found = found.union(documents.select("doc_id", F.explode(leaks(spark, "text", index)).alias("leak")))
    return found.select("doc_id", "leak.*")


def drop_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with their columns as they are."""
    for index in indexes(benchmark_items(benchmark)):
        documents = documents.where(F.size(leaks(spark, "text", index)) == 0)
    return documents
