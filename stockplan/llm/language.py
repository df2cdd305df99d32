"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark and yields one matrix of log-probabilities, which is
broadcast. A text's score for a language is the sum of the matrix entries its n-grams select, taken
for a whole batch of texts at once. Letters count in lower case; everything else is a word break.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
ORDERS = (1, 2, 3)
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 2000
"""About how many labelled texts of each language are learned from, chosen by a hash of their key."""

SLICE_CHARS = 1_000_000


class LanguageModel(NamedTuple):
    """Languages in code-point order, log priors, and log-probabilities by (language, feature)."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Cut a batch into runs of whole texts of about ``chars`` characters, to bound memory."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= chars:
            yield texts[start : i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all n-grams in ``texts``, the index of the text of each, and letters by text."""
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    letter = _letters()[codes]
    n_letters = np.bincount(owner[letter], minlength=len(texts))
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one break after each word
    keep[np.searchsorted(owner, np.arange(len(texts)))] = True  # and one before the first
    codes, owner = np.where(letter, codes, 32)[keep].astype(np.uint64), owner[keep]
    features, owners = [], []
    mixed = np.zeros(len(codes), dtype=np.uint64)
    for order in range(1, max(ORDERS) + 1):
        n = len(codes) - order + 1
        if n <= 0:
            break
        mixed = (mixed[:n] * np.uint64(0x9E3779B97F4A7C15)) + codes[order - 1 :] + np.uint64(order)
        if order in ORDERS:
            inside = owner[:n] == owner[order - 1 :]
            hashed = (mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - FEATURE_BITS)
            features.append(hashed[inside].astype(np.int32))
            owners.append(owner[:n][inside])
    if not features:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), n_letters
    return np.concatenate(features), np.concatenate(owners), n_letters


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = counts.setdefault(lang, np.zeros(FEATURES, dtype=np.int64))
            for part in slices(list(rows["text"])):
                total += np.bincount(hashed_ngrams(part)[0], minlength=FEATURES)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "feature": used.astype(np.int32), "n": total[used]})


def train(labelled: DataFrame, text: str, lang: str, key: str, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``sample`` rows of each language; rows without text or language are left out.

    The matrix has one row a language, so its size depends on the number of languages alone.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, FEATURES), np.float32))
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / sizes[k]))]), F.col(lang))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(1_000_000)) < share * 1_000_000)
    counted = (
        chosen.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .mapInPandas(_count_batches, "lang string, feature int, n long")
        .groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.full((len(languages), FEATURES), 0.5)
    counts[np.searchsorted(languages, counted["lang"].to_numpy(dtype=str)) if len(counted) else [], counted["feature"]] += counted["n"]
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    total = np.array([sizes[k] for k in languages], dtype=float)
    return LanguageModel(languages, np.log(total / total.sum()), weights)


def classify(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most probable language of each text and its probability; 'und' and 0 where there is no letter."""
    langs: list[str] = []
    scores: list[np.ndarray] = []
    for part in slices(texts):
        features, owner, letters = hashed_ngrams(part)
        if not model.languages:
            langs += [UNKNOWN] * len(part)
            scores.append(np.zeros(len(part)))
            continue
        total = np.stack([np.bincount(owner, row[features], len(part)) for row in model.weights], axis=1) + model.prior
        best = total.argmax(axis=1)
        probability = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        langs += [model.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
        scores.append(np.where(letters > 0, probability, 0.0))
    return langs, np.concatenate(scores) if scores else np.zeros(0)


def language_of(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """Column of struct (lang, score) predicted from column ``text`` alone.

    Null, empty and letterless texts get 'und' with score 0, and so does every text if nothing was
    learned. Equal texts get equal results; ties go to the language first in code-point order.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, score = classify([t or "" for t in batch], shared.value)
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict(F.col(text))


def has_letters(text: str) -> Column:
    """Whether column ``text`` has a letter, and so a language; false for null."""

    @F.pandas_udf("boolean")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return find(F.col(text))


def is_held_out(key: str) -> Column:
    """True for the fifth of the rows that training leaves out, chosen by a checksum of the key."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents.where(~is_held_out("doc_id")), "text", "lang", "doc_id")
    return documents.select("doc_id", is_held_out("doc_id").alias("held_out"), language_of(spark, "text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
