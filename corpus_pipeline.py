"""Turn raw documents into tokenized training data, stage by stage.

``run`` applies the stages in order. Each works on all documents that the one before it kept; what it
returns is written to the shared folder and read again, so a lost executor costs one stage at most.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm import decontamination, language, mixing, simhash, tokens
from stockplan.sources.tables import read_table
from stockplan.workspace import shared_dir, table_dir


LEAST_SCORE = 0.5
"""Probability that a document's language needs to be told from the others."""


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    These are null, empty and letterless texts, and those where no language is as likely as all others together. The model
    learns from the documents that name their language. If none does, all with letters stay.
    """
    model = language.train(docs, "text", "lang", "doc_id")
    if not model.languages:
        return docs.where(language.has_letters("text"))
    found = language.language_of(spark, "text", model)
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= LEAST_SCORE))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate texts, keep the document with the smallest doc_id.

    Rows that share a doc_id stay or go together, and rows without one stay. Copies of a whole row are reduced to one.
    """
    shared_dir(spark)
    hashed = docs.select("doc_id", simhash.fingerprint("text").alias("fingerprint")).checkpoint()
    groups = simhash.near_duplicate_groups(hashed, "doc_id")
    copies = hashed.join(groups, "fingerprint").where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates()


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontamination.drop_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole documents so that the sources come to their target weights.

    A document that the mix takes several times is repeated, and one that it takes in part is rounded.
    Documents without words are not taken.
    """
    mixed = mixing.mix_sources(docs.withColumn("_size", mixing.count_words("text")), "source", "_size", "doc_id")
    times = F.round(F.col("_taken") / F.greatest("_size", F.lit(1))).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and return doc_id, start, n_tokens and ids_crc32 from the files."""
    return tokens.store_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_items),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table of documents in ``sf_dir``; returns what the last one returns."""
    docs = read_table(spark, sf_dir, "documents")
    folder = table_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
