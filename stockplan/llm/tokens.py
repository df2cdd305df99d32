"""Token ids of a corpus in a compact block format.

Texts are tokenized once. Global id counts give one canonical Huffman code; its lengths are stored
beside the data. A file is a Parquet part whose rows are blocks in ascending order of document: the
bits of one document's ids and the bit positions from which they can be decoded. Blocks can be read
alone and in any order, and writing them is a task like any other, which Spark repeats if its
executor is lost.

Tables of a written corpus: ``blocks`` (part, first, key, n_ids, positions, bits), where ``first``
counts the ids of the part before the block, and ``lengths`` (id, length).
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockplan.llm import huffman
from stockplan.sources.tables import read_table
from stockplan.workspace import table_dir

DECODED_AT_ONCE = 1_000_000
MOST_CACHED_BYTES = 1 << 27
LONGEST_CACHED = 64
END_ID = 1

WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}
"""Rules of tokenizer files under which what lies between spaces has the same ids alone as within its text."""

_AROUND = re.compile(r"([!-&(-/:-@\[-`{-~]*)([^\W_]+)([!-&(-/:-@\[-`{-~]*)")


class _Characters(dict):
    """How the tokenizer spells each character to its model; for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normal = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        return self[code]


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of text pieces without spaces.

    Under WORD_RULES a word can be looked up, or given to the model, apart from the text and the punctuation
    around it. Pieces with an apostrophe, a special token, composed characters or letters that
    lower-casing takes apart go through the whole tokenizer. With other rules whole texts do. A full cache starts
    anew, and long pieces aren't kept.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.characters, self.size = tokenizer, tokenizer.model, _Characters(tokenizer), 0
        rules, added = json.loads(tokenizer.to_str()), tokenizer.get_added_tokens_decoder().values()
        self.by_word = all(rules[k] == v for k, v in WORD_RULES.items()) and not any(t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added)
        self.special = tuple(t.content for t in added)

    def __missing__(self, piece: str) -> bytes:
        if piece.lower().isalpha() and is_normalized("NFC", piece):
            ids = array("I", [t.id for t in self.model.tokenize(piece.translate(self.characters))]).tobytes()
        elif (
            (around := _AROUND.fullmatch(piece)) and (around[1] or around[3]) and around[2].lower().isalnum()
            and not any(s in piece for s in self.special)
        ):
            ids = b"".join([self[part] for part in around.groups() if part])
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= LONGEST_CACHED:
            self.size += 200 + len(ids)  # with what Python adds to a string, a result and their entry
            if self.size > MOST_CACHED_BYTES:
                self.clear()
                self.size = 0
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if not self.by_word:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's cache for a tokenizer; tasks that follow in the same worker go on with it."""
    if tokenizer_json not in _WORD_IDS:
        _WORD_IDS.clear()
        _WORD_IDS[tokenizer_json] = WordIds(Tokenizer.from_str(tokenizer_json))
    return _WORD_IDS[tokenizer_json]


def tokenize(rows: DataFrame, key: str, text: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Ids of every text, with ``end_id`` last: (key long, ids binary). A null text is an empty one.

    Ids are 16-bit where the vocabulary allows, else 32-bit. The tokenizer file is read by the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    kind = id_type(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(shared.value).encode
        for batch in batches:
            texts = batch.column(1)
            ids = [
                np.append(np.frombuffer(encode(texts[i].as_py() or ""), dtype="<u4"), np.uint32(end_id)).astype(kind).tobytes()
                for i in range(batch.num_rows)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    return rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, "key long, ids binary")


def id_type(tokenizer_path: str) -> str:
    """Smallest unsigned type for the ids of a tokenizer file."""
    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


def count_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often every id occurs; as long as the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), dtype=kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, dtype=np.int64)
    total[counts["id"]] = counts["n"]
    return total


def write_tokens(tokens: DataFrame, kind: str, path: str) -> None:
    """Write tokens (key, ids) to folder ``path`` in ascending order of key, null first."""
    spark = tokens.sparkSession
    lengths = huffman.code_lengths(count_ids(tokens, kind))
    shared = spark.sparkContext.broadcast(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, first = huffman.build_code(shared.value), 0
        for batch in batches:
            bits, positions, n_ids = [], [], []
            for data in batch.column(1):
                ids = np.frombuffer(data.as_py(), dtype=kind)
                stream, starts = huffman.encode(ids, code)
                bits.append(stream)
                positions.append(starts.astype("<u4").tobytes())
                n_ids.append(len(ids))
            firsts = first + np.cumsum([0, *n_ids])
            first = int(firsts[-1])
            columns = [pa.array(firsts[:-1]), batch.column(0), pa.array(n_ids, pa.int64()), pa.array(positions, pa.binary()), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["first", "key", "n_ids", "positions", "bits"])

    (
        tokens.select("key", "ids").repartitionByRange("key").sortWithinPartitions("key")
        .mapInArrow(encode, "first long, key long, n_ids long, positions binary, bits binary")
        .select(F.spark_partition_id().alias("part"), "*")
        .write.parquet(f"{path}/blocks")
    )
    used = np.flatnonzero(lengths)
    stored = spark.createDataFrame(pd.DataFrame({"id": used, "length": lengths[used].astype(int)}), "id long, length int")
    stored.coalesce(1).write.parquet(f"{path}/lengths")


def read_code(spark: SparkSession, path: str) -> np.ndarray:
    """Code lengths of a written corpus, by id."""
    stored = spark.read.parquet(f"{path}/lengths").toPandas()
    lengths = np.zeros(int(stored["id"].max()) + 1 if len(stored) else 1, dtype=np.uint8)
    lengths[stored["id"]] = stored["length"]
    return lengths


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decoded ids of a written corpus: (key, start, n_ids, ids binary), a row for each text.

    ``start`` counts all ids of the corpus before the text; ``ids`` are little-endian 32-bit integers.
    """
    shared = spark.sparkContext.broadcast(read_code(spark, path))
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.build_code(shared.value)
        for batch in batches:
            counts = batch.column(2).to_numpy()
            ends, at = np.cumsum(counts), 0
            while at < len(counts):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + DECODED_AT_ONCE)))
                part = batch.slice(at, to - at)
                ids = decode_blocks(counts[at:to], part.column(3).to_pylist(), part.column(4).to_pylist(), code)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(ids, pa.binary())], ["key", "start", "n_ids", "ids"])
                at = to

    return (
        blocks.join(F.broadcast(starts), "part")  # a row for each written file
        .select("key", (F.col("first") + F.col("_before")).alias("start"), "n_ids", "positions", "bits")
        .mapInArrow(decode, "key long, start long, n_ids long, ids binary")
    )


def decode_blocks(counts: np.ndarray, positions: list[bytes], bits: list[bytes], code: huffman.Code) -> list[bytes]:
    """Ids of several blocks, decoded side by side."""
    begins = np.cumsum([0, *map(len, bits)])[:-1] * 8
    strides = -(-counts // huffman.STRIDE)
    at = np.frombuffer(b"".join(positions), dtype="<u4").astype(np.int64) + np.repeat(begins, strides)
    sizes = np.full(len(at), huffman.STRIDE)
    sizes[(np.cumsum(strides) - 1)[counts > 0]] = (counts - (strides - 1) * huffman.STRIDE)[counts > 0]
    ids = huffman.decode(b"".join(bits), at, sizes, code).astype("<u4").tobytes()
    ends = np.cumsum(counts) * 4
    return [ids[e - 4 * n : e] for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]


def store_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the ids of ``documents`` (doc_id, text) to the shared folder and read them back.

    Returns per document, from the files: doc_id, start (ids before it), n_tokens, ids_crc32. Documents
    lie in ascending order of doc_id, null first; rows that share one stay rows of their own. A null
    or empty text has the end id alone. An empty table gives an empty corpus.
    """
    spark = documents.sparkSession
    folder = table_dir(spark, "tokens", uuid.uuid4().hex)
    tokenize(documents, "doc_id", "text", tokenizer_path).write.option("compression", "zstd").parquet(f"{folder}/ids")
    write_tokens(spark.read.parquet(f"{folder}/ids"), id_type(tokenizer_path), f"{folder}/corpus")
    return read_tokens(spark, f"{folder}/corpus").select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and describe what the files hold, as ``store_tokens`` does.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    documents = read_table(spark, tables_dir, "documents")
    return store_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
