"""Token ids of a SentencePiece BPE model, and texts from ids.

The model joins the pair of neighbouring symbols with the best rank, the leftmost first, until no pair of a word is
in its vocabulary. Here all words of a batch are joined at once: their symbols lie in one flat array, every
round finds the best rank of each word, joins its pairs of that rank, and closes the gaps. Words that are
done leave the array.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stockplan.sources.tables import read_table

SPACE = "▁"
"""How pieces write a space."""

NEVER = np.iinfo(np.int32).max
"""Rank of pairs that are no piece."""

CHARS_AT_ONCE = 1 << 20
MOST_CACHED_CHARS = 1 << 25
LONGEST_CACHED = 64


class Pieces:
    """A BPE model as arrays: which symbol a character is, what two symbols join to, and its rank.

    Takes models with byte pieces for unknown characters and no pieces set by their users; others raise ValueError.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = proto.SentencePiece.Type
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE:
            raise ValueError("only BPE models can be applied")
        if not any(p.type == kinds.BYTE for p in proto.pieces) or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("only models with byte pieces, and without user-defined and unused ones, can be applied")
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that write spaces behind words can't be applied")
        self.normalizes = proto.normalizer_spec.name != "identity" or proto.normalizer_spec.remove_extra_whitespaces
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.end_id = self.processor.eos_id()

        scores = {p.piece: (p.score, i) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.bytes = np.array([self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        rank_of = {score: rank for rank, score in enumerate(sorted({s for s, _ in scores.values()}, reverse=True))}
        # Symbols are the ids of pieces; characters that only occur within pieces follow.
        symbols = {piece: i for piece, (_, i) in scores.items()}
        for char in sorted({c for piece in scores for c in piece} - set(scores)):
            symbols[char] = len(proto.pieces) + len(symbols)
        self.char = np.full(0x110000, -1, dtype=np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.char[ord(symbol)] = i
        self.n_pieces, self.n_symbols = len(proto.pieces), max(symbols.values()) + 1
        pairs = sorted(
            (symbols[piece[:at]] * self.n_symbols + symbols[piece[at:]], i, rank_of[score])
            for piece, (score, i) in scores.items() for at in range(1, len(piece)) if piece[:at] in symbols and piece[at:] in symbols
        )
        self.pair, self.joined, self.rank = np.array([*pairs, (NEVER * self.n_symbols, 0, NEVER)]).T
        apart = "".join(c for c in "\n\t\r" if not any(c in piece for piece in scores if len(piece) > 1))
        inside = any(SPACE in piece.lstrip(SPACE) for piece in scores)
        # No piece reaches over these places, so what lies between them can be encoded alone.
        self.word = re.compile(".+" if inside else f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" + (f"|[{apart}]+" if apart else ""), re.DOTALL)
        self.cache: dict[str, bytes] = {}
        self.cached_chars = 0

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in ``joined`` and ``rank``; the last place if it is no piece."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.n_symbols + right)
        at = np.searchsorted(self.pair, pair)
        return np.where(self.pair[at] == pair, at, len(self.pair) - 1)

    def join(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit bytes."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol, place = self.char[codes], np.arange(len(codes))
        ids, of, places = [], [], []  # symbols of finished words
        at = np.append(self.look_up(symbol[:-1], symbol[1:]), len(self.pair) - 1) if len(codes) else np.zeros(0, int)
        last = np.append(word[1:] != word[:-1], True) if len(codes) else np.zeros(0, bool)
        at[last] = len(self.pair) - 1
        while len(symbol):
            rank = self.rank[at]
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == NEVER
            if done.any():
                ids.append(symbol[done])
                of.append(word[done])
                places.append(place[done])
                symbol, word, place, at = symbol[~done], word[~done], place[~done], at[~done]
                continue
            hits = np.flatnonzero(rank == best)
            runs = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - runs) % 2 == 0]  # of pairs that overlap, the leftmost
            hits = hits[self.in_order(symbol, word, at, hits, best[hits])]
            symbol[hits] = self.joined[at[hits]]
            stays = np.ones(len(symbol), dtype=bool)
            stays[hits + 1] = False
            changed = np.zeros(len(symbol), dtype=bool)
            changed[hits] = True
            symbol, word, place, at, changed = symbol[stays], word[stays], place[stays], at[stays], changed[stays]
            new = np.flatnonzero(changed | np.append(changed[1:], False))
            after = np.minimum(new + 1, len(symbol) - 1)
            found = self.look_up(symbol[new], symbol[after])
            at[new] = np.where((after > new) & (word[after] == word[new]), found, len(self.pair) - 1)
        return self.cut(len(words), codes, *(np.concatenate([*x, np.zeros(0, np.int64)]) for x in (ids, of, places)))

    def in_order(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray, hits: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Which pairs can be joined in one round with the result of joining them one by one.

        Where a new symbol and its neighbour have a rank as good as the round's, that pair comes before all that lie
        further right. Those wait for the next round.
        """
        new = self.joined[at[hits]]
        follows = np.diff(hits, prepend=-3) == 2  # its left neighbour is new too
        before, after = np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbol) - 1)
        left = np.where(follows, np.roll(new, 1), symbol[before])
        ahead = self.rank[self.look_up(left, new)] <= best
        behind = self.rank[self.look_up(new, symbol[after])] <= best
        first = ahead & (word[before] == word[hits]) & (hits > 0) | behind & (word[after] == word[hits]) & (hits + 2 < len(symbol))
        earlier = np.cumsum(first) - first
        starts = np.flatnonzero(np.diff(word[hits], prepend=-1))
        return earlier == np.repeat(earlier[starts], np.diff(np.append(starts, len(hits))))

    def cut(self, n: int, codes: np.ndarray, ids: np.ndarray, of: np.ndarray, places: np.ndarray) -> list[bytes]:
        """Ids of ``n`` words from their symbols in any order; characters that are no piece become their bytes."""
        order = np.argsort(places)
        ids, of, places = ids[order], of[order], places[order]
        unknown = np.flatnonzero((ids < 0) | (ids >= self.n_pieces))
        if len(unknown):
            spelled = [chr(c).encode() for c in codes[places[unknown]]]
            times = np.ones(len(ids), dtype=int)
            times[unknown] = [len(s) for s in spelled]
            ids, of, known = np.repeat(ids, times), np.repeat(of, times), np.ones(len(ids), dtype=bool)
            known[unknown] = False
            ids[~np.repeat(known, times)] = self.bytes[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        ends = np.cumsum(np.bincount(of, minlength=n)) * 4
        data = ids.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts with the end id, as little-endian 32-bit bytes. An empty text has the end id alone."""
        if self.normalizes:
            texts = [self.processor.normalize(t) for t in texts]
        else:
            texts = [self.prefix + t.replace(" ", SPACE) if t else t for t in texts]
        words = [self.word.findall(t) for t in texts]
        if self.cached_chars > MOST_CACHED_CHARS:
            self.cache, self.cached_chars = {}, 0
        new = list({w for found in words for w in found if w not in self.cache})
        known = self.cache
        if new:
            joined = dict(zip(new, self.join(new)))
            short = {w: i for w, i in joined.items() if len(w) <= LONGEST_CACHED}
            self.cache.update(short)
            self.cached_chars += sum(map(len, short)) + 8 * len(short)
            known = self.cache if len(short) == len(joined) else {**joined, **{w: self.cache[w] for found in words for w in found if w in self.cache}}
        end = int(self.end_id).to_bytes(4, "little")
        return [b"".join(map(known.__getitem__, found)) + end for found in words]


_PIECES: dict[bytes, Pieces] = {}


def worker_pieces(model: bytes) -> Pieces:
    """The worker's model; tasks that follow in the same worker go on with its cache."""
    if model not in _PIECES:
        _PIECES.clear()
        _PIECES[model] = Pieces(model)
    return _PIECES[model]


def encode_texts(rows: DataFrame, key: str, text: str, model_path: str) -> DataFrame:
    """Ids of every text, the end id last, and the text that they decode to: (key, ids array<int>, decoded).

    A null text is an empty one. Rows stay as many as they are. The model file is read by the driver.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    Pieces(model)  # refuses other kinds of models before any task starts
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_pieces(shared.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy())
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHARS_AT_ONCE)))
                ids = pieces.encode([t or "" for t in batch.column(1).slice(at, to - at).to_pylist()])
                flat = np.frombuffer(b"".join(ids), dtype="<i4")
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
                decoded = [pieces.processor.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
                columns = [batch.column(0).slice(at, to - at), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"])
                at = to

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, ids array<int>, decoded string")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, ids_sha256 (of the ids in decimal), decoded_sha256.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, tables_dir, "documents"), "doc_id", "text", path).select(
        F.col("key").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
