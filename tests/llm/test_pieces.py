"""SentencePiece ids against the library's."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from stockplan.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["", " ", "  a  b ", "a\n\n b\tc\r\n", "ﬁ Å é １２ İx", "<s> </s> <0x41> <unk>", "▁x▁", "\x00a", "日本語のテキスト", "😀x", " " * 100, "a" * 5000, "ab" * 3000]
ALPHABETS = ["ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "thein ", "  \n\tab.", "éèǺñİ日本のx😀１́", "0123456789abcdef", " "]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return pieces.Pieces(file.read())


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_ids_of_random_strings(model, alphabet):
    rng = random.Random(alphabet)
    texts = ["".join(rng.choices(alphabet, k=rng.choice([3, 10, 40, 400]))) for _ in range(1500)]
    expected = model.processor.encode(texts, add_eos=True)
    assert [np.frombuffer(ids, "<i4").tolist() for ids in model.encode(texts)] == expected


def test_texts_are_encoded_and_decoded(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "CHARS_AT_ONCE", 50)
    texts = [None, *ODD, *ODD]
    rows = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>").repartition(3)
    found = {r["key"]: (r["ids"], r["decoded"]) for r in pieces.encode_texts(rows, "doc_id", "text", MODEL).collect()}
    library = SentencePieceProcessor(model_file=MODEL)
    ids = [library.encode(t or "", add_eos=True) for t in texts]
    assert found == {i: (x, library.decode(x)) for i, x in enumerate(ids)}
    assert pieces.encode_texts(rows.limit(0), "doc_id", "text", MODEL).count() == 0


def test_a_full_cache_starts_anew(model, monkeypatch):
    monkeypatch.setattr(pieces, "MOST_CACHED_CHARS", 10)
    for text in ("one two three four", "two three " + "x" * 200, "one two"):
        assert np.frombuffer(model.encode([text])[0], "<i4").tolist() == model.processor.encode(text, add_eos=True)
    assert len(model.cache) <= 2


def test_other_models_are_refused(model):
    proto = pieces.sentencepiece_model_pb2.ModelProto.FromString(model.processor.serialized_model_proto())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="BPE"):
        pieces.Pieces(proto.SerializeToString())
