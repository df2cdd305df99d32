"""Token ids by word against the whole tokenizer."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockplan.llm import tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = [*"aBzİıßΣςéÅﬁ１2½²Ⅷ日本क्षا.,!?()'’\"-_<>|*\u0301\u0307\u0338\u200d\u00a0\t\n  ", "'s", "'LL", "e\u0301", "I\u0307", "<|endoftext|>", "word", "ALİ", "BELLİ"]


def whole(tokenizer, texts):
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_of_random_strings():
    tokenizer, rng = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json")), random.Random(6)
    words = tokens.WordIds(tokenizer)
    assert words.by_word
    for _ in range(30):
        texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 9))) for _ in range(10_000)]
        assert list(map(words.encode, texts)) == whole(tokenizer, texts)
    texts = ["ALİ.", "BELLİ?", "(ALİ)", "İ1.", ""]
    assert list(map(words.encode, texts)) == whole(tokenizer, texts)


def test_tokenizers_with_other_rules():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = ["It's  a text.\n", "", " x", "İ日本"]
    assert list(map(tokens.WordIds(tokenizer).encode, texts)) == whole(tokenizer, texts)


@pytest.mark.parametrize("most", [0, 1000])
def test_the_cache_is_bounded_by_bytes(monkeypatch, most):
    monkeypatch.setattr(tokens, "MOST_CACHED_BYTES", most)
    words = tokens.WordIds(Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json")))
    text = " ".join(f"(word{i})" for i in range(200)) + " " + "x" * 5000
    assert words.encode(text) == whole(words.tokenizer, [text])[0]
    assert len(words) <= max(most // 200, 1) and max(map(len, words)) <= tokens.LONGEST_CACHED
