"""Joined halves against encoding each text at once."""

from __future__ import annotations

import json
import random

import numpy as np

from dimkit.llm import bpe

# Made-up text parts that are hard to cut: contractions, special tokens, marks, long words.
PARTS = ["a", "b", "the", "ing", "'s", "'t", "'", "!!", "12", "é", "é", "́", "ß",
         "İ", "日本", "\U0001f600", " ", "\n", " ", "<|endoftext|>", "<|", "|>",
         "QUICK", "don't", "ᄀ", "ᅡ"]


def test_halves_join_exactly():
    tokenizer = bpe.load(bpe.tokenizer_json())
    rng = random.Random(13)
    for _ in range(600):
        parts = rng.sample(PARTS, rng.choice([1, 2, 3, 6, len(PARTS)]))
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 150)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode_long(tokenizer, text, rng.choice([1, 5, 20]), 1) == want, text


def test_words_are_encoded_once_and_like_whole_texts(monkeypatch):
    monkeypatch.setattr(bpe, "STRETCH_CHARS", 20)
    monkeypatch.setattr(bpe, "REMEMBERED_CHARS", 200)
    content = bpe.tokenizer_json()
    tokenizer = bpe.load(content)
    assert bpe.splits_at_blanks(content)
    encoder = bpe.WordEncoder(tokenizer)
    rng = random.Random(7)
    for _ in range(600):
        parts = rng.sample([*PARTS, "\t", "\r\n", "\x1c", "\x85", "\u3000", " \u0301", "\u03a3"], 12)
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == want, text
        assert encoder.decode(packed) == tokenizer.decode(want, skip_special_tokens=False), text

    class Counting:
        """The tokenizer, counting the texts that it encodes."""
        texts = 0

        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    counting = Counting()
    bpe.WordEncoder(counting).encode("one two " * 1000)
    assert counting.texts <= 3


def test_blanks_within_tokens_are_seen():
    rules = json.loads(bpe.tokenizer_json())
    # A tokenizer that keeps the blank before a word.
    rules["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    assert not bpe.splits_at_blanks(json.dumps(rules))


def test_round_trip_of_a_table(spark):
    content = bpe.tokenizer_json()
    tokenizer = bpe.load(content)
    texts = [None, "", "Hello there", "x" * 100_000, "one two " * 9000, "\u65e5\u672c" * 20_000]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, ids int")
    rows = bpe.decoded(bpe.encoded(docs, content, decoded="same"), content).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == tokenizer.decode(want, skip_special_tokens=False) == row.same
    assert bpe.encoded(docs.limit(0), content).collect() == []
