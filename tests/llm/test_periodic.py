"""Runs of words against a version that walks every diagonal of the text."""

from __future__ import annotations

import random

import numpy as np

from dimkit.llm.periodic import without_repetitions, word_runs


def expected(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        k = lag
        while k < len(words):
            start = k
            while k < len(words) and words[k] == words[k - lag]:
                k += 1
            if k - start + lag >= max(12, 2 * lag):
                found.setdefault((start - lag, k), lag)
            k += 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def repetitive_words(rng):
    words = []
    while len(words) < rng.choice([5, 12, 13, 60, 150]):
        if words and rng.random() < 0.5:
            period = rng.randint(1, min(len(words), rng.choice([3, 12, 40])))
            words += (words[-period:] * rng.randint(1, 6))[:rng.randint(1, 80)]
        else:
            words += [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(1, 15))]
    return words


def test_random_words_match_a_walk_of_every_diagonal():
    rng = random.Random(5)
    for _ in range(2000):
        words = repetitive_words(rng)
        assert word_runs(np.array(words)) == expected(words), words


def test_one_word_repeated_very_often():
    assert word_runs(np.zeros(200_000, dtype=np.int64)) == [(0, 200_000, 1)]


def test_texts(spark):
    texts = [None, "", " \t", "a b " * 12, "a b c\n" * 5 + "x", "A a " * 3 + "one two",
             "so " * 11, "x " + "p q " * 6 + "p"]
    docs = spark.createDataFrame([(k, t, "lost") for k, t in enumerate(texts)],
                                 "doc_id long, text string, found string")
    rows = {r.doc_id: r.found for r in without_repetitions(docs).collect()}
    assert [[tuple(run) for run in rows[k].runs] for k in range(len(texts))] == \
        [[], [], [], [(0, 12, 1)], [(0, 15, 3)], [], [], [(1, 13, 2)]]
    assert [rows[k].text for k in range(len(texts))] == \
        ["", "", "", "a b", "a b c x", "A a A a A a one two", " ".join(["so"] * 11), "x p q"]
    assert without_repetitions(docs.limit(0)).collect() == []
