"""Near-duplicate groups against all pairs compared by plain Python sets."""

from __future__ import annotations

import random
import re

from dimkit.llm import near_duplicates
from dimkit.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and \
                    100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_documents():
    """Random words, with copies that change more and more of one text (made up for the test)."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([60, 120, 400]))]
        for edits in range(12):
            copy = list(base)
            for _ in range(edits // 2):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t", None, "One", "one", "two words", "TWO\nwords", "Ünï ünï", "a b c d e",
             "a b c d e f", "long " * 50_000, "x" * 300_000, rows[3], rows[3].upper()]
    rng.shuffle(rows)
    return [(k * 7 + 3, text) for k, text in enumerate(rows)]


def test_groups_match_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id long, text string, bucket string, size int")
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_large_mixed_buckets_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(9)
    words = [f"w{k}" for k in range(500)]
    base = [rng.choice(words) for _ in range(150)]
    rows = []
    for k in range(90):
        copy = list(base)
        for _ in range(k % 10):
            copy[rng.randrange(150)] = rng.choice(words)
        rows.append((k, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == expected_groups(rows)
    assert 1 < len({g for _, g in got.values()}) < 60


def test_no_rows_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "alone here"), (4, "a b")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept)
                 for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 0, True), (0, 4, False), (4, 4, True), (4, 4, True)]
