"""Benchmark leaks planted in made-up texts, and tiling against a plain version."""

from __future__ import annotations

import random

import numpy as np

from dimkit.llm.decontaminate import leaked_items, tiled_words


def plain_tiling(item, text, least=5):
    """Greedy string tiling by comparing every pair of positions."""
    item, text, covered = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] > 0:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < min(least, len(item)) or n == 0:
            return covered
        covered += n
        item[i:i + n] = [-1] * n
        text[j:j + n] = [-2] * n


def test_tiling_matches_plain_version():
    rng = random.Random(3)
    for _ in range(60):
        item = [rng.randint(1, 400) for _ in range(rng.randint(1, 40))]
        cuts = sorted(rng.sample(range(len(item) + 1), min(3, len(item))))
        moved = [item[a:b] for a, b in zip([0, *cuts], [*cuts, len(item)], strict=True)]
        rng.shuffle(moved)
        text = [w for part in moved for w in [*part, *([0] * rng.randint(0, 1))]]
        got = tiled_words(np.array(item, np.uint64), np.array(text, np.uint64))
        assert got == plain_tiling(item, text)


def test_copied_and_reordered_passages(spark):
    rng = random.Random(4)

    def prose(n):
        return [f"word{rng.randint(0, 5000)}" for _ in range(n)]

    items = [prose(n) for n in (20, 35, 50, 60)] + [["Only", "three", "words"], []]
    shared = prose(12)
    items.append(shared + prose(30))
    items.append(shared + prose(30))
    reordered = items[2][30:] + prose(40) + items[2][:30]
    docs = {
        1: prose(200) + items[0] + prose(100),
        2: [w.upper() for w in reordered],
        3: prose(500),
        4: items[3][:20] + prose(50),
        5: prose(10) + shared + prose(10),
        6: ["only", "three", "words"],
        7: prose(60_000) + items[1] + items[7],
        8: [],
    }
    rows = [(i, " ".join(t), 1) for i, t in docs.items()] + [(9, None, 1), (1, " ".join(docs[1]), 1)]
    got = leaked_items(spark.createDataFrame(rows, "doc_id long, text string, item int"),
                       spark.createDataFrame([*((k, "\n".join(t)) for k, t in enumerate(items)),
                                              (99, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.covered_words) for r in got.collect()) == [
        (1, 0, 20), (2, 2, 50), (6, 4, 3), (7, 1, 35), (7, 7, 42)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaked_items(docs, none).collect() == []
    assert leaked_items(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
