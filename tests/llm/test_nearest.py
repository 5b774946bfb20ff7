"""Exact top-k search against scoring every pair in plain Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from dimkit.llm import nearest


def expected(rows, k):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in usable:
        if q % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i)
                            for i, v in usable.items() if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def test_matches_all_pairs_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 25)
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(600)]
    rows += [(i, [0.5] * 8) for i in range(600, 800)]
    rows += [(800, None), (801, [1.0, None]), (810, [float("nan")] * 8), (811, [float("inf")] * 8),
             (None, [1.0] * 8), (820, [1.0, 2.0]), (830, []), (840, [3e9] * 8)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, id int")
    got = nearest.top_k(vectors, F.col("vec_id") % 10 == 0, 7).collect()
    want = expected(rows, 7)
    top = (1 << 63) - 1
    assert sorted(map(tuple, got)) == [(q, r, i, max(-top, min(top, s))) for q, r, i, s in want]


def test_few_or_no_rows(spark):
    two = spark.createDataFrame([(0, [1.0]), (5, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.top_k(two, F.col("vec_id") == 0).collect()] == \
        [(0, 1, 5, 2 * 1024 * 1024)]
    assert nearest.top_k(two.limit(0), F.lit(True)).collect() == []
