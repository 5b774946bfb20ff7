"""Copies per source against target weights, and the Poisson law of the counts."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from dimkit.llm.mixing import mix_sources


def documents(spark, sizes):
    rows = [(k, f"text {k}", source, "x")
            for k, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, rate string")


def test_shares_reach_targets_and_counts_are_poisson(spark):
    docs = documents(spark, {"a": 6000, "b": 3000, None: 1000, "none": 50})
    targets = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0)],
                                    "source string, weight double")
    out = mix_sources(docs, targets).select("doc_id", "source", "copy_no", "rate").collect()
    share = Counter(r.source for r in out)
    assert set(share) == {"a", "b", None}
    for source, part in (("a", 0.25), ("b", 0.25), (None, 0.5)):
        assert abs(share[source] / 10_050 - part) < 0.03
    per_doc = Counter(r.doc_id for r in out if r.source == "a")
    mean = 10_050 / 4 / 6000
    counts = Counter(per_doc.values())
    for k in (1, 2):
        expected = 6000 * math.exp(-mean) * mean ** k / math.factorial(k)
        assert abs(counts[k] - expected) < 5 * math.sqrt(expected)
    assert all(r.copy_no <= per_doc.get(r.doc_id, 99) for r in out if r.source == "a")
    # The order no longer follows the input.
    ids = [r.doc_id for r in out]
    ups = sum(a < b for a, b in zip(ids, ids[1:], strict=False))
    assert 0.4 < ups / len(ids) < 0.6


def test_reruns_agree_and_large_rates_work(spark):
    docs = documents(spark, {"big": 2000, "rare": 2})
    targets = spark.createDataFrame([("big", 1.0), ("rare", 1.0)], "source string, weight double")
    first = mix_sources(docs, targets)
    again = mix_sources(docs.orderBy(F.desc("doc_id")), targets)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    rare = first.filter("source = 'rare'").count()
    assert abs(rare - 1001) < 5 * math.sqrt(1001)


def test_empty_and_null_rows(spark):
    docs = documents(spark, {"a": 1})
    assert mix_sources(docs.limit(0)).collect() == []
    odd = spark.createDataFrame([(None, None, None)] * 40, "doc_id long, text string, source string")
    assert mix_sources(odd).count() % 40 == 0
