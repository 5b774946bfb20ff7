"""Quality scores on made-up documents whose labels are known."""

from __future__ import annotations

import random

from dimkit.llm.quality import quality_scores

DOCS = "doc_id long, text string, source string, lang string, n_chars long, score int"


def made_up_documents(count):
    """Good prose, and junk that repeats shouted words; bad sources hold mostly junk."""
    rng = random.Random(7)
    rows, truth = [], {}
    for k in range(count):
        good = rng.random() < 0.7
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(60)]
        text = " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words[:12] * 5)
        source = f"s{rng.randint(0, 4)}" if good == (rng.random() < 0.9) else f"bad{rng.randint(0, 2)}"
        rows.append((k, text, source, "en", len(text), 1))
        truth[k] = int(good)
    return rows, truth


def test_held_out_documents_are_ranked_right(spark):
    rows, truth = made_up_documents(1500)
    odd = [(9001, None, None, None, None, None), (9002, "", "s1", "en", 0, 1), (None, "x y", "s1", "", -5, 1),
           (9003, "word " * 200_000, "s1", "en", 10 ** 9, 1)]
    labels = [(k, v, 0) for k, v in truth.items() if k % 3 == 0] + [(1, None, 0), (None, 1, 0), (77777, 1, 0)]
    out = quality_scores(spark.createDataFrame(rows + odd, DOCS),
                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(out) == len(rows) + len(odd)
    assert all(0 <= s <= 1 for r in out for s in (r.score, r.content_score, r.metadata_score))
    held_out = [r for r in out if r.doc_id in truth and r.doc_id % 3]
    assert sum((r.score > 0.5) == truth[r.doc_id] for r in held_out) >= 0.97 * len(held_out)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame(made_up_documents(5)[0], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, labels).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).collect() == []
