"""Removed passages against a plain version that looks up every 100-byte string."""

from __future__ import annotations

import random

from dimkit.llm.repeats import without_repeats


def expected(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(data[k:k + 100])
        out[doc] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return out


def made_up_documents():
    rng = random.Random(12)

    def prose(n):
        return "".join(rng.choice("aeiounst é\n") for _ in range(n))

    shared = [prose(n) for n in (99, 100, 101, 130, 400, 3000)]
    rows = []
    for k in range(150):
        parts = [prose(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), prose(rng.randint(0, 200))]
        rows.append("".join(parts))
    rows += [rows[3]] * 40 + [None, "", "short", "a" * 500, "ab" * 300, "a" * 150, prose(60_000), prose(99)]
    copy = list(rows[-2])
    copy[30_000] = "X"
    return [*enumerate(rows), (900, "".join(copy)), (901, shared[5] * 2)]


def test_matches_lookup_of_every_string(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int")
    want = expected(rows)
    for partitions in ("8", "61"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            got = without_repeats(docs.repartition(5)).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert len(got) == len(rows)
        for r in got:
            size = len((dict(rows)[r.doc_id] or "").encode())
            assert bytes(r.kept) == want[r.doc_id], r.doc_id
            assert sum(s.end - s.start for s in r.spans) == size - len(r.kept)


def test_repeated_and_missing_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in without_repeats(docs).collect())
    assert got == [(0, 300), (1, 300), (1, 300), (2, 0)]
    assert without_repeats(docs.limit(0)).collect() == []
