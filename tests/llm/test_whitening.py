"""Whitened vectors against numpy on the whole table."""

from __future__ import annotations

import numpy as np

from dimkit.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, row string"


def test_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 32)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors[:, 5] = 0.25
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    # Copies must not pull the components; unusable rows are left out.
    rows += [(1000 + k, vectors[7].tolist(), "x") for k in range(200)] + [(1000, vectors[8].tolist(), "x")]
    odd = [(2000, None, "x"), (2001, [1.0, None] * 3, "x"), (2002, [float("nan")] * 6, "x"),
           (2003, [float("-inf")] * 6, "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), 16)
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - total / n).T, bias=True))
    order = np.argsort(-values)[:5]
    want = (x - total / n) @ axes[:, order] / np.sqrt(values[order])
    found = sorted(got.rows.collect(), key=lambda r: (r.vec_id, r.deviation))
    keys = sorted(range(len(rows)), key=lambda k: (rows[k][0], int(((n * x[k] - total) ** 2).sum())))
    assert [(r.vec_id, int(r.deviation)) for r in found] == \
        [(rows[k][0], int(((n * x[k] - total) ** 2).sum())) for k in keys]
    mine, want = np.array([r.whitened for r in found]), want[keys]
    assert np.abs(mine * np.sign((mine * want).sum(axis=0)) - want).max() < 1e-8
    assert got.vectors == n and got.identity_error < 1e-9
    assert np.allclose(got.explained, values[order] / values.sum())


def test_too_few_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 2.0], ""), (2, [0.5, 2.0], "")], SCHEMA)
    got = whitening.whiten(one)
    assert sorted((r.vec_id, r.deviation, r.whitened) for r in got.rows.collect()) == [(1, 0, []), (2, 0, [])]
    assert got.vectors == 1
    for empty in (one.limit(0), spark.createDataFrame([(1, None, ""), (2, [], "")], SCHEMA)):
        assert whitening.whiten(empty).rows.collect() == []
