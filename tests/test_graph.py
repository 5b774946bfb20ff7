"""Graph operators on small hand-made graphs."""

from __future__ import annotations

import numpy as np

from dimkit.operators.graph import connected_components, pagerank


def components(spark, pairs):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    return {r["vertex"]: (r["component"], r["size"]) for r in connected_components(edges).collect()}


def test_long_path_is_one_component(spark):
    path = [(i, i + 1) for i in range(1, 1500)]
    got = components(spark, path)
    assert len(got) == 1500 and set(got.values()) == {(1, 1500)}


def test_components_with_repeats_loops_and_nulls(spark):
    got = components(spark, [(5, 3), (3, 5), (3, 9), (7, 7), (20, 10), (None, 4), (9, 3)])
    assert got == {3: (3, 3), 5: (3, 3), 9: (3, 3), 7: (7, 1), 10: (10, 2), 20: (10, 2)}


def test_empty_graph(spark):
    assert components(spark, []) == {}
    none = spark.createDataFrame([], "src long, dst long, weight long")
    assert pagerank(none).collect() == []


def test_pagerank_is_the_fixed_point(spark):
    # A lopsided cluster, a path and a lone pair of vertices.
    edges = [(0, 1, 3), (0, 2, 50), (1, 2, 4), (2, 3, 7), (3, 4, 3), (4, 5, 9), (6, 7, 5)]
    weights = np.zeros((8, 8))
    for a, b, w in edges:
        weights[a, b] = weights[b, a] = w
    expected = np.linalg.solve(np.eye(8) - 0.85 * weights / weights.sum(axis=0), np.full(8, 0.15 / 8))
    ranks = dict(pagerank(spark.createDataFrame(edges, "src long, dst long, weight long")).collect())
    assert np.allclose([ranks[v] for v in range(8)], expected, rtol=0, atol=1e-9)
