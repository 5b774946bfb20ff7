"""Gradient-boosted trees for two classes, fitted on all rows wherever these are.

Rows come in blocks of numpy arrays: a list of them, or an RDD. To split a node, only
sums per feature and bin are needed, so every block adds up its own, and these are added.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD

ROUNDS = 40
DEPTH = 3
BINS = 32
QUANTILES = [k / BINS for k in range(1, BINS)]
RATE = 0.3
# A leaf's total curvature must reach this, so that no leaf rests on a few rows.
LEAST_WEIGHT = 2.0


@dataclass
class BoostedTrees:
    """Trees as arrays: node i has the children 2i + 1 and 2i + 2; feature -1 marks a leaf."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def nodes(self, rows: np.ndarray, tree: int, depth: int = DEPTH) -> np.ndarray:
        """Where each row is in a tree after so many steps."""
        index, node = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for _ in range(depth):
            feature = self.features[tree][node]
            right = rows[index, feature] > self.limits[tree][node]
            node = np.where(feature >= 0, 2 * node + 1 + right, node)
        return node

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of class 1."""
        score = np.full(len(rows), self.start)
        for tree, values in enumerate(self.values):
            score += values[self.nodes(rows, tree)]
        return score


@dataclass
class Block:
    """Rows as the bin of each feature, with labels 0 and 1.

    Trees learn from the rows whose label is sure, but for those held out.
    """

    bins: np.ndarray
    labels: np.ndarray
    held_out: np.ndarray
    sure: np.ndarray

    def used(self) -> tuple[np.ndarray, np.ndarray]:
        rows = self.sure & ~self.held_out
        return self.bins[rows], self.labels[rows]


Blocks = list[Block] | RDD


def total(blocks: Blocks, work: Callable[[Block], np.ndarray]) -> np.ndarray:
    """The sum of what ``work`` gives for every block."""
    if isinstance(blocks, list):
        return sum(work(block) for block in blocks)
    return blocks.map(work).treeReduce(np.add)


def _label_counts(block: Block) -> np.ndarray:
    _, labels = block.used()
    return np.array([len(labels), labels.sum()])


def _node_sums(trees: BoostedTrees, tree: int, depth: int) -> Callable[[Block], np.ndarray]:
    """Pull and weight of a tree's nodes at one depth, by feature and bin."""
    nodes = 2 ** depth
    done = replace(trees, features=trees.features[:tree], limits=trees.limits[:tree], values=trees.values[:tree])

    def work(block: Block) -> np.ndarray:
        bins, labels = block.used()
        chance = 1 / (1 + np.exp(-done.scores(bins)))
        pull, weight = labels - chance, chance * (1 - chance)
        node = trees.nodes(bins, tree, depth) - (nodes - 1)
        own = node >= 0
        node, pull, weight = node[own] * BINS, pull[own], weight[own]
        return np.stack([[np.bincount(node + column, part, nodes * BINS).reshape(nodes, BINS)
                          for part in (pull, weight)] for column in bins[own].T])
    return work


def fit_blocks(blocks: Blocks) -> BoostedTrees:
    """Boost trees on the logistic loss. The trees read bins; see ``on_values`` for others."""
    rows, ones = total(blocks, _label_counts)
    share = np.clip(ones / rows, 1e-3, 1 - 1e-3)
    size = 2 ** (DEPTH + 1) - 1
    model = BoostedTrees(float(np.log(share / (1 - share))), np.full((ROUNDS, size), -1),
                         np.zeros((ROUNDS, size)), np.zeros((ROUNDS, size)))
    for tree in range(ROUNDS):
        level = [0]
        for depth in range(DEPTH):
            if not level:
                break
            nodes, level = level, []
            sums = total(blocks, _node_sums(model, tree, depth))
            for node in nodes:
                pull, weight = sums[:, 0, node - 2 ** depth + 1], sums[:, 1, node - 2 ** depth + 1]
                all_pull, all_weight = pull[0].sum(), weight[0].sum()
                left_pull, left_weight = pull.cumsum(axis=1)[:, :-1], weight.cumsum(axis=1)[:, :-1]
                rest = all_weight - left_weight
                gains = left_pull ** 2 / (left_weight + 1) \
                    + (all_pull - left_pull) ** 2 / (rest + 1) - all_pull ** 2 / (all_weight + 1)
                gains[(left_weight < LEAST_WEIGHT) | (rest < LEAST_WEIGHT)] = 0
                # Features that split alike must tie, in whatever order their sums were added.
                gains = gains.round(9)
                model.values[tree, node] = RATE * all_pull / (all_weight + 1)
                if gains.max() <= 1e-6:
                    continue
                feature, cut = np.unravel_index(gains.argmax(), gains.shape)
                model.features[tree, node], model.limits[tree, node] = feature, cut
                for child, part, own in (
                        (2 * node + 1, left_pull[feature, cut], left_weight[feature, cut]),
                        (2 * node + 2, all_pull - left_pull[feature, cut], rest[feature, cut])):
                    model.values[tree, child] = RATE * part / (own + 1)
                    level.append(child)
    return model


def on_values(trees: BoostedTrees, edges: list[np.ndarray]) -> BoostedTrees:
    """The same trees for rows of feature values instead of bins."""
    limits = trees.limits.copy()
    for at in zip(*np.nonzero(trees.features >= 0), strict=True):
        limits[at] = edges[trees.features[at]][int(trees.limits[at])]
    return replace(trees, limits=limits)


def to_bins(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boost trees on rows at hand, splitting at quantiles of each feature."""
    edges = [np.unique(np.quantile(column, QUANTILES)) for column in rows.T]
    every = np.ones(len(rows), dtype=bool)
    block = Block(to_bins(rows, edges), labels, ~every, every)
    return on_values(fit_blocks([block]), edges)


def safe_threshold(scores: np.ndarray, labels: np.ndarray, precision: float,
                   counts: np.ndarray | None = None) -> float:
    """The lowest score from which on, of held-out rows, at least ``precision`` are of class 1.

    Each score and label may stand for several rows, given as ``counts``.
    """
    if not len(scores):
        return float("inf")
    counts = np.ones(len(scores)) if counts is None else counts
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum((labels * counts)[order]) / np.cumsum(counts[order])
    # Equal scores stand or fall together.
    last = np.append(np.diff(scores[order]) != 0, True)
    good = np.flatnonzero((share >= precision) & last)
    return float(scores[order][good[-1]]) if len(good) else float("inf")
