"""Gradient-boosted symmetric trees for two classes, small enough to ship to every task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    """``columns`` and ``cuts`` have a row of tests for each tree, ``leaves`` its value for each outcome."""

    base: float
    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        passed = rows[:, self.columns] > self.cuts
        leaf = passed @ (1 << np.arange(self.cuts.shape[1]))
        return 1 / (1 + np.exp(-self.base - self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 3, rate: float = 0.35) -> BoostedTrees:
    """Boost on the logistic loss; each level of a tree takes the one test that helps all its leaves most."""
    tests = [(c, cut) for c in range(rows.shape[1]) for cut in np.unique(np.quantile(rows[:, c], np.arange(0, 1, 0.08)))]
    columns, cuts = np.array([t[0] for t in tests]), np.array([t[1] for t in tests])
    passed = (rows[:, columns] > cuts).astype(np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    score, chosen, values = np.full(len(rows), base), [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = labels - p, p * (1 - p)
        leaf, picked = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            inside = np.eye(1 << level, dtype=np.float32)[leaf].T
            g, h = inside * slope, inside * weight
            g1, h1 = g @ passed, h @ passed
            g0, h0 = g.sum(axis=1, keepdims=True) - g1, h.sum(axis=1, keepdims=True) - h1
            best = int((g1**2 / (h1 + 1) + g0**2 / (h0 + 1)).sum(axis=0).argmax())
            leaf += (passed[:, best] > 0).astype(np.int64) << level
            picked.append(best)
        value = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, weight, 1 << depth) + 1)
        score += value[leaf]
        chosen.append(picked)
        values.append(value)
    return BoostedTrees(base, columns[np.array(chosen)], cuts[np.array(chosen)], np.array(values))
