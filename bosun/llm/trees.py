"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Each tree is complete: the children of node i are 2i + 1 and 2i + 2. A node that isn't split
sends every row to the left, so that numpy moves all rows of a batch down one level at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    feature: np.ndarray    # tree, inner node
    threshold: np.ndarray  # tree, inner node; a row goes right if its value is above
    value: np.ndarray      # tree, leaf
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
        least: float = 1.0, ridge: float = 2.0) -> Trees:
    """Fits trees to logistic loss. `least`: the least sum of second derivatives in a child.
    With no rows, every score is one half; with one class, it is near that class."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    width = max(1, x.shape[1])
    inner, leaves = 2**depth - 1, 2**depth
    rate_of_ones = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base, depth)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1) + np.arange(width) * bins
    out = ([], [], [])
    total = np.full(len(y), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, np.maximum(p * (1 - p), 1e-9)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * bins) + binned).ravel()
            shape = (count, width, bins)
            g = np.bincount(cell, np.repeat(slope, width), count * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(bend, width), count * width * bins).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g)**2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-6):
                f, b = divmod(int(best[k]), bins)
                if b < len(cuts[f]):
                    feature[first + k], threshold[first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + ridge)
        total += value[leaf]
        for kept, new in zip(out, (feature, threshold, value)):
            kept.append(new)
    return Trees(*(np.stack(a) for a in out), base, depth)
