"""Gradient-boosted decision trees on numpy arrays, with monotonic constraints.

Trees are complete and stored flat: node ``i`` has the children ``2i + 1`` and
``2i + 2``.  A table of rows is scored level by level for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node arrays of all trees (tree, node), the values of their leaves, and the starting score."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total, index = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while inner and len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    signs: np.ndarray,
    trees: int = 80,
    depth: int = 3,
    rate: float = 0.15,
    bins: int = 64,
    least: float = 4.0,
    ridge: float = 1.0,
) -> Trees:
    """Boosts log-loss on binned features.

    ``signs`` has 1 for features that may only raise the score, -1 for those
    that may only lower it, 0 for free ones.  A split on a constrained feature
    must order its children that way, and their descendants stay on their side
    of the middle between them.  ``least`` is the least weight of a child.
    Without both labels every row gets the share of label 1.
    """
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
    inner, start = 2**depth - 1, float(np.log(share / (1 - share)))
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    score = np.full(len(labels), start)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(labels), np.int64)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            left, right = 2 * i + 1, 2 * i + 2
            low[left], low[right], high[left], high[right] = low[i], low[i], high[i], high[i]
            best = 1e-9
            for f, edge in enumerate(edges):
                if not len(here) or not len(edge):
                    continue
                g = np.cumsum(np.bincount(binned[f, here], slope[here], len(edge) + 1))
                h = np.cumsum(np.bincount(binned[f, here], weight[here], len(edge) + 1))
                below = np.clip(g / (h + ridge), low[i], high[i])
                above = np.clip((g[-1] - g) / (h[-1] - h + ridge), low[i], high[i])
                gain = _gain(g, h, below, ridge) + _gain(g[-1] - g, h[-1] - h, above, ridge) - _gain(g[-1], h[-1], below[-1], ridge)
                allowed = (h >= least) & (h[-1] - h >= least) & (signs[f] * (above - below) >= 0)
                at = int(np.argmax(np.where(allowed, gain, -np.inf)[:-1]))
                if allowed[at] and gain[at] > best:
                    best, feature[i], threshold[i], middle = gain[at], f, edge[at], (below[at] + above[at]) / 2
            if np.isfinite(threshold[i]) and signs[feature[i]] > 0:
                high[left] = low[right] = middle
            if np.isfinite(threshold[i]) and signs[feature[i]] < 0:
                low[left] = high[right] = middle
            node[here] = left + (rows[here, feature[i]] > threshold[i])
        at = node - inner
        g, h = np.bincount(at, slope, inner + 1), np.bincount(at, weight, inner + 1)
        leaf = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
        score += leaf[at]
        grown.append((feature, threshold, leaf))
    return Trees(*map(np.stack, zip(*grown)), start)


def _gain(slope: np.ndarray, weight: np.ndarray, value: np.ndarray, ridge: float) -> np.ndarray:
    """How much a node's loss falls if it gives ``value``."""
    return 2 * slope * value - (weight + ridge) * value**2
