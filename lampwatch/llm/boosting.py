"""Gradient-boosted trees for yes-or-no labels, in numpy, for a bounded training sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
#: Added to the second derivatives of a leaf, so that small leaves say little.
SHRINK = 4.0


@dataclass
class Trees:
    """Complete binary trees as arrays: node k's children are 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees on histograms of the features' quantile bins, one level at a time."""
    n, width = rows.shape
    inner = 2 ** DEPTH - 1
    share = (labels.sum() + 1) / (n + 2)
    trees = Trees(float(np.log(share / (1 - share))), np.zeros((TREES, inner), np.int64),
                  np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    if not n:
        return trees
    cuts = [np.unique(np.quantile(rows[:, j], np.arange(1, BINS) / BINS)) for j in range(width)]
    bins = np.stack([np.searchsorted(c, rows[:, j]) for j, c in enumerate(cuts)], 1)
    slots = bins + np.arange(width) * BINS
    total = np.full(n, trees.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            size = 2 ** level
            place = ((node - (size - 1))[:, None] * width * BINS + slots).ravel()
            sums = [np.bincount(place, np.repeat(x, width), size * width * BINS)
                    .reshape(size, width, BINS).cumsum(2) for x in (slope, curve)]
            all_slope, all_curve = (x[:, :1, -1:] for x in sums)
            gain = (sums[0] ** 2 / (sums[1] + SHRINK)
                    + (all_slope - sums[0]) ** 2 / (all_curve - sums[1] + SHRINK) - all_slope ** 2 / (all_curve + SHRINK))
            best = gain.reshape(size, -1).argmax(1)
            for k, place in enumerate(best):
                feature, cut = divmod(int(place), BINS)
                if cut < len(cuts[feature]) and gain[k, feature, cut] > 1e-6:
                    trees.feature[tree, size - 1 + k] = feature
                    trees.threshold[tree, size - 1 + k] = cuts[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(n), trees.feature[tree, node]] > trees.threshold[tree, node])
        leaf = node - inner
        trees.leaf[tree] = (RATE * np.bincount(leaf, slope, inner + 1)
                            / (np.bincount(leaf, curve, inner + 1) + SHRINK))
        total += trees.leaf[tree][leaf]
    return trees
