"""Gradient-boosted trees over histograms, kept as flat arrays.

All trees have the same depth.  The children of node k are nodes 2k + 1 and 2k + 2, so a
whole batch of rows walks all trees at once, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, BINS = 120, 4, 64

#: How far each tree moves the score, and what keeps leaves of few rows near zero.
RATE, SHRINKAGE, LEAST_WEIGHT = 0.1, 1.0, 1.0


@dataclass(frozen=True)
class Trees:
    """Per tree and node: the column that decides and the largest value that goes left; per tree and leaf: its score."""

    start: float
    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        count, nodes = self.columns.shape
        tree, each = np.arange(count), np.arange(len(rows))[:, None]
        place = np.zeros((len(rows), count), np.int64)
        for _ in range(nodes.bit_length()):
            right = rows[each, self.columns[tree, place]] > self.limits[tree, place]
            place = 2 * place + 1 + right
        total = self.start + self.leaves[tree, place - nodes].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Trees that tell rows with label 1 from those with 0; without both labels, their smoothed share alone."""
    ones = labels.sum()
    start = float(np.log((ones + 1) / (len(labels) - ones + 1)))
    if not 0 < ones < len(labels):
        trees = 0
    limits, binned = _binned(rows)
    nodes = (1 << depth) - 1
    columns, cuts = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
    leaves = np.zeros((trees, nodes + 1))
    total = np.full(len(labels), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slopes, weights = labels - chance, chance * (1 - chance)
        place = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, held = (1 << level) - 1, 1 << level
            column, cut = _best_cuts(binned, place - first, held, slopes, weights)
            split = column >= 0
            columns[tree, first : first + held] = np.maximum(column, 0)
            cuts[tree, first : first + held][split] = limits[column[split], cut[split]]
            of_row = np.where(split, column, 0)[place - first]
            right = split[place - first] & (binned[np.arange(len(binned)), of_row] > cut[place - first])
            place = 2 * place + 1 + right
        sums = np.bincount(place - nodes, slopes, nodes + 1), np.bincount(place - nodes, weights, nodes + 1)
        leaves[tree] = RATE * sums[0] / (sums[1] + SHRINKAGE)
        total += leaves[tree, place - nodes]
    return Trees(start, columns, cuts, leaves)


def _binned(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper limit of each bin of each column, and the bin of each value."""
    limits = np.full((rows.shape[1], BINS), np.inf)
    binned = np.zeros(rows.shape, np.int64)
    for k, column in enumerate(rows.T):
        if len(column):
            found = np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower"))
            limits[k, : len(found)] = found
            binned[:, k] = np.searchsorted(found, column)
    return limits, binned


def _best_cuts(binned: np.ndarray, node: np.ndarray, nodes: int, slopes: np.ndarray, weights: np.ndarray):
    """For each node, the column and last left bin that gain most; column -1 where no cut gains."""
    width = binned.shape[1]
    cells = ((node[:, None] * width + np.arange(width)) * BINS + binned).ravel()
    left = [
        np.bincount(cells, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
        for x in (slopes, weights)
    ]
    right = [x[:, :, -1:] - x for x in left]
    gain = left[0] ** 2 / (left[1] + SHRINKAGE) + right[0] ** 2 / (right[1] + SHRINKAGE)
    gain -= gain[:, :, -1:]  # everything left: no cut
    gain[(left[1] < LEAST_WEIGHT) | (right[1] < LEAST_WEIGHT)] = 0
    gain = gain.reshape(nodes, -1)
    best = gain.argmax(axis=1)
    return np.where(gain[np.arange(nodes), best] > 1e-9, best // BINS, -1), best % BINS
