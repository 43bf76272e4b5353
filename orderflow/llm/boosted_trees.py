"""Gradient-boosted decision trees for a 0/1 label, fitted on feature histograms.

Features are cut into at most ``BINS`` quantile bins, each tree level is chosen from
per-bin gradient sums, and the finished trees are complete binary trees laid out in
flat arrays, so scoring a batch is a fixed number of array lookups per tree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """``feature`` and ``threshold`` hold inner nodes, ``value`` leaves: one row per tree, in level order."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        smoothing: float = 5.0) -> Trees:
    """Fit on ``rows`` (float features, no NaN) and 0/1 ``labels``.

    Without rows, or with one label only, the result is a constant score.
    """
    inner = 2**depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)

    count = rows.shape[1]
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    limits = np.full((count, BINS), np.inf)
    for at, c in enumerate(cuts):
        limits[at, : len(c)] = c

    total = np.full(len(rows), start)
    each = np.arange(len(rows))
    out_feature, out_threshold, out_value = [], [], []
    for _ in range(trees):
        likely = 1 / (1 + np.exp(-total))
        slope, curve = labels - likely, likely * (1 - likely)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            width, low = 2**level, 2**level - 1
            cell = ((node - low) * BINS)[:, None] + bins
            sums = np.empty((2, count, width, BINS))
            for at in range(count):
                for which, weight in enumerate((slope, curve)):
                    sums[which, at] = np.bincount(cell[:, at], weight, width * BINS).reshape(width, BINS)
            left = sums.cumsum(axis=3)
            whole = left[..., -1:]
            gain = left[0] ** 2 / (left[1] + smoothing) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + smoothing)
            gain = np.where(np.isfinite(limits)[:, None, :], gain, -np.inf).transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(axis=1)
            feature[low : low + width], bin_at = best // BINS, best % BINS
            threshold[low : low + width] = limits[best // BINS, bin_at]
            node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        total += value[leaf]
        out_feature.append(feature)
        out_threshold.append(threshold)
        out_value.append(value)
    return Trees(np.stack(out_feature), np.stack(out_threshold), np.stack(out_value), start)
