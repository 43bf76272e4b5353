"""Isolation forest: rows that few random splits separate from the rest are anomalies."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 200
DEPTH = 8
TREE_WEIGHT = 256


class Forest(NamedTuple):
    """Complete binary trees in level order; ``path`` holds each leaf's depth plus that of the rows left in it."""

    feature: np.ndarray
    threshold: np.ndarray
    path: np.ndarray
    usual: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, 0 to 1: higher means separated by fewer splits."""
        if not len(self.feature):
            return np.full(len(rows), 0.5)
        total = np.zeros(len(rows))
        each, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, path in zip(self.feature, self.threshold, self.path, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += path[node - inner]
        return 2.0 ** (-total / (len(self.feature) * self.usual))


def _usual_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean number of splits that separate one of ``rows`` random points."""
    n = np.maximum(np.asarray(rows, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


def grow(rows: np.ndarray, weights: np.ndarray, seed: int, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree on all of ``rows``: features, thresholds and path lengths; the order of the rows doesn't matter.

    The weights say for how many rows each one counts.  Rows that count for one together are not separated.
    """
    random = np.random.default_rng(seed)
    inner = 2**depth - 1
    features, thresholds, splits = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf), np.zeros(2 * inner + 1)
    held = {0: np.arange(len(rows))}
    for node in range(inner):
        at = held.pop(node)
        own = rows[at]
        apart = weights[at].sum() < 1.5
        low, high = (np.zeros(1), np.zeros(1)) if apart else (own.min(axis=0), own.max(axis=0))
        open_features = np.flatnonzero(high > low)
        right = np.zeros(len(own), dtype=bool)
        if len(open_features):
            feature = random.choice(open_features)
            features[node], thresholds[node] = feature, random.uniform(low[feature], high[feature])
            right = own[:, feature] > thresholds[node]
        splits[2 * node + 1 : 2 * node + 3] = splits[node] + bool(len(open_features))
        held[2 * node + 1], held[2 * node + 2] = at[~right], at[right]
    left = np.array([np.sort(weights[held[node]]).sum() for node in range(inner, 2 * inner + 1)])
    return features, thresholds, splits[inner:] + _usual_path(left)


def trees_per_row(rows: int) -> int:
    """How many trees each row is dealt to: one, or more where trees would get fewer than ``TREE_WEIGHT`` rows."""
    return min(TREES, max(1, -(-TREES * TREE_WEIGHT // max(rows, 1))))


def tree_weight(rows: int) -> float:
    """What the rows of one tree count for together: the same however many there are, so that scores stay comparable."""
    return min(TREE_WEIGHT, rows * trees_per_row(rows) / TREES)


def forest_of(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], weight: float) -> Forest:
    """The forest of ``trees`` that hold rows of total ``weight`` each; without trees every score is 0.5."""
    if not trees:
        inner = 2**DEPTH - 1
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), 1.0)
    return Forest(*map(np.stack, zip(*trees, strict=True)), float(max(_usual_path(weight), 1.0)))


def fit(rows: np.ndarray, seed: int = 7) -> Forest:
    """Deal all of ``rows`` to the trees and grow them; with fewer than two rows every score is 0.5."""
    if len(rows) < 2:
        return forest_of([], 0)
    first, share = np.random.default_rng(seed).permutation(len(rows)), trees_per_row(len(rows))
    dealt = [rows[(tree - first) % TREES < share] for tree in range(TREES)]
    weight = tree_weight(len(rows))
    return forest_of([grow(own, np.full(len(own), weight / max(len(own), 1)), seed + tree) for tree, own in enumerate(dealt)], weight)


def threshold_for(scores: np.ndarray, labels: np.ndarray, good_lost: float) -> float:
    """The score above which rows are rejected, from rows labelled 1 (good) or 0."""
    values, at = np.unique(scores, return_inverse=True)
    good = np.bincount(at, labels, len(values))
    return limit_for(values, values, good, np.bincount(at, minlength=len(values)) - good, good_lost)


def limit_for(lowest: np.ndarray, highest: np.ndarray, good: np.ndarray, other: np.ndarray, good_lost: float) -> float:
    """The score above which rows are rejected, from counts of good and other rows by range of scores, ascending.

    Of the limits between ranges that reject at most the share ``good_lost`` of the good rows, the one
    under which most rows are judged as labelled; without other rows nothing is rejected.
    """
    if not other.sum():
        return 1.0
    lost, gain = np.cumsum(good[::-1]), np.cumsum((other - good)[::-1])
    allowed = lost <= good_lost * max(good.sum(), 1)
    if not allowed.any() or gain[allowed].max() <= 0:
        return 1.0
    at = len(good) - 1 - int(np.flatnonzero(allowed)[gain[allowed].argmax()])
    return float((lowest[at] + (highest[at - 1] if at else 0.0)) / 2)
