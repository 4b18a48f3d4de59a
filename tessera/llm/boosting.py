"""Histogram gradient-boosted trees for a binary label.

Trees are grown level by level on binned features and kept as arrays of
complete binary trees, so that scoring walks all rows at once with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold`` hold one row per tree, nodes in heap order."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_split(grad, hess, count, lo, hi, sign, l2, min_rows):
    """Best (gain, bin) of one feature in one node under a monotone ``sign``."""
    g, h, n = grad.cumsum()[:-1], hess.cumsum()[:-1], count.cumsum()[:-1]
    gr, hr, nr = grad.sum() - g, hess.sum() - h, count.sum() - n
    left, right = np.clip(-g / (h + l2), lo, hi), np.clip(-gr / (hr + l2), lo, hi)
    loss = lambda w, a, b: a * w + (b + l2) * w * w / 2
    whole = np.clip(-grad.sum() / (hess.sum() + l2), lo, hi)
    gain = loss(whole, grad.sum(), hess.sum()) - loss(left, g, h) - loss(right, gr, hr)
    gain[(n < min_rows) | (nr < min_rows) | (sign * (right - left) < 0)] = 0
    at = int(gain.argmax())
    return gain[at], at, left[at], right[at]


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotone: dict[int, int] | None = None,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    min_rows: int = 10,
    l2: float = 1.0,
) -> Trees:
    """Fit boosted trees; ``monotone`` maps a feature to +1 (the score never
    falls as it grows) or -1.  Without rows of both labels the model is the
    smoothed share of label 1."""
    y = np.asarray(y, dtype=float)
    share = (y.sum() + 1) / (len(y) + 2)
    inner, prior = 2**depth - 1, float(np.log(share / (1 - share)))
    features, thresholds, values = [], [], []
    if 0 < y.sum() < len(y):
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
        total = np.full(len(y), prior)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            grad, hess = p - y, p * (1 - p)
            feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
            weight = np.zeros(2 * inner + 1)
            low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
            node = np.zeros(len(y), dtype=np.int64)
            weight[0] = -grad.sum() / (hess.sum() + l2)
            for at in range(inner):
                rows = np.flatnonzero(node == at)
                best = (1e-9, 0, 0, weight[at], weight[at])
                for j, e in enumerate(edges):
                    if len(e) and len(rows) >= 2 * min_rows:
                        b = binned[rows, j]
                        hist = [np.bincount(b, w, len(e) + 1) for w in (grad[rows], hess[rows], None)]
                        gain, cut, left, right = _best_split(
                            *hist, low[at], high[at], (monotone or {}).get(j, 0), l2, min_rows
                        )
                        if gain > best[0]:
                            best = (gain, j, cut, left, right)
                gain, j, cut, weight[2 * at + 1], weight[2 * at + 2] = best
                low[2 * at + 1 : 2 * at + 3], high[2 * at + 1 : 2 * at + 3] = low[at], high[at]
                node[rows] = 2 * at + 1
                if gain > 1e-9:
                    feature[at], threshold[at] = j, edges[j][cut]
                    node[rows] += binned[rows, j] > cut
                    sign, middle = (monotone or {}).get(j, 0), (best[3] + best[4]) / 2
                    if sign:
                        low[2 * at + (2 if sign > 0 else 1)] = middle
                        high[2 * at + (1 if sign > 0 else 2)] = middle
            total += rate * weight[node]
            features.append(feature)
            thresholds.append(threshold)
            values.append(rate * weight[inner:])
    return Trees(
        np.array(features, dtype=np.int64).reshape(-1, inner),
        np.array(thresholds).reshape(-1, inner),
        np.array(values).reshape(-1, inner + 1),
        prior,
    )
