"""A generalised additive model with pairwise terms, fitted by cyclic boosting.

Every feature is cut into bins; the model is one table of scores per feature and one
small grid per chosen pair.  Boosting visits the tables in turn and adds a shallow
tree's leaf values, damped, so that correlated features share the credit.  Scoring
adds table entries, and each entry can be read off and explained.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32
GRID = 8


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``features``."""
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for a, b, grid in self.pairs:
            total += grid[_coarse(bins[:, a], self.edges[a]), _coarse(bins[:, b], self.edges[b])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return bins * GRID // (len(edges) + 1)


def _leaves(grad: np.ndarray, hess: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Leaf value of each bin of a tree of so many levels, split where the gain is largest."""
    value = np.full(len(grad), grad.sum() / (hess.sum() + ridge))
    if depth and len(grad) > 1:
        g, h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
        gain = g**2 / (h + ridge) + (grad.sum() - g) ** 2 / (hess.sum() - h + ridge)
        cut = int(np.argmax(gain)) + 1
        value = np.concatenate([_leaves(grad[:cut], hess[:cut], depth - 1, ridge), _leaves(grad[cut:], hess[cut:], depth - 1, ridge)])
    return value


def _quadrants(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The cross-shaped cut of a grid with the largest gain, and its four values."""
    g, h = np.zeros((GRID + 1, GRID + 1)), np.zeros((GRID + 1, GRID + 1))
    g[1:, 1:], h[1:, 1:] = grad.cumsum(0).cumsum(1), hess.cumsum(0).cumsum(1)
    best, values = -1.0, np.zeros((GRID, GRID))
    for i in range(1, GRID):
        for j in range(1, GRID):
            parts = [(g[i, j], h[i, j]), (g[i, -1] - g[i, j], h[i, -1] - h[i, j]), (g[-1, j] - g[i, j], h[-1, j] - h[i, j])]
            parts.append((g[-1, -1] - sum(p[0] for p in parts), h[-1, -1] - sum(p[1] for p in parts)))
            gain = sum(p**2 / (q + ridge) for p, q in parts)
            if gain > best:
                best = gain
                leaf = [p / (q + ridge) for p, q in parts]
                values = np.block([[np.full((i, j), leaf[0]), np.full((i, GRID - j), leaf[1])], [np.full((GRID - i, j), leaf[2]), np.full((GRID - i, GRID - j), leaf[3])]])
    return best, values


def fit_additive(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_rounds: int = 40, n_pairs: int = 6, rate: float = 0.15, ridge: float = 5.0
) -> AdditiveModel:
    """Fit on rows in memory.  With one class only, the model gives that class's smoothed rate."""
    labels = labels.astype(float)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.zeros(0) for column in features.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    bins, total = model.bins(features), np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            grad, hess = (np.bincount(bins[:, j], weights=s, minlength=len(table)) for s in slopes())
            step = rate * _leaves(grad, hess, 2, ridge)
            table += step
            total += step[bins[:, j]]

    coarse = [_coarse(bins[:, j], e) for j, e in enumerate(edges)]

    def best_cut(a: int, b: int) -> tuple[float, np.ndarray]:
        cell = coarse[a] * GRID + coarse[b]
        return _quadrants(*(np.bincount(cell, weights=s, minlength=GRID * GRID).reshape(GRID, GRID) for s in slopes()), ridge)

    ranked = sorted(((best_cut(a, b)[0], a, b) for a in range(len(edges)) for b in range(a)), reverse=True)
    model.pairs = [(a, b, np.zeros((GRID, GRID))) for _, a, b in ranked[:n_pairs]]
    for _ in range(pair_rounds):
        for a, b, grid in model.pairs:
            step = rate * best_cut(a, b)[1]
            grid += step
            total += step[coarse[a], coarse[b]]
    return model
