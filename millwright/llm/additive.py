"""A generalised additive model with pairwise interactions, kept as lookup tables.

Every feature is cut into bins and has one number per bin; so has every chosen pair
of features.  A row's log-odds are the sum of the numbers of its bins.  The tables
are learned by boosting in turns: each round fits one shallow tree on one feature
after the other, on what the rest leaves unexplained, and adds a fraction of it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
_RIDGE = 1.0


@dataclass
class AdditiveModel:
    """Bin edges and tables; ``pairs`` maps two feature numbers to their table."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the tables' numbers for each row of features."""
        out = np.full(len(rows), self.start)
        for i, table in enumerate(self.tables):
            out += table[np.searchsorted(self.edges[i], rows[:, i], "right")]
        for (i, j), table in self.pairs.items():
            out += table[_binned(self.pair_edges[i], rows[:, i]), _binned(self.pair_edges[j], rows[:, j])]
        return out

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1, between 0 and 1."""
        return _chance(self.log_odds(rows))


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _binned(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, values, "right")


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Cuts between distinct values so that bins hold about as many rows."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) < 2:
        return np.zeros(0)
    middle = (distinct[1:] + distinct[:-1]) / 2
    share = np.cumsum(counts)[:-1] / counts.sum()
    return np.unique(middle[np.clip(np.searchsorted(share, np.arange(1, bins) / bins), 0, len(middle) - 1)])


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + _RIDGE)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best place to cut a line of bins in two, and what it gains; place 0 means none."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    best = int(np.argmax(gains))
    return (float(gains[best]), best + 1) if gains[best] > 1e-9 else (0.0, 0)


def _line_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values, per bin, of a shallow tree on one feature."""
    _, at = _cut(g, h) if depth else (0, 0)
    if not at:
        return np.full(len(g), g.sum() / (h.sum() + _RIDGE))
    return np.concatenate([_line_tree(g[:at], h[:at], depth - 1), _line_tree(g[at:], h[at:], depth - 1)])


def _grid_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts one feature of a pair and then the other on both sides, and what it gains."""
    best = (0.0, np.zeros_like(g))
    for flip in (False, True):
        a, b = (g.T, h.T) if flip else (g, h)
        for at in range(1, len(a)):
            gain, out = -_gain(a.sum(), b.sum()), np.zeros_like(a)
            for side in (slice(0, at), slice(at, None)):
                line_g, line_h = a[side].sum(0), b[side].sum(0)
                more, _ = _cut(line_g, line_h)
                gain += _gain(line_g.sum(), line_h.sum()) + more
                out[side] = _line_tree(line_g, line_h, 1)
            if gain > best[0]:
                best = float(gain), out.T if flip else out
    return best


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 6):
    """Learn a model from rows of features and labels 0 or 1.

    Without rows the model answers one half, and with rows of one label alone a
    chance near that label, for any input.
    """
    labels = labels.astype(float)
    edges = [_edges(rows[:, i], BINS) for i in range(rows.shape[1])]
    pair_edges = [_edges(rows[:, i], PAIR_BINS) for i in range(rows.shape[1])]
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, pair_edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = [_binned(e, rows[:, i]) for i, e in enumerate(edges)]
    total = np.full(len(rows), model.start)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            p = _chance(total)
            step = rate * _line_tree(*(np.bincount(bins[i], w, len(table)) for w in (labels - p, p * (1 - p))))
            table += step
            total += step[bins[i]]

    coarse = [_binned(e, rows[:, i]) for i, e in enumerate(pair_edges)]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        p, shape = _chance(total), (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)
        cell = coarse[i] * shape[1] + coarse[j]
        return _grid_tree(
            *(np.bincount(cell, w, shape[0] * shape[1]).reshape(shape) for w in (labels - p, p * (1 - p)))
        )

    ranked = sorted(combinations(range(rows.shape[1]), 2), key=lambda ij: -grid(*ij)[0])
    for i, j in ranked[:n_pairs]:
        model.pairs[i, j] = np.zeros((len(pair_edges[i]) + 1, len(pair_edges[j]) + 1))
    for _ in range(rounds // 5):
        for (i, j), table in model.pairs.items():
            step = rate * grid(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model
