"""Logistic regression learned one example at a time by the FTRL-proximal method.

Examples are sets of hashed features.  Every feature has a learning rate of its own,
which falls with the gradients it has seen, so that rare features still learn when
common ones have settled.  The L1 term keeps a weight at zero until the evidence for
it is strong, which leaves a short list of weights to send to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def chance(log_odds: np.ndarray) -> np.ndarray:
    """Log-odds as a chance between 0 and 1."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass
class SparseWeights:
    """The features whose weight is not zero, in ascending order, their weights, and the weight of every text."""

    features: np.ndarray
    weights: np.ndarray
    start: float

    def score(self, features: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Chance of label 1 for each of ``n_rows`` sets; ``rows`` names the set that a feature is in.

        A feature that a set holds several times counts once.
        """
        at = np.searchsorted(self.features, features)
        at[at == len(self.features)] = 0
        known = np.flatnonzero(self.features[at] == features) if len(self.features) else at[:0]
        pairs = np.unique(rows[known] * len(self.features) + at[known])
        row, which = np.divmod(pairs, max(1, len(self.features)))
        return chance(self.start + np.bincount(row, self.weights[which], n_rows))


@dataclass
class FtrlLearner:
    """Settings of the learner: learning rate ``alpha``, its delay ``beta``, and both penalties."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 1.0
    rounds: int = 4

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(self, sets: list[np.ndarray], labels: np.ndarray, size: int) -> SparseWeights:
        """Learn from sets of distinct features below ``size`` and their labels 0 or 1, in the order given.

        Without examples every text gets one half; with one label alone, a chance near it.
        """
        mean = (float(np.sum(labels)) + 0.5) / (len(labels) + 1)
        # The common part starts from the share of ones and is learned without penalty.
        first = np.log(mean / (1 - mean))
        z, n, start, start_n = np.zeros(size), np.zeros(size), first, 0.0
        for _ in range(self.rounds):
            for one, label in zip(sets, labels):
                z_one, n_one = z[one], n[one]
                w = self._weights(z_one, n_one)
                gradient = float(chance(start + w.sum())) - label
                squared = gradient * gradient
                z[one] = z_one + gradient - (np.sqrt(n_one + squared) - np.sqrt(n_one)) / self.alpha * w
                n[one] = n_one + squared
                start_n += squared
                start -= self.alpha * gradient / (self.beta + np.sqrt(start_n))
        weights = self._weights(z, n)
        kept = np.flatnonzero(weights)
        return SparseWeights(kept, weights[kept], float(start))
