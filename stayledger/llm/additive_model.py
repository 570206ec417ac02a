"""A logistic additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Shallow trees are boosted round-robin on single features, and then on the feature pairs that best explain the
residuals. The trees of each term are summed into one lookup table, so a score is an interpretable sum of table entries.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np

Term = tuple[int, ...]

_NUM_BINS = 64
_NUM_PAIR_BINS = 16
# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
_L2_PENALTY = 2.0


class AdditiveModel(NamedTuple):
    """``edges`` holds each feature's bin edges. ``tables`` holds log odds by bin, per feature or feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(_get_cell_indices(bins, term))
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    n_rounds: int = 40,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit the model to binary ``labels``, one per row of ``features``. With no rows, it always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [], {})
    edges = [_compute_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def build_histograms(term: Term) -> np.ndarray:
        """Sum the gradient and negative Hessian of the log likelihood per cell of the term's table."""
        shape = (_NUM_BINS,) if len(term) == 1 else (_NUM_PAIR_BINS, _NUM_PAIR_BINS)
        cells = _get_cell_indices(bins, term)
        probs = _logistic(log_odds)
        sums = [
            np.bincount(cells, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *shape))

    def boost(terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]) -> None:
        for term in terms * n_rounds:
            update = learning_rate * fit_tree(build_histograms(term))
            tables[term] = tables.get(term, 0) + update
            log_odds[:] += update.take(_get_cell_indices(bins, term))

    boost([(feature,) for feature in range(len(edges))], _fit_interval_tree)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -_quadrant_gains(build_histograms(pair)).max(),
    )
    boost(ranked_pairs[:pairs], _fit_quadrant_tree)
    return AdditiveModel(intercept, edges, tables)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Place half the edges at quantiles and half at midpoints of the widest gaps, where classes tend to separate."""
    quantiles = np.quantile(column, np.linspace(0, 1, _NUM_BINS // 2 + 1)[1:-1])
    values = np.unique(
        np.quantile(column, np.linspace(0, 1, 4 * _NUM_BINS), method="nearest")
    )
    widest_gaps = np.argsort(-np.diff(values), kind="stable")[: _NUM_BINS // 2]
    return np.union1d(quantiles, (values[widest_gaps] + values[widest_gaps + 1]) / 2)


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, features[:, feature])
        for feature, bin_edges in enumerate(edges)
    ]


def _get_cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row, column = (bins[feature] * _NUM_PAIR_BINS // _NUM_BINS for feature in term)
    return row * _NUM_PAIR_BINS + column


def _fit_interval_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.full(sums.shape[1], _leaf_value(total))
    left = sums.cumsum(axis=1)[:, :-1]
    split = np.argmax(_gain(left) + _gain(total - left)) + 1
    return np.concatenate(
        [_fit_interval_tree(child, depth - 1) for child in np.hsplit(sums, [split])]
    )


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return, for each cell, the total gain of the four leaves formed by splitting both features just after it."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    values = np.zeros(sums.shape[1:])
    row, column = np.unravel_index(_quadrant_gains(sums).argmax(), values.shape)
    for rows in slice(row + 1), slice(row + 1, None):
        for columns in slice(column + 1), slice(column + 1, None):
            values[rows, columns] = _leaf_value(sums[:, rows, columns].sum(axis=(1, 2)))
    return values


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
