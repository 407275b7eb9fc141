"""A generalized additive model with pairwise interactions (Lou et al., 2013).

The log odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
The tables are trained by cyclic boosting: each in turn is updated with a shallow tree, fitted to
a histogram of the current residuals and scaled by the learning rate.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16
LEARNING_RATE = 0.05
# L2 regularization added to each leaf's Hessian sum; shrinks leaves with few examples.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature in ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: list[np.ndarray]
    ) -> "Term":
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(axis_edges) + 1 for axis_edges in edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        axes = zip(self.edges, values[:, self.features].T)
        return np.ravel_multi_index(
            [np.searchsorted(*axis) for axis in axes], self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are an intercept plus a sum of terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, num_rounds: int = 60, pairs: int = 8
) -> AdditiveModel:
    """Fit the main effects, then the top ``pairs`` interactions ranked by gain on the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(labels) == 0:
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    feature_edges, pair_edges = (
        [_compute_bin_edges(column, num_bins) for column in values.T]
        for num_bins in (FEATURE_BINS, PAIR_BINS)
    )
    main_effects = [
        Term.blank((feature,), feature_edges) for feature in range(len(feature_edges))
    ]
    _boost(main_effects, values, labels, log_odds, num_rounds)

    grad_stats = _residuals_and_hessians(labels, log_odds)
    candidates = [
        Term.blank(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    candidates.sort(
        key=lambda term: -_fit_pair_tree(
            _histogram(term, term.cells(values), grad_stats)
        )[1]
    )
    _boost(candidates[:pairs], values, labels, log_odds, num_rounds // 2)
    return AdditiveModel(intercept, main_effects + candidates[:pairs])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, 3 * num_bins // 4), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)[:-1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            histogram = _histogram(
                term, cells, _residuals_and_hessians(labels, log_odds)
            )
            tree = (
                _fit_feature_tree(histogram, 2)
                if term.table.ndim == 1
                else _fit_pair_tree(histogram)[0]
            )
            term.table[...] += LEARNING_RATE * tree
            log_odds += LEARNING_RATE * tree.take(cells)


def _residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual and log loss Hessian for each example."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    term: Term, cells: np.ndarray, grad_stats: tuple[np.ndarray, ...]
) -> np.ndarray:
    sums = [np.bincount(cells, weights, term.table.size) for weights in grad_stats]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + LEAF_PENALTY)


def _fit_feature_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Greedily fit a tree of the given depth on one feature and return each bin's leaf value."""
    total = histogram.sum(axis=1, keepdims=True)
    if depth == 0 or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], _leaf_value(total))
    left = histogram.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(
        sum(child[0] * _leaf_value(child) for child in (left, total - left))
    )
    return np.concatenate(
        [
            _fit_feature_tree(child, depth - 1)
            for child in np.split(histogram, [split], 1)
        ]
    )


def _fit_pair_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split per feature and return its per-cell leaf values and gain."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    gains = sum(quadrant[0] * _leaf_value(quadrant) for quadrant in quadrants)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    leaves = np.array(
        [_leaf_value(quadrant[:, split_row, split_col]) for quadrant in quadrants]
    )
    rows, columns = np.indices(gains.shape)
    return leaves[2 * (rows > split_row) + (columns > split_col)], gains.max()
