"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds is a sum of lookup table entries: one per binned feature and one per selected
feature pair. The tables are interpretable, and scoring takes only a few array lookups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

BINS = 256
PAIR_BINS = 32
NUM_INTERACTIONS = 6
BOOSTING_ROUNDS = 100
PAIR_BOOSTING_ROUNDS = 30
LEARNING_RATE = 0.05
TREE_DEPTH = 2
# Added to each leaf's Hessian (`curvature`) to shrink the updates of leaves with few samples.
L2_REGULARIZATION = 1.0

# Feature indices: one for a main effect, two for an interaction.
Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier with bin `edges` per feature and a log-odds lookup table per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]
    training_rows: int

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, pairs: int = NUM_INTERACTIONS
    ) -> Self:
        """Fit main effects by boosting, then the interactions that best explain the residuals.

        With no training rows, the model always predicts 0.5.
        """
        intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        model = cls([*map(_bin_edges, features.T)], float(intercept), {}, len(labels))
        bins = model._bins(features)
        log_odds = np.full(len(labels), intercept)
        main_effects = [(feature,) for feature in range(features.shape[1])]
        model._boost(main_effects, _fit_tree, BOOSTING_ROUNDS, bins, labels, log_odds)

        def score_pair(pair: Term) -> float:
            return _find_best_pair_split(
                *_build_histograms(pair, model._cells(pair, bins), labels, log_odds)
            )[0]

        ranked_pairs = sorted(
            combinations(range(features.shape[1]), 2), key=score_pair, reverse=True
        )
        model._boost(
            ranked_pairs[:pairs],
            _fit_pair_tree,
            PAIR_BOOSTING_ROUNDS,
            bins,
            labels,
            log_odds,
        )
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(self._cells(term, bins))
        return _sigmoid(log_odds)

    def _boost(
        self,
        terms: Sequence[Term],
        fit_tree: Callable[[np.ndarray, np.ndarray], np.ndarray],
        num_rounds: int,
        bins: list[np.ndarray],
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Run cyclic boosting with shallow trees, updating the tables and `log_odds` in place."""
        cells = {term: self._cells(term, bins) for term in terms}
        for _ in range(num_rounds):
            for term in terms:
                update = LEARNING_RATE * fit_tree(
                    *_build_histograms(term, cells[term], labels, log_odds)
                )
                self.tables[term] = self.tables.get(term, 0) + update
                log_odds += update.take(cells[term])

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return list(map(np.searchsorted, self.edges, features.T))

    def _cells(self, term: Term, bins: list[np.ndarray]) -> np.ndarray:
        """Return each row's index into the term's flattened lookup table."""
        if len(term) == 1:
            return bins[term[0]]
        row, column = (
            bins[feature] * PAIR_BINS // (len(self.edges[feature]) + 1)
            for feature in term
        )
        return row * PAIR_BINS + column


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute approximate quantile bin edges, each midway between adjacent distinct values."""
    sorted_values = np.sort(values)
    splits = np.flatnonzero(np.diff(sorted_values))
    if len(splits) >= BINS:
        quantile_indices = np.searchsorted(
            splits, np.arange(1, BINS) * len(sorted_values) // BINS
        )
        splits = splits[np.unique(np.minimum(quantile_indices, len(splits) - 1))]
    return (sorted_values[splits] + sorted_values[splits + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood gradient (slope) and negative Hessian (curvature) per table cell."""
    shape = (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)
    probability = _sigmoid(log_odds)
    derivatives = labels - probability, probability * (1 - probability)
    return [
        np.bincount(cells, weights, np.prod(shape)).reshape(shape)
        for weights in derivatives
    ]


def _leaf_value(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return slope / (curvature + L2_REGULARIZATION)


def _split_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
    """Return the left and right sums for every split along `axis`, stacked on a new first axis."""
    left_sums = histogram.cumsum(axis)
    return np.stack([left_sums, histogram.sum(axis, keepdims=True) - left_sums])


def _fit_tree(
    slope: np.ndarray, curvature: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Fit a tree on a single feature and return the leaf value for each bin."""
    if depth == 0 or len(slope) == 1:
        return np.full(len(slope), _leaf_value(slope.sum(), curvature.sum()))
    slope_sums = _split_sums(slope, -1)
    split = (
        1
        + (slope_sums * _leaf_value(slope_sums, _split_sums(curvature, -1)))
        .sum(axis=0)[:-1]
        .argmax()
    )
    children = slice(None, split), slice(split, None)
    return np.concatenate(
        [_fit_tree(slope[child], curvature[child], depth - 1) for child in children]
    )


def _find_best_pair_split(
    slope: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell values of the best tree that splits both features once."""
    slope_sums, curvature_sums = (
        _split_sums(_split_sums(histogram, -1), -2) for histogram in (slope, curvature)
    )
    leaf_values = _leaf_value(slope_sums, curvature_sums)
    gains = (slope_sums * leaf_values).sum(axis=(0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_indices = [
        (np.arange(PAIR_BINS) > split).astype(int) for split in (row, column)
    ]
    return gains[row, column], leaf_values[:, :, row, column][np.ix_(*leaf_indices)]


def _fit_pair_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return _find_best_pair_split(slope, curvature)[1]
