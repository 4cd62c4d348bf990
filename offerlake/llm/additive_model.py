"""Generalized additive model with pairwise interactions (GA2M) for labels between 0 and 1.

The log-odds are a sum of lookup tables: one per feature and one per selected feature pair. The
tables are trained by cyclic boosting (Lou, Caruana, Gehrke and Hooker, 2013): each round iterates
over the terms, fits a shallow tree on each term's bins and adds it to that term's table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

_NUM_BINS = 256
# Number of feature bins merged into each row or column of an interaction table.
_PAIR_COARSENING = 8
_PAIR_BINS = _NUM_BINS // _PAIR_COARSENING
_MAX_LEAVES = 3
_L2_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted model with per-feature bin ``edges`` and lookup ``tables`` keyed by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        *,
        rounds: int = 100,
        learning_rate: float = 0.05,
        pairs: int = 8,
    ) -> "AdditiveModel":
        """Fit the main effects, then the ``pairs`` interactions that best explain the residuals.

        If the training set is empty, the model predicts probability 0.5 for every input.
        """
        if not len(labels):
            return cls([], 0.0, {})
        edges = [_bin_edges(column) for column in features.T]
        bins = _bin_features(edges, features)
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        booster = _Booster(bins, labels, np.full(len(labels), intercept), learning_rate)
        main_effects = [(feature,) for feature in range(len(edges))]
        tables = booster.boost(main_effects, _fit_interval_tree, rounds)
        candidates = sorted(
            combinations(range(len(edges)), 2), key=booster.pair_gain, reverse=True
        )
        tables |= booster.boost(candidates[:pairs], _fit_quadrant_tree, rounds)
        return cls(edges, intercept, tables)

    @classmethod
    def from_lists(cls, edges: list, intercept: float, tables: list) -> "AdditiveModel":
        """Deserialize a model from the fields returned by ``as_lists``."""
        tables_by_term = {tuple(term): np.array(table) for term, table in tables}
        return cls(
            [np.array(feature_edges) for feature_edges in edges],
            intercept,
            tables_by_term,
        )

    def as_lists(self) -> dict:
        """Return the model's fields as JSON-serializable lists and numbers."""
        return {
            "edges": [feature_edges.tolist() for feature_edges in self.edges],
            "intercept": self.intercept,
            "tables": [
                [list(term), table.tolist()] for term, table in self.tables.items()
            ],
        }

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        bins = _bin_features(self.edges, features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[_cell_indices(bins, term)]
        return _sigmoid(log_odds)


@dataclass
class _Booster:
    """Boosting state: the binned training data and its current log-odds."""

    bins: list[np.ndarray]
    labels: np.ndarray
    log_odds: np.ndarray
    learning_rate: float

    def boost(
        self, terms: list[Term], fit_tree: Callable, rounds: int
    ) -> dict[Term, np.ndarray]:
        cells = {term: _cell_indices(self.bins, term) for term in terms}
        tables = {term: np.zeros(_table_size(term)) for term in terms}
        for _ in range(rounds):
            for term, table in tables.items():
                step = self.learning_rate * fit_tree(
                    self._histogram(cells[term], len(table))
                )
                table += step
                self.log_odds += step[cells[term]]
        return tables

    def pair_gain(self, pair: Term) -> float:
        histogram = self._histogram(_cell_indices(self.bins, pair), _table_size(pair))
        return float(sum(map(_gain, _quadrant_sums(histogram))).max())

    def _histogram(self, cells: np.ndarray, size: int) -> np.ndarray:
        """Sum the residuals (negative gradients) and Hessians of the log loss per cell."""
        predicted = _sigmoid(self.log_odds)
        gradient_stats = self.labels - predicted, predicted * (1 - predicted)
        return np.stack(
            [np.bincount(cells, weights, size) for weights in gradient_stats]
        )


def _fit_interval_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree with greedy splits on one feature and return the leaf value for each bin."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = [0, _NUM_BINS]
    for _ in range(_MAX_LEAVES - 1):
        gains = np.zeros(_NUM_BINS)
        for start, end in pairwise(splits):
            left = prefix_sums[:, start:end] - prefix_sums[:, [start]]
            total = prefix_sums[:, [end]] - prefix_sums[:, [start]]
            gains[start:end] = _gain(left) + _gain(total - left) - _gain(total)
        splits = sorted({*splits, int(gains.argmax())})
    return np.repeat(_leaf_value(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return each cell's leaf value."""
    quadrants = _quadrant_sums(histogram)
    row, column = divmod(int(sum(map(_gain, quadrants)).argmax()), _PAIR_BINS)
    leaf_values = np.array([_leaf_value(sums[:, row, column]) for sums in quadrants])
    bin_indices = np.arange(_PAIR_BINS)
    return leaf_values[
        2 * (bin_indices[:, None] > row) + (bin_indices > column)
    ].ravel()


def _quadrant_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Return the four quadrant sums for every candidate pair of split points."""
    prefix_sums = (
        histogram.reshape(2, _PAIR_BINS, _PAIR_BINS).cumsum(axis=1).cumsum(axis=2)
    )
    rows = prefix_sums[:, :, -1:]
    columns = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    return [
        prefix_sums,
        rows - prefix_sums,
        columns - prefix_sums,
        total - rows - columns + prefix_sums,
    ]


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges midway between quantiles, so gaps between clusters split at their midpoint."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="nearest")
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _bin_features(edges: list[np.ndarray], features: np.ndarray) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, features.T)
    ]


def _cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row, column = (bins[feature] // _PAIR_COARSENING for feature in term)
    return row * _PAIR_BINS + column


def _table_size(term: Term) -> int:
    return _NUM_BINS if len(term) == 1 else _PAIR_BINS**2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
