"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    """Gradient boosting hyperparameters."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    bins: int = 64
    """Number of quantile bins per feature used to find splits."""
    ridge: float = 1.0
    """L2 regularization added to each leaf's Hessian sum, which shrinks small leaves towards zero."""


class Forest(NamedTuple):
    """A tree ensemble stored as node arrays with one row per tree.

    Trees are complete, so the children of node ``n`` are ``2n + 1`` and ``2n + 2``. A node that doesn't
    split has an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds with a level-by-level traversal, vectorized over all rows and trees."""
        tree = np.arange(len(self.value))
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), len(tree)), np.intp)
        for _ in range(self.value.shape[1].bit_length() - 1):
            node = (
                2 * node
                + 1
                + (features[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return self.base + self.value[tree, node].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        return _logistic(self.log_odds(features))


class _Split(NamedTuple):
    feature: int
    bin: int
    left: float
    right: float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    params: BoostingParams,
) -> Forest:
    """Fit the ensemble by minimizing logistic loss with Newton boosting.

    The log-odds are non-decreasing in features with constraint 1 and non-increasing in those with -1.
    """
    shape = params.trees, 2 ** (params.depth + 1) - 1
    base = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    forest = Forest(
        base, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )
    if not len(labels):
        return forest
    bin_edges = np.quantile(features, np.arange(1, params.bins) / params.bins, axis=0).T
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    log_odds = np.full(len(labels), base)
    for tree in range(params.trees):
        predicted = _logistic(log_odds)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        stack = [
            (
                0,
                np.arange(len(labels)),
                -gradient.sum() / (hessian.sum() + params.ridge),
                -np.inf,
                np.inf,
            )
        ]
        while stack:
            node, rows, value, lower, upper = stack.pop()
            if 2 * node + 1 >= shape[1]:
                forest.value[tree, node] = params.learning_rate * value
                log_odds[rows] += params.learning_rate * value
                continue
            bounds = lower, upper
            split = _best_split(
                binned[rows],
                gradient[rows],
                hessian[rows],
                constraints,
                value,
                bounds,
                params,
            )
            if split is None:
                stack.append((2 * node + 1, rows, value, *bounds))
                continue
            column, right_mask = (
                features[rows, split.feature],
                binned[rows, split.feature] > split.bin,
            )
            forest.feature[tree, node] = split.feature
            forest.threshold[tree, node] = (
                column[~right_mask].max() + column[right_mask].min()
            ) / 2
            # To preserve monotonicity, bound both subtrees of a constrained split at the midpoint.
            midpoint = (split.left + split.right) / 2
            low, high = (lower, midpoint), (midpoint, upper)
            left_bounds, right_bounds = {
                1: (low, high),
                0: (bounds, bounds),
                -1: (high, low),
            }[constraints[split.feature]]
            stack.append((2 * node + 1, rows[~right_mask], split.left, *left_bounds))
            stack.append((2 * node + 2, rows[right_mask], split.right, *right_bounds))
    return forest


def _best_split(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    parent_value: float,
    bounds: tuple[float, float],
    params: BoostingParams,
) -> _Split | None:
    """Find the valid split with the highest gain using per-feature histograms."""

    def left_right_sums(weights: np.ndarray | None) -> np.ndarray:
        left_sums = np.array(
            [np.bincount(column, weights, params.bins) for column in binned.T]
        ).cumsum(axis=1)
        return np.array([left_sums, left_sums[:, -1:] - left_sums])

    gradient_sums = left_right_sums(gradient)
    hessian_sums = left_right_sums(hessian) + params.ridge
    child_values = np.clip(-gradient_sums / hessian_sums, *bounds)
    parent_loss = (
        parent_value * gradient.sum()
        + parent_value**2 * (hessian.sum() + params.ridge) / 2
    )
    gain = parent_loss - (
        child_values * gradient_sums + child_values**2 * hessian_sums / 2
    ).sum(axis=0)
    is_valid = left_right_sums(None).all(axis=0) & (
        constraints[:, None] * (child_values[1] - child_values[0]) >= 0
    )
    gain[~is_valid] = 0
    feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
    return (
        _Split(feature, split_bin, *child_values[:, feature, split_bin])
        if gain[feature, split_bin] > 0
        else None
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
