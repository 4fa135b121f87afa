"""Gradient-boosted decision trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Trees flattened into per-node arrays. Leaves point to themselves, so all rows can be traversed in lockstep."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(features))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 3,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.5,
    feature_fraction: float = 0.35,
) -> Forest:
    """Fit boosted trees to 0/1 labels using Newton steps on the L2-regularized logistic loss.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in those with -1.
    Each tree samples ``feature_fraction`` of the features with a fixed seed, so that a small training set does not
    overfit to a single feature. With no training rows, every predicted probability is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(constraints), l2_penalty, learning_rate)
    sorted_rows = np.argsort(features.T, kind="stable")
    margins = np.full(len(labels), bias)
    roots = []
    for seed in range(num_trees):
        builder.usable = np.random.default_rng(seed).permutation(
            len(constraints)
        ) < feature_fraction * len(constraints)
        predicted = _sigmoid(margins)
        builder.residuals, builder.weights = labels - predicted, predicted * (
            1 - predicted
        )
        roots.append(builder.grow(sorted_rows, max_depth, -np.inf, np.inf))
        margins += builder.steps
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), max_depth, bias)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


class _Split(NamedTuple):
    feature: int
    threshold: float
    middle: float


class _TreeBuilder:
    """Builds trees in a shared node list. ``steps`` holds the latest tree's contribution to each row's margin."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        l2_penalty: float,
        learning_rate: float,
    ):
        self.columns = np.ascontiguousarray(features.T)
        self.directions = constraints
        self.shrinkage = l2_penalty
        self.learning_rate = learning_rate
        self.residuals, self.weights, self.steps = np.zeros((3, len(features)))
        self.usable = np.ones(len(constraints), bool)
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def grow(self, sorted_rows: np.ndarray, depth: int, low: float, high: float) -> int:
        """Grow a subtree with bounded leaf values from row indices sorted per feature, and return its root index."""
        rows, node_id = sorted_rows[0], len(self.nodes)
        value, gain = self._leaf(
            self.residuals[rows].sum(), self.weights[rows].sum(), low, high
        )
        self.steps[rows] = self.learning_rate * value
        self.nodes.append((0, 0.0, node_id, node_id, self.learning_rate * value))
        if (
            depth
            and len(rows) > 1
            and (split := self._best_split(sorted_rows, low, high, gain))
        ):
            left_mask = self.columns[split.feature][sorted_rows] <= split.threshold
            # Bound both children at the midpoint of their values so that deeper splits preserve monotonicity.
            below = (low, split.middle)
            above = (split.middle, high)
            bounds = {1: (below, above), -1: (above, below), 0: ((low, high),) * 2}[
                self.directions[split.feature]
            ]
            left, right = (
                self.grow(
                    sorted_rows[mask].reshape(len(sorted_rows), -1),
                    depth - 1,
                    *child_bounds,
                )
                for mask, child_bounds in zip((left_mask, ~left_mask), bounds)
            )
            self.nodes[node_id] = (split.feature, split.threshold, left, right, 0.0)
        return node_id

    def _leaf(self, residual_sum, hessian_sum, low: float, high: float):
        """Return the optimal leaf value within the bounds and its gain (loss reduction)."""
        value = np.clip(residual_sum / (hessian_sum + self.shrinkage), low, high)
        return value, value * (
            2 * residual_sum - value * (hessian_sum + self.shrinkage)
        )

    def _best_split(
        self, sorted_rows: np.ndarray, low: float, high: float, parent_gain: float
    ) -> _Split | None:
        values = np.take_along_axis(self.columns, sorted_rows, axis=1)
        prefix_sums = [
            stats[sorted_rows].cumsum(axis=1)
            for stats in (self.residuals, self.weights)
        ]
        left, left_gain = self._leaf(*(sums[:, :-1] for sums in prefix_sums), low, high)
        right, right_gain = self._leaf(
            *(sums[:, -1:] - sums[:, :-1] for sums in prefix_sums), low, high
        )
        is_valid = (values[:, :-1] < values[:, 1:]) & (
            self.directions[:, None] * (right - left) >= 0
        )
        gains = np.where(
            is_valid & self.usable[:, None], left_gain + right_gain - parent_gain, 0
        )
        best = feature, position = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < 1e-6:
            return None
        return _Split(
            int(feature),
            values[feature, position : position + 2].mean(),
            (left[best] + right[best]) / 2,
        )
