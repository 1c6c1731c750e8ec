"""Array-based gradient-boosted trees for binary classification with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 128
_L2 = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as one flat array per node attribute.

    A row goes to ``children[node, 1]`` if its ``feature`` exceeds ``threshold``, otherwise to
    ``children[node, 0]``. Leaves point to themselves, so traversal is vectorized over all rows
    for exactly ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            is_right = (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, is_right.view(np.uint8)]
        return _sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit trees to the logistic loss by Newton boosting. With no training rows, predict 0.5.

    A constraint of 1 makes the probability non-decreasing in that feature; -1, non-increasing.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(monotonic_constraints))
    margins = np.full(len(labels), base_margin)
    roots = []
    for _ in range(num_trees):
        probs = _sigmoid(margins)
        root, leaf_values = builder.tree(probs - labels, probs * (1 - probs), max_depth)
        margins += learning_rate * leaf_values
        roots.append(root)
    feature, threshold, children, value = map(np.array, zip(*builder.nodes))
    return Forest(
        feature,
        threshold,
        children,
        learning_rate * value,
        np.array(roots),
        max_depth,
        base_margin,
    )


class _TreeNode(NamedTuple):
    feature: int
    threshold: float
    children: tuple[int, int]
    value: float


class _TreeBuilder:
    """Builds trees on binned features, storing all nodes in a single list."""

    def __init__(self, features: np.ndarray, monotonic_constraints: np.ndarray):
        self._features = features
        self._directions = monotonic_constraints
        self._bins = np.array([_bin_values(column) for column in features.T])
        self.nodes: list[_TreeNode] = []

    def tree(
        self, gradients: np.ndarray, hessians: np.ndarray, max_depth: int
    ) -> tuple[int, np.ndarray]:
        """Fit a tree to the gradients and Hessians. Return its root and each row's leaf value."""
        values = np.zeros(len(gradients))

        def grow(
            rows: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            node_id = len(self.nodes)
            values[rows] = value = _newton_step(
                gradients[rows].sum(), hessians[rows].sum(), low, high
            )[0]
            self.nodes.append(_TreeNode(0, np.inf, (node_id, node_id), value))
            split = remaining_depth and self._best_split(
                rows, gradients[rows], hessians[rows], low, high
            )
            if split:
                feature, split_bin, midpoint = split
                is_left = self._bins[feature, rows] <= split_bin
                left = rows[is_left]
                right = rows[~is_left]
                column = self._features[:, feature]
                # For constrained splits, bound both subtrees at the midpoint to stay monotonic.
                bounds = {
                    0: [(low, high), (low, high)],
                    1: [(low, midpoint), (midpoint, high)],
                    -1: [(midpoint, high), (low, midpoint)],
                }[self._directions[feature]]
                children = grow(left, remaining_depth - 1, *bounds[0]), grow(
                    right, remaining_depth - 1, *bounds[1]
                )
                threshold = (column[left].max() + column[right].min()) / 2
                self.nodes[node_id] = _TreeNode(feature, threshold, children, 0.0)
            return node_id

        return grow(np.arange(len(gradients)), max_depth, -np.inf, np.inf), values

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, mean of the child values), if any."""
        bins = self._bins[:, rows]

        def cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
            return np.cumsum(
                [np.bincount(row, weights, 2 * _BINS) for row in bins], axis=1
            )

        left_count = cumulative_histogram(None)
        left_grad = cumulative_histogram(gradients)
        left_hess = cumulative_histogram(hessians)
        left_value, left_gain = _newton_step(left_grad, left_hess, low, high)
        right_value, right_gain = _newton_step(
            gradients.sum() - left_grad, hessians.sum() - left_hess, low, high
        )
        gain = (
            left_gain
            + right_gain
            - _newton_step(gradients.sum(), hessians.sum(), low, high)[1]
        )
        violates_constraint = self._directions[:, None] * (right_value - left_value) < 0
        gain[violates_constraint | (left_count == 0) | (left_count == len(rows))] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > _MIN_GAIN
            else None
        )


def _newton_step(gradient, hessian, low: float, high: float):
    """Return the optimal leaf value within the bounds and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + _L2), low, high)
    return value, -value * (gradient + value * (hessian + _L2) / 2)


def _bin_values(values: np.ndarray) -> np.ndarray:
    """Return bin indexes, using quantile edges for dense ranges and equal-width edges for gaps."""
    if not len(values):
        return np.zeros(0, np.intp)
    fractions = np.linspace(0, 1, _BINS)
    edges = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
    return np.searchsorted(edges, values)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
