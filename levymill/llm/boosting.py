"""Gradient-boosted trees that are fitted on a small sample and applied as a Spark expression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from levymill.llm.arrays import typed_literal

_TREES = "array<struct<feature: array<int>, above: array<int>, leaf: array<double>>>"
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees stored in heap order.

    Node ``n`` branches right, to ``2n + 2``, if its feature exceeds the ``above`` threshold.
    """

    trees: list[dict[str, list]]
    depth: int

    def margin(self, features: Column) -> Column:
        """Return the log-odds for an array column of integer features."""

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_right = features[tree["feature"][node]] > tree["above"][node]
                return 2 * node + 1 + goes_right.cast("int")

            node = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
            return acc + tree["leaf"][node - (2**self.depth - 1)]

        return F.aggregate(
            typed_literal(self.trees, _TREES), F.lit(0.0), add_leaf_value
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a matrix; the NumPy equivalent of ``margin``."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), int)
            for _ in range(self.depth):
                feature_values = features[rows, np.take(tree["feature"], nodes)]
                nodes = 2 * nodes + 1 + (feature_values > np.take(tree["above"], nodes))
            total += np.take(tree["leaf"], nodes - (2**self.depth - 1))
        return total


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node of one tree level."""
    n_features = features.shape[1]
    n_values = features.max() + 1
    bins = (
        (nodes[:, None] * n_features + np.arange(n_features)) * n_values + features
    ).ravel()

    def sum_by_side(weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            bins, np.repeat(weights, n_features), n_nodes * n_features * n_values
        )
        left = sums.reshape(n_nodes, n_features, n_values).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    gains = (sum_by_side(residuals) ** 2 / (sum_by_side(hessians) + _L2_PENALTY)).sum(
        axis=0
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), n_values)


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting with logistic loss, on small non-negative integer features.

    Each row represents ``totals`` examples with the same features, ``positives`` of them positive.
    """
    margins = np.zeros(len(features))
    rows = np.arange(len(features))
    trees = []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = positives - totals * probs, totals * probs * (1 - probs)
        nodes, tree = np.zeros(len(features), int), {"feature": [], "above": []}
        for level in range(depth):
            feature, threshold = _find_best_splits(
                features, nodes, 2**level, residuals, hessians
            )
            tree["feature"] += feature.tolist()
            tree["above"] += threshold.tolist()
            nodes = 2 * nodes + (features[rows, feature[nodes]] > threshold[nodes])
        residual_sum, hessian_sum = (
            np.bincount(nodes, w, 2**depth) for w in (residuals, hessians)
        )
        leaf_values = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += leaf_values[nodes]
        trees.append({**tree, "leaf": leaf_values.tolist()})
    return BoostedTrees(trees, depth)


def fit_calibration(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept in log-odds."""
    n_positive = positives.sum()
    n_negative = (totals - positives).sum()
    positive_target = (n_positive + 1) / (n_positive + 2)
    negative_target = 1 / (n_negative + 2)
    targets = positives * positive_target + (totals - positives) * negative_target
    design = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coef)
        hessian = (design.T * totals * probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coef += np.linalg.solve(hessian, design.T @ (targets - totals * probs))
    return float(coef[0]), float(coef[1])
