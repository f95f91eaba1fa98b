"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_child_weight`` is the minimum hessian sum of a child node."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2_penalty: float = 2.0
    min_child_weight: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row: the children of node ``i`` are ``2i + 1``, ``2i + 2``.

    Values above a node's threshold go right. Nodes without a split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return class 1 probabilities. Traversal is level-wise, vectorised over rows and trees."""
        num_trees, num_internal = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. With no samples, every prediction is 0.5."""
    num_internal = 2**params.depth - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal), np.int64),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
    )
    if not len(labels):
        return forest
    edges = np.stack([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(edge, column) for edge, column in zip(edges, samples.T)]
    )
    margins = np.full(len(labels), forest.bias)
    sample_ids = np.arange(len(labels))

    for tree_id in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, 2**level, gradients, hessians, params
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree_id, level_slice] = features
            forest.thresholds[tree_id, level_slice] = edges[features, split_bins]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_ids] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, x, num_internal + 1) for x in (gradients, hessians)
        )
        forest.leaves[tree_id] = (
            -params.learning_rate * grad_sums / (hess_sums + params.l2_penalty)
        )
        margins += forest.leaves[tree_id, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, each halfway to the next value. The last is infinite."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[
        (np.arange(1, num_bins + 1) * len(values) - 1) // num_bins
    ]
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_bins = params.bins
    histograms = np.empty((2, num_nodes, len(binned), num_bins))
    for feature, column in enumerate(binned):
        flat_indices = nodes * num_bins + column
        for histogram, weights in zip(histograms, (gradients, hessians)):
            histogram[:, feature] = np.bincount(
                flat_indices, weights, num_nodes * num_bins
            ).reshape(num_nodes, num_bins)
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2_penalty)

    is_valid = np.minimum(left[1], right[1]) >= params.min_child_weight
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        num_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), num_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, num_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
