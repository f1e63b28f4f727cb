"""Histogram-based gradient-boosted trees for binary classification, stored and evaluated as flat arrays."""

from dataclasses import dataclass

import numpy as np

from tallymill.llm.logistic import logit, sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``prior`` is the prior probability of the positive class, weighted as one sample."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 5
    min_gain: float = 0.5
    prior: float = 0.9


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities. Traversal is vectorized over samples and trees, one level at a time."""
        num_trees, num_splits = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.bias + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Minimize the logistic loss with Newton steps, growing each tree level by level from binned features."""
    num_splits = 2**config.depth - 1
    positive_rate = (labels.sum() + config.prior) / (len(labels) + 1)
    ensemble = TreeEnsemble(
        np.zeros((config.trees, num_splits), np.intp),
        np.full((config.trees, num_splits), np.inf),
        np.zeros((config.trees, num_splits + 1)),
        float(logit(positive_rate)),
    )
    edges = np.array([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(upper, column)
            for upper, column in zip(edges, samples.T, strict=True)
        ]
    )
    logits = np.full(len(labels), ensemble.bias)
    sample_ids = np.arange(len(labels))
    for tree in range(config.trees):
        probabilities = sigmoid(logits)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in (2**level for level in range(config.depth)):
            features, split_bins = _best_splits(
                binned, nodes, num_nodes, gradients, hessians, config
            )
            ensemble.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            ensemble.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_ids] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, num_splits + 1)
            for weights in (gradients, hessians)
        )
        ensemble.leaves[tree] = (
            -config.learning_rate * grad_sum / (hess_sum + config.l2)
        )
        logits += ensemble.leaves[tree, nodes]
    return ensemble


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between values, with roughly equal distinct value counts per bin."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= num_bins:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, num_bins - 1).round().astype(np.intp)
        ]
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    histogram_indices = binned + nodes * config.bins

    def sum_left_and_right(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.array(
            [
                np.bincount(indices, weights, num_nodes * config.bins)
                for indices in histogram_indices
            ]
        )
        left = (
            histograms.reshape(-1, num_nodes, config.bins).swapaxes(0, 1).cumsum(axis=2)
        )
        return left, left[:, :, -1:] - left

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.l2)

    grad_sums, hess_sums, counts = map(sum_left_and_right, (gradients, hessians, None))
    gains = sum(map(score_leaf, grad_sums, hess_sums)) - score_leaf(
        sum(grad_sums), sum(hess_sums)
    )
    gains = np.where(np.minimum(*counts) >= config.min_leaf_rows, gains, 0).reshape(
        num_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(
        gains.max(axis=1) > config.min_gain, split_bins, config.bins - 1
    )
