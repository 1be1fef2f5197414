"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for model size, learning rate and regularisation."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 255
    least_leaf_rows: int = 3
    l2_penalty: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that do not split.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, traversing all trees for all samples one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. Labels are in [0, 1]. With no samples, the model predicts 0.5."""
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = (settings.trees if len(samples) else 0, 2**settings.depth - 1)
    model = BoostedTrees(
        bias,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((shape[0], shape[1] + 1)),
    )
    bin_edges = [_compute_bin_edges(column, settings.bins) for column in samples.T]
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), bias)
    row_ids = np.arange(len(samples))
    rng = np.random.default_rng(settings.seed)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = _sigmoid(margins)
        derivatives = np.stack(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )
        candidates = rng.permutation(len(bins))[
            : int(np.ceil(settings.feature_share * len(bins)))
        ]
        nodes = np.zeros(len(samples), np.intp)
        for width in (2**level for level in range(settings.depth)):
            gains = np.stack(
                [
                    _compute_split_gains(
                        nodes, width, bins[feature], derivatives, settings
                    )
                    for feature in candidates
                ],
                1,
            )
            best_candidates, best_bins = np.divmod(
                gains.reshape(width, -1).argmax(axis=1), settings.bins
            )
            for node in np.flatnonzero(gains.max(axis=(1, 2)) > 1e-9):
                features[width - 1 + node] = candidates[best_candidates[node]]
                thresholds[width - 1 + node] = bin_edges[
                    candidates[best_candidates[node]]
                ][best_bins[node]]
            nodes = 2 * nodes + (
                samples[row_ids, features[width - 1 + nodes]]
                > thresholds[width - 1 + nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, len(leaves)) for values in derivatives
        )
        leaves[:] = (
            -settings.learning_rate
            * gradient_sums
            / (hessian_sums + settings.l2_penalty)
        )
        margins += leaves[nodes]
    return model


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than `num_bins` bin edges, each midway between a quantile and the next larger value."""
    ordered = np.sort(column)
    quantiles = (
        np.unique(ordered[np.arange(1, num_bins) * len(ordered) // num_bins])
        if len(ordered)
        else ordered
    )
    next_indices = np.searchsorted(ordered, quantiles, side="right")
    has_next = next_indices < len(ordered)
    return (quantiles[has_next] + ordered[next_indices[has_next]]) / 2


def _compute_split_gains(
    nodes: np.ndarray,
    width: int,
    bins: np.ndarray,
    derivatives: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Compute the loss reduction from splitting each of a level's `width` nodes after each bin of one feature."""
    flat_indices = nodes * settings.bins + bins
    histograms = [
        np.bincount(flat_indices, values, width * settings.bins)
        for values in (*derivatives, None)
    ]
    left = np.reshape(histograms, (3, width, settings.bins)).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_gain, right_gain, parent_gain = (
        sums[0] ** 2 / (sums[1] + settings.l2_penalty) for sums in (left, right, parent)
    )
    return np.where(
        np.minimum(left[2], right[2]) >= max(settings.least_leaf_rows, 1),
        left_gain + right_gain - parent_gain,
        0,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
