"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits are found using per-node histograms of binned features (Ke et al., "LightGBM", 2017). Every tree is
complete, so node ``n`` has children ``2n + 1`` and ``2n + 2``, and traversal is vectorized over rows and trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Ensemble of per-tree split ``features``, ``thresholds`` and ``leaves``. Values above a threshold go right."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        trees = np.arange(len(self.features))
        n_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> GradientBoostedTrees:
    """Fit trees to 0/1 labels using Newton steps on the logistic loss. With no rows, the model always predicts 0.5."""
    n_splits = 2**depth - 1
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = GradientBoostedTrees(
        prior,
        np.zeros((n_trees, n_splits), np.intp),
        np.zeros((n_trees, n_splits)),
        np.zeros((n_trees, n_splits + 1)),
    )
    if not len(rows):
        return model
    edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, rows.T)
        ]
    )
    margins = np.full(len(rows), prior)
    rng = np.random.default_rng(seed)
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[
            : max(round(_FEATURE_FRACTION * len(bins)), 2)
        ]
        row_nodes = np.zeros(len(rows), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            best_idx, split_bins = _find_best_splits(
                bins[sampled_features], row_nodes, n_nodes, gradients, hessians
            )
            features = sampled_features[best_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                features,
                edges[features, split_bins],
            )
            row_nodes = 2 * row_nodes + (
                bins[features[row_nodes], np.arange(len(rows))] > split_bins[row_nodes]
            )
        leaf_grad, leaf_hess = (
            np.bincount(row_nodes, values, n_splits + 1)
            for values in (gradients, hessians)
        )
        model.leaves[tree] = (
            -learning_rate * leaf_grad / (leaf_hess + _L2_REGULARIZATION)
        )
        margins += model.leaves[tree, row_nodes]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between adjacent distinct values. The last edge is infinite.

    Half of the edges come from quantiles. The rest are evenly spaced, so that a gap between two classes
    gets an edge even when few values lie near it.
    """
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.linspace(0, 1, _NUM_BINS // 2), method="lower")
    upper = np.searchsorted(
        distinct,
        np.append(quantiles, np.linspace(*quantiles[[0, -1]], _NUM_BINS // 2)),
        "right",
    )
    return np.sort((distinct[upper - 1] + distinct[upper]) / 2)


def _find_best_splits(
    bins: np.ndarray,
    row_nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as a feature index and the left child's last bin."""
    flat_bins = row_nodes * _NUM_BINS + bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, n_nodes * _NUM_BINS).reshape(n_nodes, _NUM_BINS)
            for idx in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    gains = left_grad**2 / (left_hess + _L2_REGULARIZATION)
    gains += (left_grad[..., -1:] - left_grad) ** 2 / (
        left_hess[..., -1:] - left_hess + _L2_REGULARIZATION
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)
