"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Perfect binary trees of equal depth; node ``i`` has children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``threshold`` have shape (trees, internal nodes), and ``leaf`` has shape
    (trees, leaves). Values above the threshold go right; a node that does not split has an
    infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 per row, using a vectorized level-by-level traversal."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        row_start = np.arange(len(features))[:, None] * features.shape[1]
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            flat_idx = tree * n_internal + node
            goes_right = features.take(
                row_start + self.feature.take(flat_idx)
            ) > self.threshold.take(flat_idx)
            node = 2 * node + 1 + goes_right
        return self.base + self.leaf.take(
            tree * (n_internal + 1) + node - n_internal
        ).sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    l2: float = 1.0,
    feature_share: float = 0.5,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees to 0/1 ``labels`` using Newton steps on the logistic loss.

    Each tree subsamples a ``feature_share`` fraction of the features, so the model does not rely on
    just one of several correlated features. Single-class or empty input yields a constant model.
    """
    n_positive = int(labels.sum())
    base_margin = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    n_trees = n_trees if 0 < n_positive < len(labels) else 0
    shape = (n_trees, (1 << depth) - 1)
    model = BoostedTrees(
        base_margin,
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((n_trees, 1 << depth)),
    )
    if not n_trees:
        return model

    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features.T)], np.uint8
    )
    margins = np.full(len(labels), base_margin)
    rows = np.arange(len(labels))
    rng = np.random.default_rng(seed)
    for tree in range(n_trees):
        sampled_cols = rng.permutation(len(bins))[
            : max(1, round(feature_share * len(bins)))
        ]
        probs = sigmoid(margins)
        gradient, hessian = labels - probs, probs * (1 - probs)
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 1 << np.arange(depth):
            best_idx, split_bin = _find_best_splits(
                bins[sampled_cols], node, n_nodes, gradient, hessian, l2
            )
            feature = sampled_cols[best_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.feature[tree, level] = feature
            model.threshold[tree, level] = edges[feature, split_bin]
            node = 2 * node + (bins[feature[node], rows] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, weights, 1 << depth) for weights in (gradient, hessian)
        )
        model.leaf[tree] = learning_rate * grad_sum / (hess_sum + l2)
        margins += model.leaf[tree, node]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper edges of quantile bins, at midpoints between values; the last is infinite."""
    distinct = np.unique(values)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > _BINS:
        quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        lower_idx = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
    midpoints = (distinct[lower_idx].astype(np.float64) + distinct[lower_idx + 1]) / 2
    return np.append(midpoints, [np.inf] * (_BINS - len(lower_idx)))


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    histograms = np.empty((2, n_nodes, len(bins), _BINS))
    for feature, column in enumerate(bins):
        flat_idx = node * _BINS + column
        for histogram, weights in zip(histograms, (gradient, hessian)):
            histogram[:, feature] = np.bincount(
                flat_idx, weights, n_nodes * _BINS
            ).reshape(-1, _BINS)
    grad_left, hess_left = histograms.cumsum(axis=3)
    grad_sum = grad_left[..., -1:]
    hess_sum = hess_left[..., -1:]
    gain = grad_left**2 / (hess_left + l2) + (grad_sum - grad_left) ** 2 / (
        hess_sum - hess_left + l2
    )
    gain = (gain - grad_sum**2 / (hess_sum + l2)).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, _BINS - 1)
