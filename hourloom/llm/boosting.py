"""Gradient-boosted decision trees for binary classification, fitted on a bounded sample.

Trees are complete and stored as arrays, which allows vectorized batch prediction and rule
extraction. Node i has children 2i + 1 and 2i + 2, and a row goes right if its feature exceeds the
threshold. An unsplit node has an infinite threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3
_BATCH_ROWS = 8192

# A split condition: (feature index, whether the value must exceed the threshold, threshold).
Condition = tuple[int, bool, float]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, with Laplace (add-one) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


@dataclass(frozen=True)
class Tree:
    """A decision tree with a feature and threshold per internal node and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = np.zeros(len(rows), np.intp)
        for _ in range(len(self.features).bit_length()):
            goes_right = flat_values.take(
                row_offsets + self.features.take(nodes)
            ) > self.thresholds.take(nodes)
            nodes += nodes + 1 + goes_right
        return self.values.take(nodes - len(self.features))

    def paths(self, node: int = 0, path: tuple = ()) -> Iterator[tuple[Condition, ...]]:
        """Yield the split conditions on the path to each descendant of `node`."""
        if node < len(self.features) and np.isfinite(self.thresholds[node]):
            for goes_right in (False, True):
                child_path = (
                    *path,
                    (
                        int(self.features[node]),
                        goes_right,
                        float(self.thresholds[node]),
                    ),
                )
                yield child_path
                yield from self.paths(2 * node + 1 + goes_right, child_path)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose predictions are added to `base` to give the log-odds of label 1."""

    base: float
    trees: list[Tree]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        scores = np.full(len(rows), self.base)
        for start in range(0, len(rows), _BATCH_ROWS):
            batch = np.ascontiguousarray(rows[start : start + _BATCH_ROWS])
            for tree in self.trees:
                scores[start : start + _BATCH_ROWS] += tree.predict(batch)
        return scores


def _bin_values(values: np.ndarray) -> np.ndarray:
    """Return each value's bin index, with bin edges at quantiles and before the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.linspace(0, 1, _BINS * 3 // 4), method="lower")
    gap_edges = distinct[np.argsort(-np.diff(distinct))[: _BINS // 4]]
    return np.searchsorted(np.union1d(quantiles, gap_edges), values).astype(np.uint8)


def _find_best_splits(
    histogram_indices: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    n_nodes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    cum_grad, cum_hess = (
        np.array(
            [
                np.bincount(indices, weights, n_nodes * _BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(-1, n_nodes, _BINS)
        .cumsum(axis=2)
        for weights in (gradients, hessians)
    )
    left_scores = cum_grad**2 / (cum_hess + _L2_PENALTY)
    right_scores = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2_PENALTY
    )
    gains = (
        (left_scores + right_scores - left_scores[..., -1:])
        .swapaxes(0, 1)
        .reshape(n_nodes, -1)
    )
    split_features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
    return split_features, np.where(gains.max(axis=1) < _MIN_GAIN, _BINS, split_bins)


def _grow_tree(
    rows: np.ndarray,
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level. Each threshold is the midpoint of the values it separates."""
    nodes, row_indices, features, thresholds = (
        np.zeros(len(rows), np.intp),
        np.arange(len(rows)),
        [],
        [],
    )
    for n_nodes in (1 << level for level in range(depth)):
        split_features, split_bins = _find_best_splits(
            bins + nodes * _BINS, gradients, hessians, n_nodes
        )
        values = rows[row_indices, split_features[nodes]]
        goes_right = bins[split_features[nodes], row_indices] > split_bins[nodes]
        left_max = np.full(n_nodes, values.min(initial=0))
        right_min = np.full(n_nodes, np.inf, rows.dtype)
        np.maximum.at(left_max, nodes[~goes_right], values[~goes_right])
        np.minimum.at(right_min, nodes[goes_right], values[goes_right])
        features.append(split_features)
        thresholds.append((left_max + right_min) / 2)
        nodes = 2 * nodes + goes_right
    leaf_grad, leaf_hess = (
        np.bincount(nodes, weights, 1 << depth) for weights in (gradients, hessians)
    )
    return Tree(
        np.concatenate(features),
        np.concatenate(thresholds),
        -leaf_grad / (leaf_hess + _L2_PENALTY),
    )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    rate: float,
    rows_per_tree: int = 12_000,
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. No trees are fitted if a class is missing.

    Each tree uses half of the features and about `rows_per_tree` rows, sampled by gradient
    magnitude and weighted by inverse sampling probability. Training is deterministic.
    """
    forest = Forest(prior_log_odds(labels), [])
    if labels.all() or not labels.any():
        return forest
    rng, rows = np.random.default_rng(0), np.ascontiguousarray(rows)
    bins = np.array([_bin_values(column) for column in rows.T])
    log_odds = np.full(len(rows), forest.base)
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        importance = np.abs(gradients) + np.abs(gradients).mean() / 2
        sampling_probs = np.minimum(1, rows_per_tree * importance / importance.sum())
        row_indices = np.flatnonzero(rng.random(len(rows)) < sampling_probs)
        feature_indices = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        subsample = (
            rows[row_indices][:, feature_indices],
            bins[np.ix_(feature_indices, row_indices)],
        )
        tree = _grow_tree(
            *subsample,
            (gradients / sampling_probs)[row_indices],
            (hessians / sampling_probs)[row_indices],
            depth,
        )
        forest.trees.append(
            Tree(feature_indices[tree.features], tree.thresholds, rate * tree.values)
        )
        log_odds += forest.trees[-1].predict(rows)
    return forest
