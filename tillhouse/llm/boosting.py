"""Gradient-boosted trees for binary classification, small enough to score rows inside any task.

Trees are grown level-wise on histograms of the logistic loss's gradients and Hessians, as in
Chen and Guestrin, "XGBoost" (2016). Each is a complete binary tree in heap layout, rooted at 1.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0
_LEARNING_RATE = 0.3
# Subsample rows and features for each tree, so that no single feature dominates.
_ROWS_PER_TREE = 12_000
_FEATURE_FRACTION = 0.6


class BoostedTrees(NamedTuple):
    """A tree ensemble with one array row per tree. Values above a split's threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 5
    ) -> "BoostedTrees":
        rng = np.random.default_rng(0)
        edges = np.stack([_compute_bin_edges(column) for column in rows.T])
        binned = np.stack([*map(np.searchsorted, edges, rows.T)]).astype(np.uint8)
        scores, ensemble = np.zeros(len(rows)), []
        for _ in range(trees):
            sample = rng.permutation(len(rows))[:_ROWS_PER_TREE]
            cols = rng.permutation(len(edges))[
                : int(np.ceil(len(edges) * _FEATURE_FRACTION))
            ]
            probs = 1 / (1 + np.exp(-scores[sample]))
            residual = labels[sample] - probs
            hessian = probs * (1 - probs)
            features, bins, leaves = _grow_tree(
                binned[cols][:, sample], residual, hessian, depth
            )
            ensemble.append(
                (cols[features], edges[cols[features], bins], _LEARNING_RATE * leaves)
            )
            scores += _predict_tree(rows, *ensemble[-1])
        return cls(*map(np.stack, zip(*ensemble)))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(rows, *tree) for tree in zip(*self))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, chosen evenly from the midpoints between distinct values."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).astype(int)].astype(
        values.dtype
    )


def _grow_tree(
    binned: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return its split features, split bins and leaf values."""
    splits, nodes = np.zeros(1 << depth, int), np.zeros(len(residual), int)
    for width in (1 << level for level in range(depth)):
        bin_ids = nodes * _BINS + binned
        left_resid, left_hess = (
            np.stack(
                [
                    np.bincount(row, w, width * _BINS).reshape(width, -1)
                    for row in bin_ids
                ],
                1,
            ).cumsum(axis=2)
            for w in (residual, hessian)
        )
        right_resid, right_hess = (
            left[..., -1:] - left for left in (left_resid, left_hess)
        )
        gain = left_resid**2 / (left_hess + _L2_PENALTY) + right_resid**2 / (
            right_hess + _L2_PENALTY
        )
        splits[width : 2 * width] = gain.reshape(width, -1).argmax(axis=1)
        features, bins = np.divmod(splits[width + nodes], _BINS)
        nodes = 2 * nodes + (binned[features, np.arange(len(nodes))] > bins)
    leaf_resid, leaf_hess = (
        np.bincount(nodes, w, 1 << depth) for w in (residual, hessian)
    )
    return *np.divmod(splits, _BINS), leaf_resid / (leaf_hess + _L2_PENALTY)


def _predict_tree(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    nodes = np.ones(len(rows), int)
    row_starts = np.arange(len(rows)) * rows.shape[1]
    for _ in range(len(leaves).bit_length() - 1):
        goes_right = rows.take(row_starts + features.take(nodes)) > thresholds.take(
            nodes
        )
        nodes = 2 * nodes + goes_right
    return leaves.take(nodes - len(leaves))
