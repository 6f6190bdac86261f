"""Gradient-boosted trees with monotonic constraints, stored as flat arrays for vectorized batch scoring."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_BINS = 64
_L2_REGULARIZATION = 1.0


class Forest(NamedTuple):
    """A tree ensemble stored as one array per node field.

    A row moves to node ``left`` if its ``feature`` value is at most ``threshold``, and to ``left + 1`` otherwise.
    Leaves have an infinite threshold and point to themselves, so all rows can traverse ``depth`` levels in lockstep.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


class _Split(NamedTuple):
    feature: int
    last_bin: int
    middle: float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    *,
    n_trees: int = 60,
    max_depth: int = 3,
    learning_rate: float = 0.25,
    min_leaf_rows: int = 2,
) -> Forest:
    """Fit trees to binary labels using Newton boosting on the logistic loss, splitting at feature quantiles.

    ``constraints`` gives each feature's monotonic constraint on the probability: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. A split on a constrained feature must order its child weights accordingly,
    and their midpoint then bounds all descendant leaves. With no training rows, every prediction is 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    thresholds = [_compute_bin_thresholds(values) for values in features.T]
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T, strict=True)]
    )
    margins = np.full(len(features), prior)
    nodes = {}
    roots = []

    for _ in range(n_trees):
        probs = _sigmoid(margins)
        grad_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(features))]
        )
        roots.append(len(nodes))
        n_nodes = len(nodes) + 1
        stack = [(len(nodes), np.arange(len(features)), 0, (-np.inf, np.inf))]
        while stack:
            node, row_indices, depth, bounds = stack.pop()
            node_stats = grad_stats[:, row_indices]
            split = (
                _find_best_split(
                    binned[row_indices], node_stats, constraints, bounds, min_leaf_rows
                )
                if depth < max_depth
                else None
            )
            if split is None:
                value = learning_rate * float(
                    _leaf_weight(node_stats.sum(axis=1), bounds)
                )
                nodes[node] = 0, np.inf, node, value
                margins[row_indices] += value
                continue
            nodes[node] = (
                split.feature,
                thresholds[split.feature][split.last_bin],
                n_nodes,
                0.0,
            )
            lower = (bounds[0], split.middle)
            upper = (split.middle, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                constraints[split.feature]
            ]
            left_mask = binned[row_indices, split.feature] <= split.last_bin
            stack.append((n_nodes, row_indices[left_mask], depth + 1, child_bounds[0]))
            stack.append(
                (n_nodes + 1, row_indices[~left_mask], depth + 1, child_bounds[1])
            )
            n_nodes += 2

    fields = zip(*(nodes[node_id] for node_id in range(len(nodes))), strict=True)
    return Forest(*map(np.array, fields), np.array(roots), max_depth, prior)


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Select fewer than ``_MAX_BINS`` midpoints between adjacent values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    quantile_indices = np.searchsorted(
        midpoints[:-1], np.quantile(values, np.linspace(0, 1, _MAX_BINS * 3 // 4 - 1))
    )
    return midpoints[
        np.union1d(
            quantile_indices,
            np.argsort(np.diff(distinct), kind="stable")[-(_MAX_BINS // 4) :],
        )
    ]


def _leaf_weight(sums: np.ndarray, bounds: tuple[float, float]) -> np.ndarray:
    return np.clip(sums[0] / (sums[1] + _L2_REGULARIZATION), *bounds)


def _gain(sums: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return weight * (2 * sums[0] - (sums[1] + _L2_REGULARIZATION) * weight)


def _find_best_split(
    binned: np.ndarray,
    grad_stats: np.ndarray,
    constraints: Sequence[int],
    bounds: tuple[float, float],
    min_rows: int,
) -> _Split | None:
    """Return the valid split with the highest gain, if any, using histograms of residuals, Hessians and row counts."""
    n_features = binned.shape[1]
    flat_bins = (binned + _MAX_BINS * np.arange(n_features)).ravel()
    histograms = np.stack(
        [
            np.bincount(flat_bins, np.repeat(stat, n_features), _MAX_BINS * n_features)
            for stat in grad_stats
        ]
    )
    parent = grad_stats.sum(axis=1)[:, None, None]
    left = histograms.reshape(-1, n_features, _MAX_BINS).cumsum(axis=2)
    right = parent - left

    left_weight = _leaf_weight(left, bounds)
    right_weight = _leaf_weight(right, bounds)
    gains = (
        _gain(left, left_weight)
        + _gain(right, right_weight)
        - _gain(parent, _leaf_weight(parent, bounds))
    )
    gains[
        (np.minimum(left[2], right[2]) < min_rows)
        | (np.array(constraints)[:, None] * (right_weight - left_weight) < 0)
    ] = 0
    best = np.unravel_index(np.argmax(gains), gains.shape)
    return (
        _Split(int(best[0]), int(best[1]), (left_weight[best] + right_weight[best]) / 2)
        if gains[best] > 1e-6
        else None
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
