"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Each tree samples a random fraction ``feature_share`` of the features, each quantized into at most ``bins`` bins.
    """

    trees: int = 80
    depth: int = 4
    bins: int = 256
    learning_rate: float = 0.15
    shrinkage: float = 1.0
    least_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    A row goes to the ``left`` child if its ``feature`` is at most ``threshold``, and to ``right`` otherwise.
    Leaves point to themselves, so all rows can traverse all trees at once in ``depth`` branchless steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
    constraints: Sequence[int] | None = None,
) -> Forest:
    """Fit an ensemble by minimizing logistic loss with Newton steps. With no training rows, it always predicts 0.5.

    ``constraints`` sets a monotonic constraint per feature: 1 for non-decreasing probability, -1 for non-increasing.
    """
    n_features = features.shape[1]
    edges = [_compute_bin_edges(column, config.bins) for column in features.T]
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    builder = _TreeBuilder(
        config,
        edges,
        binned,
        np.zeros(n_features) if constraints is None else np.array(constraints),
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(labels), bias)
    rng = np.random.default_rng(config.seed)
    roots = []
    for _ in range(config.trees):
        predicted = _sigmoid(margins)
        feature_ids = rng.permutation(n_features)[
            : max(1, round(config.feature_share * n_features))
        ]
        stats = np.stack(
            [predicted - labels, predicted * (1 - predicted), np.ones(len(labels))]
        )
        roots.append(
            builder.grow(
                np.arange(len(labels)),
                stats,
                feature_ids,
                margins,
                config.depth,
                (-np.inf, np.inf),
            )
        )
    return Forest(
        *map(np.array, zip(*builder.nodes)), np.array(roots), config.depth, bias
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Builds trees into a shared node list. ``stats`` holds each row's gradient, Hessian and a count of 1."""

    boosting: BoostingConfig
    edges: list[np.ndarray]
    binned: np.ndarray
    directions: np.ndarray
    nodes: list[tuple] = field(default_factory=list)

    def grow(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        feature_ids: np.ndarray,
        margins: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        """Build a subtree constrained by ``bounds``, add its leaf values to ``margins`` and return its root index."""
        node = len(self.nodes)
        value = (
            self.boosting.learning_rate
            * self._step(stats[:, rows].sum(axis=1), bounds)[0]
        )
        self.nodes.append((0, 0.0, node, node, value))
        split = (
            self._best_split(rows, stats[:, rows], feature_ids, bounds)
            if depth
            else None
        )
        if split is None:
            margins[rows] += value
            return node

        feature, split_bin, midpoint = split
        # Enforce a monotonic constraint by keeping the two subtrees' steps on opposite sides of the midpoint.
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
            self.directions[feature]
        ]
        goes_left = self.binned[feature, rows] <= split_bin
        left = self.grow(
            rows[goes_left], stats, feature_ids, margins, depth - 1, child_bounds[0]
        )
        right = self.grow(
            rows[~goes_left], stats, feature_ids, margins, depth - 1, child_bounds[1]
        )
        self.nodes[node] = (feature, self.edges[feature][split_bin], left, right, 0.0)
        return node

    def _best_split(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        feature_ids: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and mean child step, or None if no split reduces the loss."""
        bins = self.binned[np.ix_(feature_ids, rows)]
        histograms = np.array(
            [
                [np.bincount(row, weights, self.boosting.bins) for row in bins]
                for weights in stats
            ]
        )
        left = histograms.cumsum(axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        (left_step, left_loss), (right_step, right_loss) = self._step(
            left, bounds
        ), self._step(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= max(
            1, self.boosting.least_leaf_rows
        )
        is_valid &= self.directions[feature_ids, None] * (right_step - left_step) >= 0
        gains = np.where(
            is_valid, self._step(parent, bounds)[1] - left_loss - right_loss, 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (feature_ids[best[0]], best[1], (left_step[best] + right_step[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _step(
        self, stat_sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step for the summed statistics, clipped to ``bounds``, and the resulting change in loss."""
        hessian = stat_sums[1] + self.boosting.shrinkage
        step = np.clip(-stat_sums[0] / hessian, *bounds)
        return step, stat_sums[0] * step + hessian * step**2 / 2


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Choose bin edges midway between adjacent distinct values.

    Edges are placed at quantiles and in the widest gaps, which tend to separate different types of text.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    widest_gaps = np.argsort(-np.diff(distinct))[: max_bins // 8]
    quantiles = np.searchsorted(
        counts.cumsum(),
        np.linspace(0, len(values), max_bins - len(widest_gaps) + 1)[1:-1],
    )
    return midpoints[np.union1d(widest_gaps, np.minimum(quantiles, len(midpoints) - 1))]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
