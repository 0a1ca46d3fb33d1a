"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal points."""

from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """Complete binary trees, one per array row. The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    Below a branch that ends early, the split thresholds (``cuts``) are infinite, which routes points to the leaf
    that stores the branch's path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score between 0 and 1 for each row of ``points``. Shorter mean paths score higher."""
        n_leaves = self.path_lengths.shape[1]
        rows = np.arange(len(points))
        total = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total += path_lengths[nodes - n_leaves]
        return 2 ** (-total / len(self.features) / self.usual_length)


def grow_forest(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    n_trees: int = 200,
    per_tree: int = 256,
    seed: int = 0,
) -> IsolationForest:
    """Fit each tree on a random sample of ``per_tree`` points. The training points should be inliers.

    Split thresholds are drawn from ``low`` to ``high``, the bounding box of all data to be scored, rather than from
    the range of the training points. A value far from every inlier therefore lands in an empty branch no matter how
    many anomalies share it, whereas anomalies in the training data would mask each other.
    """
    rng = np.random.default_rng(seed)
    max_depth = max(per_tree - 1, 1).bit_length()
    shape = (n_trees, 1 << max_depth)
    features = np.zeros(shape, np.int8)
    thresholds = np.full(shape, np.inf)
    path_lengths = np.zeros(shape)

    def split_node(
        tree: int, node: int, samples: np.ndarray, low: list[float], high: list[float]
    ) -> None:
        depth = node.bit_length() - 1
        if depth == max_depth or len(samples) <= 1 or not len(varying_features):
            path_lengths[tree, (node << (max_depth - depth)) - (1 << max_depth)] = (
                depth + _average_path_length(len(samples))
            )
            return
        feature = varying_features[rng.integers(len(varying_features))]
        threshold = rng.uniform(low[feature], high[feature])
        features[tree, node], thresholds[tree, node] = feature, threshold
        is_above = samples[:, feature] > threshold
        split_node(
            tree,
            2 * node,
            samples[~is_above],
            low,
            [*high[:feature], threshold, *high[feature + 1 :]],
        )
        split_node(
            tree,
            2 * node + 1,
            samples[is_above],
            [*low[:feature], threshold, *low[feature + 1 :]],
            high,
        )

    varying_features = np.flatnonzero(high > low)
    n_samples = min(per_tree, len(points))
    for tree in range(n_trees):
        split_node(
            tree,
            1,
            points[rng.choice(len(points), n_samples, replace=False)],
            low.tolist(),
            high.tolist(),
        )
    return IsolationForest(
        features, thresholds, path_lengths, max(_average_path_length(n_samples), 1.0)
    )


def _average_path_length(n_points: int) -> float:
    """Return the expected number of additional random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (np.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
