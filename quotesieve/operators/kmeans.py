"""Deterministic k-means whose result does not depend on how the input is partitioned.

Spark ML seeds its k-means per partition, so its results vary with the size of the Spark cluster. Here the centres
are initialized with k-means|| (Bahmani et al., 2012) over all points, using hashes in place of random numbers.
Lloyd's algorithm then runs as Spark aggregations with exact decimal sums.
"""

from collections.abc import Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    desc,
    element_at,
    expr,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from quotesieve.functions.expressions import bind, nested_literal
from quotesieve.session import materialized

# Minimum number of candidate centres to sample in each initialization pass.
SAMPLE_POINTS = 32

_INIT_PASSES = 5
_N_INIT = 10
_CONVERGENCE_TOLERANCE = 0.01


def with_clusters(
    points: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    n_clusters: int,
    sample_points: int = SAMPLE_POINTS,
) -> DataFrame:
    """Add ``cluster_no`` (one-based, ordered by each cluster's minimum ``key``) and the ``distance`` to its mean.

    Clusters are never empty; with fewer distinct points than clusters, each point gets its own. Iteration stops
    once at most 1% of the points are closer to another cluster's mean than to their own. Each iteration lowers
    the sum of squared distances, so convergence is guaranteed.
    """
    points = materialized(points)
    centres = _init_centres(points, feature_cols, n_clusters, sample_points)
    if len(centres) == 0:
        return points.selectExpr(
            "*", "int(null) as cluster_no", "double(null) as distance"
        )

    clusters = _summarize_clusters(points, key, feature_cols, centres, centres)
    while True:
        means = np.array([row.mean for row in clusters])
        while len(means) < len(centres):
            means = np.vstack(
                [means, _find_farthest_point(points, feature_cols, means)]
            )
        next_clusters = _summarize_clusters(points, key, feature_cols, means, centres)
        n_moved, n_points = (
            sum(row[name] for row in next_clusters) for name in ("n_moved", "n_points")
        )
        if (
            len(clusters) == len(centres)
            and n_moved <= _CONVERGENCE_TOLERANCE * n_points
        ):
            break
        centres, clusters = means, next_clusters

    sorted_clusters = sorted(clusters, key=lambda row: row.least_key)
    cluster_no = array_position(
        lit([row.centre for row in sorted_clusters]),
        _nearest_centre(feature_cols, centres),
    ).cast("int")
    sq_distances = _squared_distances(
        feature_cols, np.array([row.mean for row in sorted_clusters])
    )
    assigned = points.withColumn("cluster_no", cluster_no)
    return assigned.withColumn(
        "distance", sqrt(element_at(sq_distances, col("cluster_no")))
    )


def _squared_distances(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    def build_sq_distance_sql(centre: list[float]) -> str:
        diffs = (
            f"({feature} - {value!r}D)" for feature, value in zip(feature_cols, centre)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_sq_distance_sql, centres.tolist()))})")


def _nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    sq_distances = _squared_distances(feature_cols, centres)
    return array_position(sq_distances, array_min(sq_distances))


def _summarize_clusters(
    points: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    centres: np.ndarray,
    previous_centres: np.ndarray,
) -> list[Row]:
    """Compute each non-empty cluster's mean, size, minimum key and number of newly assigned points in one pass."""
    assigned = points.withColumns(
        {
            "centre": _nearest_centre(feature_cols, centres),
            "earlier": _nearest_centre(feature_cols, previous_centres),
        }
    )
    mean_sql = ", ".join(
        f"double(sum(cast({feature} as decimal(28, 18)))) / count(*)"
        for feature in feature_cols
    )
    summary = assigned.groupBy("centre").agg(
        expr(f"array({mean_sql}) as mean"),
        expr("count(*) as n_points"),
        expr("count_if(centre != earlier) as n_moved"),
        F.min(key).alias("least_key"),
    )
    return sorted(summary.collect(), key=lambda row: row.centre)


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centres: np.ndarray
) -> list[float]:
    """Return the point farthest from its nearest centre, used to reinitialize an empty cluster."""
    return points.agg(
        F.max(
            struct(array_min(_squared_distances(feature_cols, centres)), *feature_cols)
        )
    ).first()[0][1:]


def _init_centres(
    points: DataFrame, feature_cols: Sequence[str], n_clusters: int, sample_points: int
) -> np.ndarray:
    """Return the centres from the best of several k-means++ runs on sampled candidates.

    Each candidate is weighted by the number of points nearest to it. Every pass samples more candidates from all
    points, favouring those far from the existing candidates, so even a small, distant cluster is found.
    """
    point_counts = materialized(points.groupBy(*feature_cols).count())
    candidates = np.zeros((0, len(feature_cols)))
    for pass_index in range(_INIT_PASSES):
        min_sq_distance = (
            array_min(_squared_distances_looped(feature_cols, candidates))
            if len(candidates)
            else lit(1.0)
        )
        uniform = (
            shiftrightunsigned(xxhash64(lit(pass_index), *feature_cols), 11) + 1
        ) / 2**53
        scored = point_counts.select(
            (col("count") * min_sq_distance / uniform).alias("priority"), *feature_cols
        )
        sampled = scored.orderBy(desc("priority"), *feature_cols).take(
            max(sample_points, 2 * n_clusters)
        )
        candidates = np.vstack(
            [candidates, *(row[1:] for row in sampled if row.priority > 0)]
        )
    if len(candidates) <= n_clusters:
        return candidates

    nearest = bind(
        _squared_distances_looped(feature_cols, candidates),
        lambda sq_distances: array_position(sq_distances, array_min(sq_distances)),
    )
    weights = np.zeros(len(candidates))
    for position, n_points in (
        point_counts.groupBy(nearest.alias("candidate")).sum("count").collect()
    ):
        weights[position - 1] = n_points
    rng = np.random.default_rng(0)
    return min(
        (
            _run_kmeans_plus_plus(candidates, weights, n_clusters, rng)
            for _ in range(_N_INIT)
        ),
        key=itemgetter(0),
    )[1]


def _squared_distances_looped(
    feature_cols: Sequence[str], centres: np.ndarray
) -> Column:
    """Like :func:`_squared_distances`, but as a loop, since inlining hundreds of centres generates too much code."""

    def build_sq_distance(centre: Column) -> Column:
        diffs = [
            col(feature) - centre[index] for index, feature in enumerate(feature_cols)
        ]
        return sum(diff * diff for diff in diffs)

    return transform(
        nested_literal(centres.tolist(), "array<array<double>>"), build_sq_distance
    )


def _run_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ to convergence on the sample and return the weighted sum of squared distances and the centres."""

    def compute_sq_distances(centres: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = sample[:0], weights
    for _ in range(n_clusters):
        centres = np.vstack(
            [centres, rng.choice(sample, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_sq_distances(centres).min(axis=1)
    cost = np.inf
    while (new_cost := weights @ compute_sq_distances(centres).min(axis=1)) < cost:
        cost = new_cost
        membership_weights = (
            compute_sq_distances(centres).argmin(axis=1)
            == np.arange(n_clusters)[:, None]
        ) * weights
        if membership_weights.any(axis=1).all():
            centres = (
                membership_weights
                @ sample
                / membership_weights.sum(axis=1, keepdims=True)
            )
    return cost, centres
