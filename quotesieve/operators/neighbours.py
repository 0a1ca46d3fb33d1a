"""Exact k-nearest-neighbour search for low-dimensional data.

Points are partitioned into equal-sized tiles by sorting along each axis in turn (Leutenegger et al.,
"STR: A Simple and Efficient Algorithm for R-Tree Packing", 1997), so tiles stay balanced even when many points
are identical. Each point is first queried against its own tile to get a search radius, then against only those
other tiles whose bounding box lies within that radius. Tiles with many queries are salted to limit skew.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    expr,
    inline,
    lit,
)

from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.relational import top_per_key
from quotesieve.session import materialized, rows_per_task

TILE_ROWS = 1024

_QUERIES_PER_BLOCK = 64
_MAX_BROADCAST_BOXES = 200_000


def find_nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``key``, ``place``, ``neighbour`` and Euclidean ``distance``.

    ``key`` must be a unique string column and ``axes`` must be finite doubles. If there are fewer than ``k``
    other points, all of them are returned.
    """
    prepared = materialized(
        points.select(col(key).alias("key"), *axes, lit(0).cast("long").alias("tile"))
    )
    n_points = prepared.count()
    fan_outs = _fan_outs(math.ceil(n_points / tile_rows), len(axes))
    members = _assign_tiles(prepared, n_points, axes, fan_outs).withColumn(
        "is_member", lit(True)
    )

    results = _search_tiles(
        members.selectExpr("*", "true as is_query", "0L as turn"), axes, k
    )
    if fan_outs:
        local_results = materialized(results)
        queries = _find_candidate_tiles(
            local_results, members, axes, k, fan_outs
        ).selectExpr("*", "false as is_member")
        salted = salt_skewed_tiles(members, queries).selectExpr(
            "*", "not is_member as is_query"
        )
        results = local_results.unionByName(_search_tiles(salted, axes, k))

    candidates = results.select("key", inline(arrays_zip("neighbour", "distance")))
    nearest = top_per_key(candidates, ["key"], ["distance", "neighbour"], k)
    return nearest.select(col("key").alias(key), "place", "neighbour", "distance")


def salt_skewed_tiles(members: DataFrame, queries: DataFrame) -> DataFrame:
    """Union members and queries with a ``turn`` salt that splits each ``tile``'s queries into task-sized buckets.

    Queries are bucketed by a hash of their ``key``, and members are replicated to every bucket of their tile.
    Tiles without queries are dropped.
    """
    queries = materialized(queries)
    n_salts = ceil(count("*") / rows_per_task(queries.sparkSession)).alias("n_turns")
    salt_counts = materialized(queries.groupBy("tile").agg(n_salts))
    replicated_members = members.join(salt_counts, "tile").selectExpr(
        "*", "explode(sequence(0, n_turns - 1)) as turn"
    )
    salted_queries = queries.join(salt_counts, "tile").selectExpr(
        "*", "pmod(xxhash64(key), n_turns) as turn"
    )
    return replicated_members.unionByName(salted_queries).drop("n_turns")


def _fan_outs(n_tiles: int, n_axes: int) -> list[int]:
    """Return the number of slabs along each successive axis needed to produce at least ``n_tiles`` tiles."""
    fan_outs = []
    while n_tiles > 1:
        fan_outs.append(math.ceil(n_tiles ** (1 / (n_axes - len(fan_outs)))))
        n_tiles = math.ceil(n_tiles / fan_outs[-1])
    return fan_outs


def _assign_tiles(
    points: DataFrame, n_points: int, axes: Sequence[str], fan_outs: Sequence[int]
) -> DataFrame:
    """Assign each point a ``tile`` ID. Integer division of that ID by the last fan-out gives its parent slab."""
    slab_rows = n_points
    for level, fan_out in enumerate(fan_outs):
        order = [*map(SortKey, [*axes[level:], *axes[:level], "key"])]
        ranked = with_ranks(points, ["tile"], {"_position": order}, most_rows=slab_rows)
        tile = expr(f"tile * {fan_out} + (_position - 1) * {fan_out} div {slab_rows}")
        points = materialized(ranked.withColumn("tile", tile).drop("_position"))
        slab_rows = math.ceil(slab_rows / fan_out)
    return points


def _find_candidate_tiles(
    local_results: DataFrame,
    members: DataFrame,
    axes: Sequence[str],
    k: int,
    fan_outs: Sequence[int],
) -> DataFrame:
    """Traverse the slab hierarchy to pair each point with the other tiles that could contain a closer neighbour."""
    bounds = [f"min({axis}) as low_{axis}" for axis in axes] + [
        f"max({axis}) as high_{axis}" for axis in axes
    ]
    sq_dists = (
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in axes
    )
    within_radius = f"sqrt({' + '.join(sq_dists)}) < radius"

    candidates = local_results.selectExpr(
        "key",
        *axes,
        "tile as home",
        f"coalesce(get(distance, {k - 1}), double('infinity')) as radius",
        f"tile div {math.prod(fan_outs)} as slab",
    )
    for level, fan_out in enumerate(fan_outs, start=1):
        child_slab = expr(f"tile div {math.prod(fan_outs[level:])} as part")
        boxes = (
            members.groupBy(child_slab)
            .agg(*map(expr, bounds))
            .selectExpr("*", f"part div {fan_out} as slab")
        )
        if math.prod(fan_outs[:level]) <= _MAX_BROADCAST_BOXES:
            boxes = broadcast(boxes)
        overlapping = candidates.join(boxes, "slab").filter(within_radius)
        candidates = overlapping.selectExpr(
            "key", *axes, "home", "radius", "part as slab"
        )
    return candidates.filter("slab != home").selectExpr("key", *axes, "slab as tile")


def _search_tiles(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Return each query's nearest tile members as ``neighbour`` and ``distance`` arrays, sorted by distance."""

    def search_tile(tile: pa.Table) -> pa.Table:
        members = tile.filter(tile["is_member"]).sort_by("key")
        queries = tile.filter(tile["is_query"]).sort_by("key")
        skip_self = len(queries) + len(members) > len(tile)
        indices, distances = _find_nearest_members(
            *(
                np.column_stack([np.asarray(table[axis]) for axis in axes])
                for table in (queries, members)
            ),
            k,
            skip_self,
        )
        offsets = pa.array(np.arange(len(queries) + 1) * indices.shape[1], pa.int32())
        neighbours = members["key"].combine_chunks().take(indices.ravel())
        return (
            queries.select(["key", *axes, "tile"])
            .append_column("neighbour", pa.ListArray.from_arrays(offsets, neighbours))
            .append_column(
                "distance", pa.ListArray.from_arrays(offsets, distances.ravel())
            )
        )

    axis_fields = ", ".join(f"{axis} double" for axis in axes)
    schema = f"key string, {axis_fields}, tile bigint, neighbour array<string>, distance array<double>"
    return points.groupBy("tile", "turn").applyInArrow(search_tile, schema)


def _find_nearest_members(
    queries: np.ndarray, members: np.ndarray, k: int, skip_self: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of and distances to each query's ``k`` nearest members.

    With ``skip_self``, query i is assumed to be member i and is excluded from its own results.
    """
    k = min(k, len(members) - skip_self)
    indices = np.empty((len(queries), k), dtype=np.int64)
    nearest_sq_dists = np.empty((len(queries), k))
    for start in range(0, len(queries), _QUERIES_PER_BLOCK):
        block = queries[start : start + _QUERIES_PER_BLOCK]
        rows = np.arange(len(block))
        sq_dists = sum(
            np.subtract.outer(block[:, axis], members[:, axis]) ** 2
            for axis in range(members.shape[1])
        )
        if skip_self:
            sq_dists[rows, start + rows] = np.inf
        for rank in range(k):
            nearest = sq_dists.argmin(axis=1)
            indices[start + rows, rank], nearest_sq_dists[start + rows, rank] = (
                nearest,
                sq_dists[rows, nearest],
            )
            sq_dists[rows, nearest] = np.inf
    return indices, np.sqrt(nearest_sq_dists)
