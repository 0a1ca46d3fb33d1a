"""Compute the skyline (Pareto front) over three costs without comparing all pairs of rows.

Every dominated row is dominated by some skyline row, so dominated rows can be pruned from any subset at any time.
Most are pruned before any shuffle. If a group still has too many candidates for one task, they are partitioned
into a grid of slices by the first and second costs. A row can then only be dominated by one that shares a slice
with it, or by one in an earlier slice on both axes, where only the third cost needs comparing.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lead, sequence, struct

from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.skew import get_max_group_size
from quotesieve.session import materialized, rows_per_task

# Stop pruning once this many pivots have each removed less than this fraction of the remaining points.
_PRUNING_PATIENCE = 16
_MIN_PRUNED_FRACTION = 0.05


def compute_skyline(
    df: DataFrame, group_col: str, key: str, cost_cols: tuple[str, str, str]
) -> DataFrame:
    """Drop dominated rows: those for which another row in the group has no higher cost and at least one lower cost.

    Costs must be finite doubles, and ``key`` unique within a group. Rows with equal costs are kept or dropped together.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_non_dominated_row_mask(batch, group_col, cost_cols))

    def prune_slice(table: pa.Table) -> pa.Table:
        return table.filter(_non_dominated_row_mask(table, group_col, cost_cols))

    candidates_df = materialized(
        df.sortWithinPartitions(group_col).mapInArrow(prune_batches, df.schema)
    )
    max_group_size = get_max_group_size(candidates_df, [group_col])
    slice_rows = rows_per_task(df.sparkSession)
    if max_group_size <= slice_rows:
        return candidates_df.groupBy(group_col).applyInArrow(prune_slice, df.schema)

    x, y, z = cost_cols
    orders = {
        "_x": [*map(SortKey, (x, y, z, key))],
        "_y": [*map(SortKey, (y, x, z, key))],
    }
    grid_df = with_ranks(
        candidates_df, [group_col], orders, max_group_size
    ).withColumns({axis: expr(f"({axis} - 1) div {slice_rows}") for axis in orders})
    for axis in orders:
        grid_df = grid_df.groupBy(group_col, axis).applyInArrow(
            prune_slice, grid_df.schema
        )

    # Break ties on the third cost with the other two, so rows with equal costs do not dominate each other.
    grid_df = materialized(grid_df).withColumn("_third", struct(z, x, y))
    min_costs_df = _min_cost_in_earlier_cells(
        grid_df, group_col, math.ceil(max_group_size / slice_rows)
    )
    joined_df = grid_df.join(min_costs_df, [group_col, "_x", "_y"])
    return joined_df.filter("_rival is null or _rival >= _third").select(*df.columns)


def _min_cost_in_earlier_cells(
    grid_df: DataFrame, group_col: str, n_slices: int
) -> DataFrame:
    """Compute ``_rival`` for each non-empty cell: the minimum ``_third`` of the cells that precede it on both axes."""
    cells_df = grid_df.groupBy(group_col, "_x", "_y").agg(F.min("_third").alias("best"))
    x_window = Window.partitionBy(group_col, "_y").orderBy("_x")
    fill_range = sequence(col("_x") + 1, lead("_x", default=n_slices).over(x_window))
    forward_filled_df = cells_df.withColumns(
        {"best": F.min("best").over(x_window), "reach": fill_range}
    ).select(group_col, explode("reach").alias("_x"), "_y", "best")
    y_window = (
        Window.partitionBy(group_col, "_x")
        .orderBy("_y")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    combined_df = forward_filled_df.unionByName(
        cells_df.drop("best"), allowMissingColumns=True
    )
    return (
        combined_df.withColumn("_rival", F.min("best").over(y_window))
        .filter(isnull("best"))
        .drop("best")
    )


def _non_dominated_row_mask(
    rows: pa.RecordBatch | pa.Table, group_col: str, cost_cols: Sequence[str]
) -> np.ndarray:
    """Return a mask of the non-dominated rows within each consecutive run of equal ``group_col`` values."""
    points = np.column_stack([np.asarray(rows[name]) for name in cost_cols])
    groups = np.asarray(rows[group_col])
    runs = np.split(points, np.flatnonzero(groups[1:] != groups[:-1]) + 1)
    return np.concatenate([_non_dominated_point_mask(run) for run in runs])


def _non_dominated_point_mask(points: np.ndarray) -> np.ndarray:
    """Return the skyline mask by pruning with the best-ranked pivots while effective, then sweeping the rest."""
    rank_sum_order = points.argsort(axis=0).argsort(axis=0).sum(axis=1).argsort()
    remaining = rank_sum_order
    n_pivots = 0
    n_ineffective = 0
    while n_pivots < len(remaining) and n_ineffective < _PRUNING_PATIENCE:
        candidates = points[remaining]
        pivot = points[remaining[n_pivots]]
        dominated = (candidates >= pivot).all(axis=1) & (candidates > pivot).any(axis=1)
        n_ineffective += dominated.mean() < _MIN_PRUNED_FRACTION
        remaining = remaining[~dominated]
        n_pivots = n_pivots + 1
    non_dominated = np.zeros(len(points), dtype=bool)
    non_dominated[remaining] = _sweep_skyline(points[remaining])
    return non_dominated


def _sweep_skyline(points: np.ndarray) -> np.ndarray:
    """Return the skyline mask by sweeping along the first cost while maintaining the 2D skyline of the other two."""
    unique_points, inverse_indices = np.unique(points, axis=0, return_inverse=True)
    non_dominated = np.zeros(len(unique_points), dtype=bool)
    ascending_y, descending_z = [], []
    for index, (_, y, z) in enumerate(unique_points.tolist()):
        start = end = bisect_right(ascending_y, y)
        if start and descending_z[start - 1] <= z:
            continue
        while end < len(descending_z) and descending_z[end] >= z:
            end += 1
        ascending_y[start:end], descending_z[start:end] = [y], [z]
        non_dominated[index] = True
    return non_dominated[inverse_indices]
