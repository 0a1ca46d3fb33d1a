"""Compute ranks and row numbers within groups of any size.

A window function processes each group in a single task, and here a group is typically a whole day's market,
so group sizes are checked first. If any group is too large, the rows are range partitioned into slices. Each
slice is ranked independently and then offset by the number of preceding rows.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from quotesieve.operators.skew import get_group_size_stats, with_range_slices
from quotesieve.session import materialized, rows_per_task


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort first when ascending and last when descending."""

    column: str
    descending: bool = False

    def expression(self) -> Column:
        """Return the sort expression to pass to ``orderBy``."""
        return desc(self.column) if self.descending else asc(self.column)


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    orders: Mapping[str, Sequence[SortKey]],
    most_rows: int | None = None,
    scatter_ties_by: str | None = None,
) -> DataFrame:
    """Add a bigint rank column per sort order: 1 plus the number of rows in the group that sort strictly earlier.

    A sort order that ends in a unique key yields row numbers. Otherwise, set ``scatter_ties_by`` to a column
    that distinguishes tied rows, so that a skewed value can be split across partitions. ``most_rows`` is an
    upper bound on group size that can avoid the count. ``df`` is also evaluated for that count and for range
    partition sampling, so materialize it if it is expensive to compute.
    """
    limit = rows_per_task(df.sparkSession)
    is_known_small = most_rows is not None and most_rows <= limit
    max_group_size, n_rows = (
        (most_rows, None) if is_known_small else get_group_size_stats(df, group_cols)
    )
    if max_group_size <= limit:
        return df.withColumns(
            {name: _rank(group_cols, order) for name, order in orders.items()}
        )

    salt_cols = [scatter_ties_by] if scatter_ties_by else []
    for name, order in orders.items():
        sliced = with_range_slices(
            df, [*group_cols, *(key.expression() for key in order), *salt_cols], n_rows
        )
        df = _apply_rank_offsets(
            materialized(
                sliced.withColumn(name, _rank([*group_cols, "_slice"], order))
            ),
            group_cols,
            order,
            name,
        )
    return df


def _rank(group_cols: Sequence[str], order: Sequence[SortKey]) -> Column:
    return (
        F.rank()
        .over(
            Window.partitionBy(*group_cols).orderBy(
                *[key.expression() for key in order]
            )
        )
        .cast("long")
    )


def _apply_rank_offsets(
    ranked: DataFrame, group_cols: Sequence[str], order: Sequence[SortKey], name: str
) -> DataFrame:
    """Convert ranks within each ``_slice`` to ranks within the whole group."""
    rank = col(name)
    sort_value = struct(*dict.fromkeys(key.column for key in order))
    slice_stats = ranked.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_n_rows"),
        F.max(rank).alias("_last_rank"),
        min_by(sort_value, rank).alias("_first"),
        max_by(sort_value, rank).alias("_last"),
    )
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    offset = col("_before")
    continues_tie = col("_goes_on")
    boundaries = slice_stats.withColumns(
        {
            "_before": F.sum("_n_rows").over(window) - col("_n_rows"),
            "_goes_on": col("_first").eqNullSafe(lag("_last").over(window)),
        }
    )
    # A tie that spans multiple slices keeps the rank from the slice where it started.
    last_new_rank = when(
        ~continues_tie | (col("_last_rank") > 1), offset + col("_last_rank")
    )
    tie_rank = when(
        continues_tie,
        F.max(last_new_rank).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    join_key = struct(*group_cols, "_slice")
    offsets = boundaries.select(
        join_key.alias("_offset_of"), offset, tie_rank.alias("_carried")
    ).filter(offset > 0)

    # Only a slice's first group can start in an earlier slice, so there is at most one offset per slice to broadcast.
    joined = ranked.join(broadcast(offsets), join_key == col("_offset_of"), "left")
    group_rank = coalesce(when(rank == 1, col("_carried")), rank + offset, rank)
    return joined.withColumn(name, group_rank).drop("_slice", *offsets.columns)
