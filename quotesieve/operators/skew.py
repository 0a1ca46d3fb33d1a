"""Skew-aware window aggregates and joins for groups that may be too large for one task.

Each operator uses a plain window or join if the largest group fits in one task, and splits the groups otherwise.
``most_rows`` is an upper bound on the group size, usually from :func:`get_max_group_size`.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from quotesieve.session import materialized, rows_per_task

Aggregate = Callable[[Column | str], Column]

_SALTS = 1024


def get_group_size_stats(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the largest group size and the total row count, computed with partial aggregation."""
    max_size, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_size or 0, total_rows or 0


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if the DataFrame is empty."""
    return get_group_size_stats(df, keys)[0]


def salt(*columns: Column | str) -> Column:
    """Return a salt that spreads a group's rows across buckets. Hashing keeps it deterministic on task retries."""
    return pmod(xxhash64(*columns), lit(_SALTS))


def with_range_slices(
    df: DataFrame, order: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Range-partition by ``order`` into roughly task-sized slices, whatever the distribution, and add ``_slice``.

    Spark resamples the range boundaries for each action, so materialize derived DataFrames before reusing them.
    """
    n_slices = max(1, math.ceil(n_rows / rows_per_task(df.sparkSession)))
    return df.repartitionByRange(n_slices, *order).withColumn(
        "_slice", spark_partition_id()
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[Aggregate, Column | str]],
    most_rows: int,
) -> DataFrame:
    """Add group-level aggregates to every row. Keys must not be null.

    ``aggs`` maps output columns to ``(aggregate, input)``, where the aggregate can merge its own partial
    results: ``F.min``, ``F.max`` or ``F.sum``. Large groups are aggregated per salt bucket, and the partial
    results are merged and joined back on the salted key.
    """
    window = Window.partitionBy(*keys)
    if most_rows <= rows_per_task(df.sparkSession):
        return df.withColumns(
            {
                name: agg_func(value).over(window)
                for name, (agg_func, value) in aggs.items()
            }
        )

    salted_keys = [*keys, "_salt"]
    salted_df = df.withColumn("_salt", salt(*df.columns))
    partial_df = salted_df.groupBy(*salted_keys).agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in aggs.items()]
    )
    totals_df = partial_df.withColumns(
        {name: agg_func(name).over(window) for name, (agg_func, _) in aggs.items()}
    )
    return salted_df.join(totals_df, salted_keys).select(*df.columns, *aggs)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str,
    agg_func: Aggregate,
    value: Column,
    most_rows: int,
) -> DataFrame:
    """Add ``name``, the ``F.max`` or ``F.sum`` of ``value`` over the group's preceding rows (null for the first row).

    ``order_col`` must be unique, and keys must not be null. Large groups are range-partitioned
    by ``order_col``, so the group-wide window only processes one subtotal per slice.
    """

    def aggregate_preceding(
        column: Column | str, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(column).over(window)

    if most_rows <= rows_per_task(df.sparkSession):
        return df.withColumn(name, aggregate_preceding(value, keys, order_col))

    slice_keys = [*keys, "_slice"]
    sliced_df = with_range_slices(df, [*keys, order_col], df.count())
    running_df = materialized(
        sliced_df.withColumn(
            "_within", aggregate_preceding(value, slice_keys, order_col)
        )
    )
    subtotals_df = running_df.groupBy(*slice_keys).agg(agg_func(value).alias("_before"))
    joined_df = running_df.join(
        subtotals_df.withColumn(
            "_before", aggregate_preceding("_before", keys, "_slice")
        ),
        slice_keys,
    )
    merge_expr = {
        F.max: "greatest(_before, _within)",
        F.sum: "coalesce(_before + _within, _before, _within)",
    }[agg_func]
    return joined_df.select(*df.columns, expr(merge_expr).alias(name))


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], most_rows: int
) -> DataFrame:
    """Inner join with the output balanced across tasks, even if a key has many rows on both sides.

    Adaptive query execution splits joins by input size, so it misses skew in the output. This splits both sides
    of a hot key into blocks and joins each pair of blocks separately, producing about one task's rows per pair.
    """
    keys, task_rows = list(keys), rows_per_task(left.sparkSession)
    if most_rows**2 <= task_rows:
        return left.join(right, keys)

    def count_by_key(df: DataFrame, label: str) -> DataFrame:
        return df.groupBy(*keys).agg(count("*").alias(f"_n_{label}"))

    counts_df = materialized(
        count_by_key(left, "left").join(count_by_key(right, "right"), keys)
    )
    n_pairs = counts_df.selectExpr("coalesce(sum(_n_left * _n_right), 0)").first()[0]
    n_tasks = max(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_pairs / task_rows),
    )
    join_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            ceil(col(f"_n_{label}") / math.isqrt(task_rows))
            for label in (side, other_side)
        )
        block_id = pmod(xxhash64(*df.columns), n_blocks).alias(f"_{side}")
        other_block_ids = explode(sequence(lit(0), n_other_blocks - 1)).alias(
            f"_{other_side}"
        )
        return (
            df.join(counts_df, keys)
            .select(*df.columns, block_id, other_block_ids)
            .repartition(n_tasks, *join_keys)
        )

    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left"), join_keys)
        .drop("_left", "_right")
    )
