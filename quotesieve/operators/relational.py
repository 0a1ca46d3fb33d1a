"""Generic DataFrame operations shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    inline_outer,
    lit,
    percentile_approx,
    row_number,
    struct,
)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, with a 1-based row number in ``rank_col``.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle: each input partition emits
    at most ``limit`` rows per key, so a hot key does not overload a single task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in the given order. Unlike ``dropDuplicates``, this controls which row is kept."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_range(df: DataFrame, column: str, n_splits: int) -> list[DataFrame]:
    """Split the rows into DataFrames of similar size by contiguous ranges of a non-null numeric column."""
    return [
        df.filter(predicate) for predicate in _range_predicates(df, column, n_splits)
    ]


def _range_predicates(df: DataFrame, column: str, n_splits: int) -> list[Column]:
    """Build one or more predicates for :func:`split_by_range`. Every non-null value satisfies exactly one."""
    value, always_true = col(column), lit(True)
    if n_splits <= 1:
        return [always_true]
    fractions = [i / n_splits for i in range(1, n_splits)]
    boundaries = df.agg(percentile_approx(column, fractions)).first()[0] or [0] * len(
        fractions
    )
    lower_predicates = [always_true, *(value > boundary for boundary in boundaries)]
    upper_predicates = [*(value <= boundary for boundary in boundaries), always_true]
    return [lower & upper for lower, upper in zip(lower_predicates, upper_predicates)]


def select_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, skipping any that are missing."""
    existing = set(df.columns)
    return df.select(*[name for name in names if name in existing])


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add any columns in ``defaults`` that are missing from the DataFrame."""
    existing = set(df.columns)
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in existing}
    )


def select_existing_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so that filters do not re-evaluate them.

    Spark pushes a filter through a projection by inlining the projected expressions, which would parse a
    page once per reference. It cannot push a filter through the generator used here.
    """
    struct_col = struct(*[value.alias(name) for name, value in columns.items()])
    return (
        df.withColumn("_once", array(struct_col))
        .select("*", inline_outer("_once"))
        .drop("_once")
    )


def spread(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores ahead of expensive per-row work if the input has too few partitions.

    HTML compresses so well that a single file split can require a lot of parsing. Large inputs are returned
    unchanged. If ``df`` is a subset of ``source_df``, the partition count of ``source_df`` is checked instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * (df if source_df is None else source_df).rdd.getNumPartitions() > cores
        else df.repartition(cores)
    )
