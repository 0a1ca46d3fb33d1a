"""Filter and sort typed quotes or snapshots, matching the behaviour of the rendered report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    lower,
    when,
)

from quotesieve.columns import AMOUNT_COLUMNS, NET_FLOW_COLUMNS
from quotesieve.functions.formats import round_as_displayed
from quotesieve.functions.numbers import finite_or_null
from quotesieve.functions.text import normalize_whitespace
from quotesieve.operators.criteria import (
    CELL_SEPARATOR,
    Screen,
    parse_keyword_terms,
    matches_keyword,
)
from quotesieve.operators.display import PLAIN, format_cells
from quotesieve.operators.measures import with_ratios
from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.relational import select_existing_columns
from quotesieve.session import materialized

QUOTE_GROUPS = ("snapshot_date",)
QUOTE_TIEBREAKERS = ("code", "quote_id")


def apply_screen(
    quotes: DataFrame,
    screen: Screen = Screen(),
    groups: Sequence[str] = QUOTE_GROUPS,
    tiebreakers: Sequence[str] = QUOTE_TIEBREAKERS,
    as_displayed: bool = True,
) -> DataFrame:
    """Return the rows that pass a screen, adding the ratios and ``row_no``, the row number within each group.

    ``tiebreakers`` are columns that make the order unique. With ``as_displayed=False``, bounds apply to exact values.
    """
    filtered_df = filter_by_screen(quotes, screen, as_displayed)
    if parse_keyword_terms(screen.keyword):
        # Keyword search formats every cell, so materialize to avoid recomputing it during ranking.
        filtered_df = materialized(filtered_df)
    return with_positions(filtered_df, {"row_no": screen.order}, groups, tiebreakers)


def filter_by_screen(
    quotes: DataFrame, screen: Screen, as_displayed: bool = True
) -> DataFrame:
    """Return the rows that pass a screen, unsorted and with the ratios added."""
    in_range_df = with_ratios(quotes).filter(screen.in_range(as_displayed))
    return (
        _with_keyword_match(in_range_df, screen.keyword).filter("_found").drop("_found")
    )


def with_pass_flag(
    quotes: DataFrame, screen: Screen, as_displayed: bool = True
) -> DataFrame:
    """Add the ratios and a non-null ``passes`` flag to every row."""
    passes = screen.in_range(as_displayed).eqNullSafe(True) & col("_found")
    return (
        _with_keyword_match(with_ratios(quotes), screen.keyword)
        .withColumn("passes", passes)
        .drop("_found")
    )


def count_matches(
    quotes: DataFrame, screen: Screen, groups: Sequence[str] = QUOTE_GROUPS
) -> DataFrame:
    """Count the rows that pass a screen (``matched``) and all rows (``total``) per group."""
    grouped = with_pass_flag(quotes, screen).groupBy(*groups)
    return grouped.agg(count_if("passes").alias("matched"), count("*").alias("total"))


def with_positions(
    quotes: DataFrame,
    orders: Mapping[str, Sequence[SortKey]],
    groups: Sequence[str] = QUOTE_GROUPS,
    tiebreakers: Sequence[str] = QUOTE_TIEBREAKERS,
) -> DataFrame:
    """Add a per-group row number for each sort order, sorting by displayed values and then by ``tiebreakers``."""
    sort_columns = {
        f"_shown_{key.column}": sort_value(key.column)
        for order in orders.values()
        for key in order
    }
    full_orders = {
        name: [
            *(SortKey(f"_shown_{key.column}", key.descending) for key in order),
            *map(SortKey, tiebreakers),
        ]
        for name, order in orders.items()
    }
    return with_ranks(quotes.withColumns(sort_columns), groups, full_orders).drop(
        *sort_columns
    )


def sort_expressions(
    order: Sequence[SortKey], tiebreakers: Sequence[str] = QUOTE_TIEBREAKERS
) -> list[Column]:
    """Return ``orderBy`` expressions that match the ordering of :func:`with_positions`."""
    sort_exprs = [
        (desc if key.descending else asc)(sort_value(key.column)) for key in order
    ]
    return [*sort_exprs, *map(asc, tiebreakers)]


def sort_value(column: str) -> Column:
    """Return a column's displayed value as its sort key, so values that display identically tie."""
    value = col(column)
    if column == "name":
        return lower(normalize_whitespace(value))
    if column not in ("change_abs", *AMOUNT_COLUMNS, *NET_FLOW_COLUMNS):
        return round_as_displayed(column)

    truncated = when(isnotnull(finite_or_null(value)), value - value % 1)
    if column == "change_abs":
        return when(finite_or_null(col("change_pct")) < 0, -F.abs(truncated)).otherwise(
            F.abs(truncated)
        )
    return when(truncated != 0, truncated) if column in AMOUNT_COLUMNS else truncated


def _with_keyword_match(df: DataFrame, keyword: str) -> DataFrame:
    """Add ``_found``, which is true if the row's formatted report text matches the keyword."""
    if not parse_keyword_terms(keyword):
        return df.withColumn("_found", lit(True))
    row_text = lower(
        concat_ws(CELL_SEPARATOR, *format_cells(df.columns, PLAIN).values())
    )
    return (
        select_existing_columns(df, {"_shown": row_text})
        .withColumn("_found", matches_keyword("_shown", keyword))
        .drop("_shown")
    )
