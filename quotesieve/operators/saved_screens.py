"""Evaluate many users' saved screens in batches.

Screens are treated as configuration rather than data. Each batch is collected into a single array literal that
rows are evaluated against map-side, so no join or shuffle is needed and the generated code size is independent
of the screen count. From a few hundred screens upward, :mod:`quotesieve.indexes.screen_index` is faster.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    transform,
)

from quotesieve.columns import (
    AMOUNT_COLUMNS,
    DISPLAY_COLUMNS,
    DISPLAY_MEASURES,
    RANGE_METRICS,
)
from quotesieve.functions.expressions import nested_literal
from quotesieve.operators import published
from quotesieve.operators.criteria import (
    DEFAULT_ORDER,
    Bound,
    Range,
    Screen,
    contains_all_terms,
    parse_keyword_terms,
)
from quotesieve.operators.measures import with_ratios
from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.relational import union_by_name, select_existing_columns
from quotesieve.operators.skew import get_max_group_size
from quotesieve.session import materialized

SCREENS_PER_PASS = 2000

# Schema of a batch of serialized screens. Range arrays hold a flattened (low, high) pair per range metric.
_SCREENS = (
    "array<struct<screen_id: bigint, exact: array<double>, displayed: array<double>, keyword: string, "
    "terms: array<string>, sort_index: int, sort_desc: boolean>>"
)

# Spark treats NaN as greater than all numbers and equal to itself. With missing values encoded as NaN, this range
# matches everything and any other range rejects missing values, so each check needs only two comparisons.
_UNBOUNDED = Range(-math.inf, math.nan)


def find_invalid_screens(screens_df: DataFrame) -> DataFrame:
    """Return the screens that reference unknown metrics or sort columns, listing those in ``unknown_names``."""
    return (
        _with_unknown_names(screens_df)
        .filter("size(unknown_names) > 0")
        .select("screen_id", "unknown_names")
    )


def iter_valid_screens(screens_df: DataFrame) -> Iterator[tuple[int, Screen]]:
    """Yield ``(screen_id, screen)`` for each valid screen."""
    for row in (
        _with_unknown_names(screens_df)
        .filter("size(unknown_names) = 0")
        .toLocalIterator()
    ):
        order = (
            DEFAULT_ORDER
            if row.sort_column is None
            else [SortKey(row.sort_column, bool(row.sort_desc))]
        )
        yield row.screen_id, Screen(
            [Bound(**bound.asDict()) for bound in row.bounds or []],
            row.keyword or "",
            order,
        )


def iter_saved_keywords(screens_df: DataFrame) -> Iterator[str]:
    """Iterate over the distinct keywords of all screens, valid or not, treating null as an empty string."""
    return (
        keyword
        for (keyword,) in screens_df.select(coalesce("keyword", lit("")))
        .distinct()
        .toLocalIterator()
    )


def range_matches(quotes: DataFrame, screens_df: DataFrame) -> DataFrame:
    """Return the (bounded screen, typed quote) pairs that match on displayed values, exact values or both."""

    def match_batch(df: DataFrame, screens: Column) -> DataFrame:
        metrics_df = _with_metric_values(_with_metric_values(df, "displayed"), "exact")
        match_flags = {
            f"passes_{range_type}": _in_range(range_type)
            for range_type in ("displayed", "exact")
        }
        flagged = select_existing_columns(
            metrics_df.select("*", inline(screens)), match_flags
        )
        return flagged.filter("passes_displayed or passes_exact").select(
            "screen_id", "quote_id", *match_flags
        )

    bounded_screens = (
        screen for screen in _serialize_screens(screens_df) if screen["is_bounded"]
    )
    return _map_screen_batches(
        with_ratios(quotes).select("quote_id", *RANGE_METRICS),
        bounded_screens,
        match_batch,
    )


def keyword_matches(report_rows: DataFrame, screens_df: DataFrame) -> DataFrame:
    """Return the report rows matching each distinct saved keyword; ``in_name`` is true if the name alone matches."""

    def match_batch(df: DataFrame, searches: Column) -> DataFrame:
        matched_searches = F.filter(
            searches, lambda search: contains_all_terms("search_text", search["terms"])
        )
        in_name = contains_all_terms(lower("name"), "search.terms").alias("in_name")
        return df.withColumn("search", explode(matched_searches)).select(
            "search.keyword", "row_id", in_name
        )

    searches = (
        {"keyword": keyword, "terms": parse_keyword_terms(keyword)}
        for keyword in iter_saved_keywords(screens_df)
    )
    return _map_screen_batches(
        published.read_cells(report_rows, measures=()), searches, match_batch
    )


def match_counts(report_rows: DataFrame, screens_df: DataFrame) -> DataFrame:
    """Count the total rows and those matching the bounds, the keyword and both, per valid screen and report."""

    def count_matches(df: DataFrame, screens: Column) -> DataFrame:
        return (
            _with_match_flags(df, screens)
            .groupBy("screen_id", "report_date")
            .agg(
                F.expr("count_if(in_range and with_keyword) as matched"),
                count_if("in_range").alias("in_range"),
                count_if("with_keyword").alias("with_keyword"),
                count("*").alias("total"),
            )
        )

    return _map_screen_batches(
        published.read_cells(report_rows, RANGE_METRICS),
        _serialize_screens(screens_df),
        count_matches,
    )


def screen_results(report_rows: DataFrame, screens_df: DataFrame) -> DataFrame:
    """Return the matching rows per valid screen and report, with ``row_no`` following the screen's sort order."""
    # All screens share one sort order: each populates only the sort key for its own data type and direction.
    value_expr = "get(sort_values, sort_index - 1)"
    name_expr = "if(sort_index = 0, lower(name), null)"
    sort_keys = {
        SortKey(
            f"{label}_{'down' if descending else 'up'}", descending
        ): f"if(sort_desc = {descending}, {expr}, null)"
        for label, expr in (("value", value_expr), ("name", name_expr))
        for descending in (False, True)
    }

    def match_with_sort_keys(df: DataFrame, screens: Column) -> DataFrame:
        matched = _with_match_flags(df, screens).filter("in_range and with_keyword")
        sort_exprs = [f"{expr} as {key.column}" for key, expr in sort_keys.items()]
        return matched.selectExpr(
            "screen_id", "row_id", "report_date", "name", *sort_exprs
        )

    sort_values = array(*map(published.sort_value, DISPLAY_MEASURES))
    cells = materialized(published.read_cells(report_rows)).withColumn(
        "sort_values", sort_values
    )
    results = with_ranks(
        _map_screen_batches(
            cells, _serialize_screens(screens_df), match_with_sort_keys
        ),
        ["screen_id", "report_date"],
        {"row_no": [*sort_keys, SortKey("row_id")]},
        most_rows=get_max_group_size(report_rows, ["report_date"]),
    )
    return results.select("screen_id", "row_id", "report_date", "row_no", "name")


def _with_unknown_names(screens_df: DataFrame) -> DataFrame:
    unknown_metrics = (
        f"array_except(coalesce(bounds.metric, array()), array{RANGE_METRICS})"
    )
    unknown_sort_cols = (
        f"array_except(array_compact(array(sort_column)), array{DISPLAY_COLUMNS})"
    )
    return screens_df.selectExpr(
        "*", f"concat({unknown_metrics}, {unknown_sort_cols}) as unknown_names"
    )


def _serialize_screens(screens_df: DataFrame) -> Iterator[dict]:
    return starmap(_serialize_screen, iter_valid_screens(screens_df))


def _serialize_screen(screen_id: int, screen: Screen) -> dict:
    (sort_key,) = screen.order
    return {
        "screen_id": screen_id,
        "is_bounded": bool(screen.ranges(as_displayed=False)),
        "exact": _flatten_ranges(screen.ranges(as_displayed=False)),
        "displayed": _flatten_ranges(screen.ranges(as_displayed=True)),
        "terms": parse_keyword_terms(screen.keyword),
        "sort_index": DISPLAY_COLUMNS.index(sort_key.column),
        "sort_desc": sort_key.descending,
    }


def _flatten_ranges(ranges: dict[str, Range]) -> list[float]:
    return [
        bound for metric in RANGE_METRICS for bound in ranges.get(metric, _UNBOUNDED)
    ]


def _with_metric_values(df: DataFrame, range_type: str) -> DataFrame:
    """Add the metric columns compared with the ``exact`` or ``displayed`` ranges, encoding missing values as NaN."""

    def build_metric_expr(metric: str) -> str:
        is_shown = (
            f"{metric} >= 1 or {metric} <= -1"
            if range_type == "displayed" and metric in AMOUNT_COLUMNS
            else "true"
        )
        return f"coalesce(if({is_shown}, {metric}, null), double('nan')) as {range_type}_{metric}"

    return df.selectExpr("*", *map(build_metric_expr, RANGE_METRICS))


def _in_range(range_type: str) -> Column:
    predicates = (
        f"{range_type}_{metric} >= get({range_type}, {2 * i}) and {range_type}_{metric} <= get({range_type}, {2 * i + 1})"
        for i, metric in enumerate(RANGE_METRICS)
    )
    return F.expr(" and ".join(predicates))


def _with_match_flags(cells: DataFrame, screens: Column) -> DataFrame:
    """Explode each report row by screen, adding the screen's fields and ``in_range`` and ``with_keyword`` flags."""
    keyword_flags = transform(
        screens["terms"], lambda terms: contains_all_terms("search_text", terms)
    )
    exploded = (
        _with_metric_values(cells, "exact")
        .withColumn("found", keyword_flags)
        .select("*", posexplode(screens))
    )
    return exploded.selectExpr("*", "col.*", "found[pos] as with_keyword").withColumn(
        "in_range", _in_range("exact")
    )


def _map_screen_batches(
    df: DataFrame,
    screens: Iterable[dict],
    batch_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Call ``batch_fn`` with ``df`` and each batch of screens, and union the results.

    If there is more than one batch, the input is materialized once and each batch's result is materialized too.
    """
    screen_iter = iter(screens)
    batches = iter(lambda: list(islice(screen_iter, SCREENS_PER_PASS)), [])
    first = next(batches, [])
    second = next(batches, [])
    if not second:
        return batch_fn(df, nested_literal(first, _SCREENS))
    materialized_df = materialized(df)
    results = (
        batch_fn(materialized_df, nested_literal(batch, _SCREENS))
        for batch in chain([first, second], batches)
    )
    return union_by_name(map(materialized, results))
