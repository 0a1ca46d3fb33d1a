"""Resolve nested HTML tables by assigning each segment of a page to its table.

The input, ``stretches``, is an array of *segments*: a table start or end tag plus the content up to the next one.
A segment's *level* is the running count of start tags minus end tags. After sorting by level, a table's opening
segment is directly followed by the segments that continue it after nested tables. A stack would give the same
result, but Spark would copy it at every tag, which takes minutes on a page with thousands of tables.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_sort,
    coalesce,
    concat,
    get,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quotesieve.functions.expressions import bind


def assemble_tables(stretches: Column) -> Column:
    """Merge ``struct<place, is_start, tag, content>`` segments into ``struct<table_pos, depth, start_tag, content>``.

    ``place`` is the segment index. Returns one struct per table, in start-tag order.
    """
    return bind(bind(bind(stretches, _sort_by_level), _merge_runs), _runs_to_tables)


def assemble_first_table(
    stretches: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``struct<content, extent>`` for the first table whose start tag satisfies ``predicate``, or null.

    The table ends at the next segment with a lower level. ``content`` concatenates the segments at the table's own
    level. ``extent`` also includes nested segments, separated by ``</a>`` so that adjacent text does not merge.
    """

    def find_table(ordered_segments: Column) -> Column:
        def assemble_from(start: Column) -> Column:
            def build_table(end_index: Column) -> Column:
                table_segments = F.slice(
                    ordered_segments, start["place"] + 1, end_index - start["place"]
                )
                same_level = F.filter(
                    table_segments, lambda segment: segment["level"] == start["level"]
                )
                content = array_join(same_level["content"], "")
                extent = array_join(table_segments["content"], "</a>")
                return struct(content.alias("content"), extent.alias("extent"))

            outer_segments = F.filter(
                ordered_segments, lambda segment: segment["level"] < start["level"]
            )
            following = F.filter(
                outer_segments, lambda segment: segment["place"] > start["place"]
            )
            return when(
                start.isNotNull(),
                bind(
                    coalesce(get(following, 0)["place"], size(ordered_segments)),
                    build_table,
                ),
            )

        matches = F.filter(
            ordered_segments,
            lambda segment: segment["is_start"] & predicate(segment["tag"]),
        )
        return bind(get(matches, 0), assemble_from)

    levelled = bind(stretches, _sort_by_level)
    return bind(
        array_sort(levelled, lambda left, right: left["place"] - right["place"]),
        find_table,
    )


def _sort_by_level(stretches: Column) -> Column:
    """Add ``level`` and ``n_starts``, derived from each segment's overall and per-tag-type index, and sort by level."""

    def add_level(segment: Column, n_starts: Column) -> Column:
        level = 2 * n_starts - segment["place"] - 1
        fields = (
            segment[name].alias(name)
            for name in ("place", "is_start", "tag", "content")
        )
        return struct(level.alias("level"), *fields, n_starts.alias("n_starts"))

    starts = F.filter(stretches, lambda segment: segment["is_start"])
    ends = F.filter(stretches, lambda segment: ~segment["is_start"])
    starts_with_level = transform(
        starts, lambda segment, index: add_level(segment, index + 1)
    )
    ends_with_level = transform(
        ends, lambda segment, index: add_level(segment, segment["place"] - index)
    )
    return sort_array(concat(starts_with_level, ends_with_level))


def _merge_runs(levelled: Column) -> Column:
    """Start a new run at each start tag or level change, and merge each run's content into its first segment."""

    def mark_run_start(segment: Column, index: Column) -> Column:
        is_same_level = segment["level"].eqNullSafe(get(levelled, index - 1)["level"])
        return when(segment["is_start"] | ~is_same_level, index)

    def build_runs(start_indices: Column) -> Column:
        def merge_run(first_index: Column, run_index: Column) -> Column:
            last_index = coalesce(get(start_indices, run_index + 1), size(levelled)) - 1
            contents = transform(
                sequence(first_index, last_index),
                lambda index: get(levelled, index)["content"],
            )
            return get(levelled, first_index).withField(
                "content", array_join(contents, "")
            )

        return transform(start_indices, merge_run)

    return bind(array_compact(transform(levelled, mark_run_start)), build_runs)


def _runs_to_tables(runs: Column) -> Column:
    """Convert start-tag runs to tables. End-tag runs lie outside all tables; a negative level marks an unmatched tag."""

    def build_tables(unmatched_positions: Column) -> Column:
        def build_table(run: Column) -> Column:
            n_unmatched_before = size(
                F.filter(unmatched_positions, lambda position: position < run["place"])
            )
            return struct(
                run["n_starts"].alias("table_pos"),
                (run["level"] - 1 + n_unmatched_before).alias("depth"),
                run["tag"].alias("start_tag"),
                run["content"].alias("content"),
            )

        return sort_array(
            transform(F.filter(runs, lambda run: run["is_start"]), build_table)
        )

    return bind(
        F.filter(runs, lambda run: ~run["is_start"] & (run["level"] < 0))["place"],
        build_tables,
    )
