"""Line deduplication: keep only the first occurrence of each sequence of lines repeated in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    btrim,
    col,
    concat,
    count,
    greatest,
    inline,
    lit,
    lpad,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quotesieve.functions.expressions import bind
from quotesieve.llm.corpus import join_sparse_findings, select_keyed_texts
from quotesieve.llm.spans import (
    count_covered_positions,
    merge_spans,
    filter_outside_spans,
    spans_or_empty,
)
from quotesieve.session import stage_as_parquet

_WHITE_SPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate lines, adding ``removed_spans`` (line ranges), ``n_lines``, ``n_removed`` and ``kept_text``.

    Text is split on ``\\n`` and lines are trimmed before comparison. A window is ``window`` consecutive non-blank
    lines. A window that duplicates an earlier one, in the same or an earlier document, is removed along with any
    blank lines inside it. Windows overlap and are all evaluated against the original input.

    Null or empty text has no lines. Text with too few lines for a window, including null, is left unchanged.
    Among identical texts, the smallest ``doc_id`` keeps its lines (nulls last). Rows with the same id and text count
    as one occurrence and get the same result. Other columns are preserved unless an output column overwrites them.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    windows = stage_as_parquet(
        select_keyed_texts(docs).select(
            "key", inline(_hash_line_windows(col("text"), window))
        )
    )
    position = struct("key", "start")
    window_counts = windows.groupBy("lines").agg(
        F.min(position).alias("first"), count("*").alias("n_occurrences")
    )
    # Materialize this side so the join can split skewed partitions, e.g. a window shared by a third of the corpus.
    repeated_windows = stage_as_parquet(
        window_counts.filter("n_occurrences > 1").select("lines", "first")
    )
    duplicates = windows.join(repeated_windows, "lines").filter(
        position != col("first")
    )

    docs_with_spans = join_sparse_findings(
        docs, stage_as_parquet(merge_spans(duplicates, "removed_spans"))
    )
    lines = split("text", "\n")
    spans = col("removed_spans")
    deduplicated_text = array_join(filter_outside_spans(lines, spans), "\n")
    return docs_with_spans.withColumns(
        {
            "removed_spans": spans_or_empty("removed_spans"),
            "n_lines": when(col("text") != "", size(lines)).otherwise(0).cast("long"),
            "n_removed": count_covered_positions(spans_or_empty("removed_spans")),
            "kept_text": when(spans.isNull(), col("text")).otherwise(deduplicated_text),
        }
    )


def _hash_line_windows(text: Column, window: int) -> Column:
    """Return ``start, end, lines`` for each window, where ``lines`` concatenates the 64-bit hashes of its lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hex_hash = lpad(F.hex(xxhash64(line)), 16, "0")
        return when(
            line != "", struct(line_number.alias("number"), hex_hash.alias("hash"))
        )

    def build_sliding_windows(hashed_lines: Column) -> Column:
        def build_window(first_line: Column, index: Column) -> Column:
            return struct(
                first_line["number"].alias("start"),
                (hashed_lines[index + (window - 1)]["number"] + 1).alias("end"),
                unhex(
                    concat(
                        *[
                            hashed_lines[index + offset]["hash"]
                            for offset in range(window)
                        ]
                    )
                ).alias("lines"),
            )

        return transform(
            F.slice(
                hashed_lines, 1, greatest(size(hashed_lines) - (window - 1), lit(0))
            ),
            build_window,
        )

    trimmed_lines = transform(
        split(text, "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    return bind(
        array_compact(transform(trimmed_lines, hash_line)), build_sliding_windows
    )
