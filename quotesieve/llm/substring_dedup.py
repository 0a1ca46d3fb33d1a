"""Substring deduplication: remove every occurrence of long word sequences that are duplicated in the corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    when,
)

from quotesieve.llm.corpus import (
    join_sparse_findings,
    select_keyed_texts,
    text_or_empty,
)
from quotesieve.llm.repeats import HashedTexts, PartitionLimits, find_repeated_spans
from quotesieve.llm.spans import (
    count_covered_positions,
    filter_outside_spans,
    spans_or_empty,
)
from quotesieve.llm.words import BASES, rolling_hashes, split_words, window_starts
from quotesieve.session import stage_as_parquet


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, limits: PartitionLimits = PartitionLimits()
) -> DataFrame:
    """Add ``removed_spans`` (merged word spans), ``n_words``, ``n_removed`` and ``kept_text``.

    Every window of ``window`` consecutive words gets a Rabin-Karp hash, and the hashes are counted across the
    corpus. A word is removed if any window covering it also occurs elsewhere, in the same document or another.
    All occurrences are removed, so no tie-breaking is needed. Remaining words keep their trailing whitespace.

    Null or empty text has no words. Text shorter than a window, including null, is unchanged. Each row counts as
    an occurrence regardless of ``doc_id``, so duplicate rows have all their windows removed. Other columns pass
    through unless an output column overwrites them. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    def hash_windows(texts: pa.Array) -> HashedTexts:
        words = split_words(texts)
        word_hashes, (starts, bounds) = words.hashes(), window_starts(words, window)
        hashes, routes = (
            rolling_hashes(word_hashes, starts, window, base) for base in BASES
        )
        return HashedTexts(hashes, routes, bounds, words.counts())

    affected = find_repeated_spans(
        select_keyed_texts(docs), hash_windows, reach=window, limits=limits
    ).filter("size(spans) > 0")
    spans_by_key = stage_as_parquet(
        affected.selectExpr("key", "spans as removed_spans").dropDuplicates(["key"])
    )
    spans = col("removed_spans")
    kept_text = array_join(
        filter_outside_spans(regexp_extract_all("text", lit(r"\s*\S+\s*"), 0), spans),
        "",
    )
    return join_sparse_findings(docs, spans_by_key).withColumns(
        {
            "removed_spans": spans_or_empty("removed_spans"),
            "n_words": regexp_count(text_or_empty(), lit(r"\S+")).cast("long"),
            "n_removed": count_covered_positions(spans_or_empty("removed_spans")),
            "kept_text": when(spans.isNull(), col("text")).otherwise(kept_text),
        }
    )
