"""Quality filtering: two fixed rules, followed by an isolation forest over heuristic text statistics."""

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    xxhash64,
)

from quotesieve.llm.corpus import (
    get_consistent_labels,
    join_findings,
    select_keyed_texts,
    with_measures,
    anti_join_findings,
)
from quotesieve.llm.isolation_forest import IsolationForest, grow_forest
from quotesieve.llm.words import (
    Words,
    find_repeats,
    segment_ids,
    rolling_hashes,
    split_words,
    segment_sums,
    window_starts,
)
from quotesieve.session import limit_arrow_batch_size, stage_as_parquet

SYMBOLS = "[#*$%&|<>]"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_symbol_words",
    "n_letterless_words",
)

# Model features are ratios of the statistics, so length alone does not make a document an outlier.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_symbol_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)

TRAINING_ROWS = 20_000

_REPEAT_WINDOW = 3
_SCORE_BINS = 1000


class BaseRules(NamedTuple):
    """Hard limits for a document: minimum word count and maximum percentage of words in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns listed in ``STATISTICS``. All are 0 for null or empty text.

    ``word_chars`` and ``n_letters`` count code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words in trigrams that
    occur more than once in the text, including the first occurrence.
    """
    return with_measures(
        docs,
        _compute_text_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Add the rule statistics, ``base_failed``, ``anomaly_score`` and ``kept``.

    ``labels`` has columns ``doc_id, quality``, with 1 for good documents and 0 for bad. The forest is trained on a
    hash-based sample of at most ``training_rows`` good documents. Its split ranges come from all documents that pass
    the base rules, and the score threshold is calibrated on the labelled ones among them.

    Null and empty texts fail the base rules. Null labels, conflicting labels and labels without an id are ignored.
    A label applies to every row with its id. Unless both good and bad examples remain, only the base rules apply.
    Identical texts get identical results. Other columns are preserved unless an output column overwrites them.
    Empty input produces empty output.
    """
    return join_findings(docs, _with_quality_flags(docs, labels, rules, training_rows))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with their columns unchanged."""
    return anti_join_findings(
        docs,
        stage_as_parquet(
            _with_quality_flags(docs, labels, rules, training_rows)
            .filter("not kept")
            .select("key")
        ),
    )


def _with_quality_flags(
    docs: DataFrame, labels: DataFrame, rules: BaseRules, training_rows: int
) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    doc_stats = with_rule_statistics(select_keyed_texts(docs)).drop("text")
    doc_stats = doc_stats.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    with limit_arrow_batch_size(docs.sparkSession):
        distinct_stats = stage_as_parquet(doc_stats.distinct())

    passing_docs = distinct_stats.filter("not base_failed").select(
        "key", "key.doc_id", _ratio_features().alias("ratios")
    )
    labelled_docs = stage_as_parquet(
        passing_docs.join(get_consistent_labels(labels, "quality"), "doc_id")
    )
    forest = _fit_forest(passing_docs, labelled_docs, training_rows)

    @arrow_udf("double")
    def anomaly_score(ratios: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(ratios.flatten().to_numpy().reshape(-1, len(_RATIO_FEATURES)))
        )

    threshold = calibrate_threshold(
        labelled_docs.select("label", anomaly_score("ratios").alias("score"))
    )
    scored = distinct_stats.withColumn(
        "anomaly_score", anomaly_score(_ratio_features())
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") < threshold)
    )


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the rejection threshold for ``label, score`` rows, or infinity if no threshold beats chance.

    Scores at or above the threshold are rejected. The threshold maximizes balanced accuracy, with ties resolved to the
    median candidate. Only a histogram is collected to the driver.
    """
    histogram = (
        scored.groupBy(floor(col("score") * _SCORE_BINS).alias("step"), "label")
        .count()
        .collect()
    )
    good_counts = [0] * (_SCORE_BINS + 1)
    bad_counts = [0] * (_SCORE_BINS + 1)
    for bin_index, label, count in histogram:
        (good_counts if label else bad_counts)[bin_index] = count
    n_good, n_bad = sum(good_counts), sum(bad_counts)
    gains = [
        good_kept * n_bad - bad_kept * n_good
        for good_kept, bad_kept in zip(accumulate(good_counts), accumulate(bad_counts))
    ]
    if (max_gain := max(gains)) <= 0:
        return float("inf")
    best_bins = [bin_index for bin_index, gain in enumerate(gains) if gain == max_gain]
    return (best_bins[len(best_bins) // 2] + 1) / _SCORE_BINS


def _ratio_features() -> Column:
    return array(
        *[
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in _RATIO_FEATURES
        ]
    )


def _fit_forest(
    passing_docs: DataFrame, labelled_docs: DataFrame, training_rows: int
) -> IsolationForest:
    ratios = [col("ratios")[index] for index in range(len(_RATIO_FEATURES))]
    bound_exprs = [
        array(*[coalesce(agg_fn(ratio), lit(0.0)) for ratio in ratios])
        for agg_fn in (F.min, F.max)
    ]
    feature_mins, feature_maxs = passing_docs.agg(*bound_exprs).first()
    good_docs = labelled_docs.filter("label = 1").withColumn(
        "lot", xxhash64("key") / 2.0**64 + 0.5
    )
    # Pre-filter so that each task does not send a full sample's worth of rows to the driver.
    candidates = good_docs.filter(
        col("lot") <= 1.2 * training_rows / max(good_docs.count(), 1)
    )
    sample = candidates.orderBy("lot").limit(training_rows).select("ratios").collect()
    features = np.array([row.ratios for row in sample]).reshape(
        -1, len(_RATIO_FEATURES)
    )
    return grow_forest(features, np.array(feature_mins), np.array(feature_maxs))


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()
    letter_counts = pc.utf8_length(
        pc.replace_substring_regex(words.vocabulary, r"\PL+", "")
    ).to_numpy()
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts(),
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.totals(symbol_counts),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_letters": words.totals(letter_counts),
        "n_symbol_words": words.totals(symbol_counts > 0),
        "n_letterless_words": words.totals(letter_counts == 0),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    distinct_keys = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, bounds = window_starts(words, _REPEAT_WINDOW)
    hashes = rolling_hashes(words.hashes(), starts, _REPEAT_WINDOW)
    # Salt each hash with its text's index so identical windows in different texts do not match.
    repeated, _ = find_repeats(hashes + segment_ids(bounds).astype(np.uint64))
    repeat_mask = np.zeros(len(words.ids), bool)
    repeat_mask[starts[repeated, None] + np.arange(_REPEAT_WINDOW)] = True
    return segment_sums(repeat_mask, words.bounds)
