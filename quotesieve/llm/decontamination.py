"""Benchmark decontamination as a prefix-filtered set join, in built-in functions only.

A benchmark window is a set of shingles, and a document that contains the window contains them all. With the
shingles ordered by how rare the corpus finds them, the prefix that such a document must share is therefore the
first one alone. Only that is joined to the corpus. Its offset in the window says where the window would start,
the window's length says whether it fits there, and what passes both bounds is compared word for word.

However large the benchmark, the corpus's words meet a broadcast table or a Bloom filter before any shuffle.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    xxhash64,
)

from quotesieve.functions.expressions import bind
from quotesieve.llm.corpus import (
    join_sparse_findings,
    select_keyed_texts,
    split_by_possible_match,
    disable_broadcast,
    text_or_empty,
)
from quotesieve.llm.spans import count_covered_positions, merge_spans, spans_or_empty
from quotesieve.operators.bloom import BloomFilter
from quotesieve.session import stage_as_parquet

# All of ASCII but letters and digits. Java looks single characters up in a table, but tries ranges one by one.
SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]"
)

# This many prefixes, of three numbers each, are broadcast. Of more, the rarer ones are joined through a shuffle.
BROADCAST_ROWS = 1_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (maximal, of words), ``item_ids`` (sorted), ``n_hit`` and ``contaminated``.

    ``benchmark`` has ``item_id, text``. Words lie between ``SEPARATORS``, with A-Z lower-cased. A window is
    ``window`` consecutive words of an item, or all of a shorter item. A document's word is hit if it lies in any
    occurrence of a window. ``shingle`` and ``broadcast_rows`` affect only the cost.

    Null and empty texts have no words: such an item matches nothing, and such a document is clean. A window that
    several items share names them all, a repeated item counts once, and an item with a null id hits words without
    being named. Each document is judged by its text alone, whatever its id. Other columns pass through unless a
    result replaces them. An empty benchmark leaves all documents clean; no documents, no rows.
    """
    if min(window, shingle) < 1:
        raise ValueError("windows and shingles have at least one word")
    windows, item_sets = _build_benchmark_windows(benchmark, window)
    candidates = stage_as_parquet(
        _find_candidate_spans(
            select_keyed_texts(docs), windows, shingle, broadcast_rows
        )
    )
    hits = stage_as_parquet(
        _verify_candidates(
            select_keyed_texts(split_by_possible_match(docs, candidates)[0]),
            candidates,
            windows,
        )
    )

    named = hits.select("key", "item_set").distinct().join(item_sets, "item_set")
    item_ids = sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
        "item_ids"
    )
    findings = stage_as_parquet(
        merge_spans(hits, "hit_spans").join(named.groupBy("key").agg(item_ids), "key")
    )

    return join_sparse_findings(docs, findings).withColumns(
        {
            "n_words": size(_split_words(text_or_empty())).cast("long"),
            "hit_spans": spans_or_empty("hit_spans"),
            "item_ids": coalesce("item_ids", F.array()),
            "n_hit": count_covered_positions(spans_or_empty("hit_spans")),
            "contaminated": col("hit_spans").isNotNull(),
        }
    )


def _split_words(text: Column) -> Column:
    return array_remove(F.split(text, SEPARATORS), "")


def _normalized_words() -> Column:
    return _split_words(translate(text_or_empty(), ascii_uppercase, ascii_lowercase))


def _case_folded_words(text: str) -> Column:
    """Words for the filter: all letters lower-cased, which is faster and equates whatever :func:`_words` equates.

    The two replacements undo the parts of lower-casing that depend on a letter's neighbours or on the locale.
    """
    return _split_words(
        replace(replace(lower(text), lit("ς"), lit("σ")), lit("ı"), lit("i"))
    )


def _word_ngrams(words: Column, width: int) -> Column:
    """All runs of ``width`` consecutive words. Fewer words make one run, and no words make none."""

    def slide(array: Column) -> Column:
        starts = F.slice(array, 1, greatest(size(array) - (width - 1), lit(1)))
        return transform(starts, lambda _, start: F.slice(array, start + 1, width))

    return bind(words, slide)


def _build_benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Each distinct window as ``phrase, item_set``, its words joined by spaces, and each set's ``item_ids``.

    The windows of a template that many items share all have one set, so a hit stays one row.
    """
    runs = benchmark.select(
        "item_id", explode(_word_ngrams(_normalized_words(), window)).alias("words")
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    listed = runs.groupBy(array_join("words", " ").alias("phrase")).agg(item_ids)
    named = stage_as_parquet(
        listed.withColumn("item_set", unhex(sha2(to_json("item_ids"), 256)))
    )
    return named.select("phrase", "item_set"), stage_as_parquet(
        named.select("item_set", "item_ids").distinct()
    )


def _find_candidate_spans(
    texts: DataFrame, windows: DataFrame, shingle: int, broadcast_rows: int
) -> DataFrame:
    """``key, places``: the spans of a document that hold some window's rarest shingle at the right offset."""
    words = _case_folded_words("phrase")
    numbered = windows.withColumn("window_no", monotonically_increasing_id())
    runs = numbered.select(
        "window_no",
        size(words).alias("length"),
        posexplode(_word_ngrams(words, shingle)),
    )
    shingles = stage_as_parquet(
        runs.selectExpr(
            "window_no", "length", "pos as offset", "xxhash64(col) as shingle"
        )
    )
    all_widths = collect_set(least("length", lit(shingle)))
    n_distinct, widths = shingles.agg(
        approx_count_distinct("shingle"), all_widths
    ).first()

    in_corpus = _build_corpus_shingles(texts, sorted(widths) or [shingle])
    frequencies = (
        BloomFilter(shingles.select("shingle"), n_distinct)
        .candidates(in_corpus)
        .groupBy("shingle")
        .count()
    )

    # A window whose rarest shingle the corpus lacks cannot occur at all.
    by_rarity = struct(
        coalesce("count", lit(0)).alias("count"), "shingle", "offset", "length"
    )
    rarest = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window_no")
        .agg(F.min(by_rarity).alias("prefix"))
    )
    prefixes = stage_as_parquet(
        rarest.select("prefix.*").filter("count > 0").distinct()
    )

    start = col("position") - col("offset")
    end = start + col("length")
    fitting = _join_prefixes(in_corpus, prefixes, broadcast_rows).filter(
        (start >= 0) & (end <= col("n_words"))
    )
    return fitting.groupBy("key").agg(
        collect_set(struct(start.alias("start"), end.alias("end"))).alias("places")
    )


def _join_prefixes(
    in_corpus: DataFrame, prefixes: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Join on ``shingle``. The prefixes that the corpus holds most often would be hot keys, and are broadcast."""
    n_prefixes = prefixes.count()
    if n_prefixes <= broadcast_rows:
        return in_corpus.join(broadcast(prefixes), "shingle")
    common = stage_as_parquet(prefixes.orderBy(desc("count")).limit(broadcast_rows))
    likely = stage_as_parquet(
        BloomFilter(prefixes.select("shingle"), n_prefixes).candidates(in_corpus)
    )
    rare = disable_broadcast(stage_as_parquet(prefixes.subtract(common)))
    return likely.join(broadcast(common), "shingle").union(likely.join(rare, "shingle"))


def _build_corpus_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """``key, n_words, position, shingle`` for every word and width. Words hash in turn as their array does."""
    words = col("words")

    def hashes(width: int) -> Column:
        return transform(
            words,
            lambda word, at: xxhash64(
                word, *[get(words, at + n) for n in range(1, width)]
            ),
        )

    split = texts.select("key", _case_folded_words("text").alias("words")).withColumn(
        "n_words", size(words)
    )
    exploded = split.select(
        "key",
        "n_words",
        posexplode(concat(*map(hashes, widths))).alias("index", "shingle"),
    )
    return exploded.select(
        "key", "n_words", (col("index") % col("n_words")).alias("position"), "shingle"
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """``key, start, end, item_set`` for the candidate spans whose words are exactly a window's."""

    def quote(words: Column) -> Column:
        def with_phrase(place: Column) -> Column:
            quoted = F.slice(words, place["start"] + 1, place["end"] - place["start"])
            return place.withField("phrase", array_join(quoted, " "))

        return transform("places", with_phrase)

    quoted = texts.join(disable_broadcast(candidates), "key").select(
        "key", inline(bind(_normalized_words(), quote))
    )
    return quoted.join(windows, "phrase").drop("phrase")
