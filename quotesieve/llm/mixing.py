"""Mix sources to target weights using capped water-filling and seeded sampling of full and fractional epochs.

Each source's target is split into full epochs and a fractional epoch. For the fractional epoch, a seeded hash assigns
documents to buckets (the ``lot`` column) of a few hundred. Whole buckets are selected until the next would exceed the
target, and only that boundary bucket is sampled per document. The sampling plan for a source of any size therefore
fits in one small row, which avoids shuffling the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sha2,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from quotesieve.functions.numbers import finite_or_null, zero_if_null
from quotesieve.llm.corpus import disable_broadcast, temp_column_name, text_or_empty
from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.skew import with_running_total
from quotesieve.session import stage_as_parquet

DOCUMENTS_PER_BUCKET = 256

# Each source row holds a fixed-length key and at most one bucket's hashes, so this many rows take about 20 MB.
BROADCAST_SOURCES = 8192

_RANDOM_RESOLUTION = 1 << 53


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    size: Column | None = None,
    lot_size: int = DOCUMENTS_PER_BUCKET,
    broadcast_sources: int = BROADCAST_SOURCES,
) -> DataFrame:
    """Add each document's ``size``, ``copies`` and ``taken``, and its source's ``source_size`` and ``target``.

    ``budget`` (default: the corpus size) is allocated across sources by :func:`water_fill`. ``weights`` has columns
    ``source, weight``. Size is the word count unless ``size`` overrides it, and ``taken`` is ``copies * size``.
    Documents are never split, and copy counts within a source differ by at most one. A source deviates from its target
    by at most half its largest document, and usually by about its smallest. The result depends on the rows and the
    seed, not on row order or partitioning.

    Null or empty text has size 0 and no copies. Null is treated as a regular source. Weights are summed per source,
    and a source with no positive weight gets no budget. Rows with the same source, id and text are all counted and
    sampled together. Null ids are allowed. Other columns are preserved unless an output column overwrites them.
    Empty input produces empty output.
    """
    if (
        max_epochs <= 0
        or min(lot_size, broadcast_sources) < 1
        or (budget is not None and budget < 0)
    ):
        raise ValueError(
            "epochs, lots and the broadcast limit must be positive, and a budget cannot be negative"
        )
    size = (
        regexp_count(text_or_empty(), lit(r"\S+"))
        if size is None
        else greatest(size, lit(0))
    )
    doc_cols = {
        "size": size.cast("long"),
        "draw": xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty()),
    }
    doc_stats = stage_as_parquet(
        docs.select(
            _source_key().alias("key"),
            *[value.alias(name) for name, value in doc_cols.items()]
        )
    )

    sources = stage_as_parquet(_join_source_weights(doc_stats, weights, lot_size))
    agg_exprs = (
        count("*"),
        zero_if_null(F.sum("source_size")),
        zero_if_null(F.max("n_lots")),
    )
    n_sources, corpus_size, max_buckets = sources.agg(*agg_exprs).first()

    def join_on_source(
        df: DataFrame, per_source: DataFrame, join_key: str = "key"
    ) -> DataFrame:
        if n_sources <= broadcast_sources:
            return df.join(broadcast(per_source), join_key)
        return _skew_join_sources(df, per_source, join_key, sources, broadcast_sources)

    targets = _with_epochs(
        water_fill(sources, corpus_size if budget is None else budget, max_epochs)
    )
    bucketed = join_on_source(
        doc_stats.filter("size > 0"), targets.select("key", "n_lots", "fraction")
    )
    bucketed = bucketed.withColumn("lot", pmod("draw", "n_lots"))
    boundary_buckets = stage_as_parquet(_find_boundary_buckets(bucketed, max_buckets))
    boundary_docs = join_on_source(bucketed, boundary_buckets).filter("lot = last_lot")
    sampling_plans = stage_as_parquet(
        targets.join(_sample_boundary_buckets(boundary_docs), "key", "left")
    )

    join_key = temp_column_name(docs)
    keyed = docs.withColumn(join_key, _source_key())
    plan_col = temp_column_name(keyed)
    joined = join_on_source(
        keyed,
        sampling_plans.select(col("key").alias(join_key), struct("*").alias(plan_col)),
        join_key,
    )
    plan = col(plan_col)
    bucket = pmod(doc_cols["draw"], col(plan_col)["n_lots"])
    in_boundary_sample = (bucket == plan["last_lot"]) & array_contains(
        plan["chosen"], doc_cols["draw"]
    )
    extra_copy = zero_if_null(
        ((bucket < plan["last_lot"]) | in_boundary_sample).cast("long")
    )
    return (
        joined.withColumns(
            {
                "size": doc_cols["size"],
                "source_size": plan["source_size"],
                "target": plan["target"],
            }
        )
        .withColumn(
            "copies", when(col("size") > 0, plan["epochs"] + extra_copy).otherwise(0)
        )
        .withColumn("taken", col("copies") * col("size"))
        .drop(join_key, plan_col)
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a zero-based ``epoch``."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``source_size, weight`` rows by allocating the budget by weight, capped at ``max_epochs``.

    Each iteration clamps sources that exceed their cap and redistributes the remaining budget among the others. An
    iteration is one aggregation, so sources are never collected to the driver. If every weighted source is clamped,
    the targets sum to less than the budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    allocation, prev_n_clamped = lit(0.0), -1
    while True:
        is_clamped = allocation > cap
        n_clamped, clamped_total, unclamped_weight = sources.agg(
            count_if(is_clamped),
            zero_if_null(F.sum(when(is_clamped, cap))),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if n_clamped <= prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = weight * float(budget - clamped_total) / unclamped_weight
        prev_n_clamped = n_clamped


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources in code point order (nulls last)."""
    sources = stage_as_parquet(
        docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    )
    ranked = with_ranks(sources, [], {"place": [SortKey("unnamed"), SortKey("source")]})
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def _source_key() -> Column:
    """Return a non-null join key for the source that stays short regardless of the name's length."""
    return coalesce(unhex(sha2(col("source").cast("string"), 256)), lit(b""))


def _join_source_weights(
    doc_stats: DataFrame, weights: DataFrame, lot_size: int
) -> DataFrame:
    keyed_weights = weights.select(
        _source_key().alias("key"),
        finite_or_null(col("weight").cast("double")).alias("weight"),
    )
    valid_weights = (
        keyed_weights.filter("weight > 0")
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"))
    )
    n_buckets = ceil(count("*") / lot_size).alias("n_lots")
    source_sizes = doc_stats.groupBy("key").agg(
        F.sum("size").alias("source_size"), n_buckets
    )
    return source_sizes.join(valid_weights, "key", "left").fillna(0.0, ["weight"])


def _skew_join_sources(
    df: DataFrame, per_source: DataFrame, join_key: str, sources: DataFrame, limit: int
) -> DataFrame:
    """Use a broadcast join for the largest sources to avoid skew, and a shuffle join for the rest."""
    hot_keys = (
        sources.orderBy(desc("n_lots"), "key")
        .limit(limit)
        .select(col("key").alias(join_key))
    )
    hot_keys = broadcast(stage_as_parquet(hot_keys))
    broadcast_joined = df.join(
        broadcast(per_source.join(hot_keys, join_key, "left_semi")), join_key
    )
    return broadcast_joined.union(
        df.join(hot_keys, join_key, "left_anti").join(
            disable_broadcast(per_source), join_key
        )
    )


def _with_epochs(targets: DataFrame) -> DataFrame:
    """Split each target into full ``epochs`` and the remaining size, ``fraction``."""
    with_full_epochs = targets.withColumn(
        "epochs", zero_if_null(floor(try_divide("target", "source_size")))
    )
    return with_full_epochs.withColumn(
        "fraction", expr("target - epochs * source_size")
    )


def _find_boundary_buckets(bucketed: DataFrame, max_buckets: int) -> DataFrame:
    """Return the boundary bucket (``last_lot``) of each source's fractional epoch and the size ``wanted`` from it."""
    bucket_sizes = stage_as_parquet(
        bucketed.filter("fraction > 0")
        .groupBy("key", "fraction", "lot")
        .agg(F.sum("size").alias("size"))
    )
    running_totals = with_running_total(
        bucket_sizes, ["key"], "lot", "before", F.sum, col("size"), max_buckets
    )
    boundary_buckets = running_totals.withColumn(
        "wanted", col("fraction") - zero_if_null("before")
    ).filter("wanted > 0 and wanted <= size")
    return boundary_buckets.selectExpr("key", "lot as last_lot", "wanted")


def _sample_boundary_buckets(boundary_docs: DataFrame) -> DataFrame:
    """Sample each source's boundary bucket, returning the selected document hashes in ``chosen``.

    Documents are processed largest first, each with the probability that meets the remaining target in expectation,
    so small documents offset the sampling error of large ones. The decision is deterministic when either selecting or
    skipping a document would force a larger error.
    """

    def sample_document(state: Column, document: Column) -> Column:
        size = document["size"]
        needed = state["need"]
        available = state["left"]
        excess = greatest(size - needed, lit(0.0))
        shortfall = greatest(needed - (available - size), lit(0.0))
        random_value = (
            pmod(xxhash64(document["draw"]), lit(_RANDOM_RESOLUTION))
            / _RANDOM_RESOLUTION
        )
        is_selected = when(
            excess == shortfall, random_value * available < needed
        ).otherwise(excess < shortfall)
        selected = concat(state["chosen"], array(document["draw"]))
        next_state = state.withField("left", available - size)
        return when(
            is_selected,
            next_state.withField("need", needed - size).withField("chosen", selected),
        ).otherwise(next_state)

    bucket_cols = ["key", "last_lot", "wanted"]
    documents = boundary_docs.groupBy(*bucket_cols, "draw").agg(
        F.sum("size").alias("size")
    )
    largest_first = sort_array(collect_list(struct("size", "draw")), asc=False)
    buckets = documents.groupBy(*bucket_cols).agg(
        largest_first.alias("documents"), F.sum("size").alias("left")
    )
    initial_state = struct("wanted", "left", array()).cast(
        "struct<need: double, left: bigint, chosen: array<bigint>>"
    )
    return buckets.select(
        "key",
        "last_lot",
        aggregate("documents", initial_state, sample_document)["chosen"].alias(
            "chosen"
        ),
    )
