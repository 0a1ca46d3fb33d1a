"""Exact Jaccard self-join of word-shingle sets using a token-group matrix, followed by connected components.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Documents with too many unshared shingles to have any match are pruned, and identical sets are deduplicated.
2. Similar sets are grouped by a MinHash signature. Poor grouping increases run time but never loses a link.
3. The matrix holds each group's union of shingles. Each set probes it with enough of its rarest shingles that a group
   containing none of them cannot reach the threshold. A group's hit count bounds the overlap with its members.
4. A block is a candidate only if its set sizes let that bound reach the threshold, and its members are compared only
   if the overlap with the block's union is large enough.

A large bucket of near-duplicates is split into blocks of bounded size. Sets similar to its anchor, the most
representative member, are linked to the anchor and form one group that needs no further internal comparisons.
"""

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotesieve.llm.corpus import (
    KEY_TYPE,
    join_findings,
    document_key,
    select_keyed_texts,
    split_by_possible_match,
    task_count,
    disable_broadcast,
    temp_column_name,
)
from quotesieve.llm.repeats import HashedTexts, find_repeated_spans
from quotesieve.llm.shingle_sets import BitsetBlock, ShingleSet, compute_shingle_sets
from quotesieve.llm.spans import count_covered_positions
from quotesieve.llm.words import lengths_to_bounds, segment_sums, text_blocks
from quotesieve.operators.bloom import BloomFilter
from quotesieve.operators.components import find_component_roots
from quotesieve.session import limit_arrow_batch_size, stage_as_parquet

SETS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 500_000
_LINKS_PER_BATCH = 10_000
_ROUNDS_PER_TASK = 32

_SHINGLE_SET_SCHEMA = (
    f"key {KEY_TYPE}, size bigint, n_rows bigint, fingerprint binary, signature bigint, oddness double, "
    "shingles array<bigint>"
)


def near_duplicate_components(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``is_first``, which marks the first document of each component.

    A document's set holds its distinct n-grams of ``shingle`` words, with A-Z lowercased; a shorter document yields
    one shingle. Two documents are linked if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the connected component, including the document's own.

    A null text, or one without words, has an empty set and no links. Rows that share an id are separate documents,
    and duplicate rows get the same result. Null ids sort last, so ``component_id`` is null only if every id in the
    component is null. Other columns pass through unless a result column overwrites them. Empty input returns no rows.
    """
    return join_findings(
        docs, _components(docs, shingle, percent, sets_per_block).drop("n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first document of each component, with its columns unchanged. Duplicate rows are kept only once."""
    duplicates = stage_as_parquet(
        _components(docs, shingle, percent, SETS_PER_BLOCK).filter(
            "not is_first or n_rows > 1"
        )
    )
    (candidates, unmatched), key_col = split_by_possible_match(
        docs, duplicates
    ), temp_column_name(docs)
    keys_to_drop = disable_broadcast(
        duplicates.filter("not is_first").select(col("key").alias(key_col))
    )
    deduplicated = candidates.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return unmatched.union(
        deduplicated.join(keys_to_drop, key_col, "left_anti").drop(key_col)
    )


def _components(
    docs: DataFrame, width: int, percent: int, sets_per_block: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles have at least one word, and the similarity lies in (0, 100]"
        )
    with limit_arrow_batch_size(docs.sparkSession):
        doc_stats = stage_as_parquet(_counted(select_keyed_texts(docs), width, percent))
        candidates = stage_as_parquet(
            _build_shingle_sets(docs, doc_stats.filter("is_hopeful"), width)
        )
    # Staging materializes the ids, so it does not matter that a retried task may assign different ones.
    distinct = (
        candidates.drop("key")
        .dropDuplicates(["fingerprint"])
        .withColumn("set_id", monotonically_increasing_id())
    )
    sets = stage_as_parquet(
        _assign_blocks(stage_as_parquet(distinct), percent, sets_per_block)
    )

    anchor_links = sets.filter("connected").select(
        "set_id", col("anchor_id").alias("other")
    )
    block_links = _find_verified_links(
        sets,
        stage_as_parquet(_find_candidate_blocks(sets, percent)),
        percent,
        sets_per_block,
    )
    with limit_arrow_batch_size(docs.sparkSession):
        roots = find_component_roots(
            anchor_links.union(block_links), "set_id", "other"
        ).withColumnRenamed("node", "set_id")

    set_roots = sets.join(roots, "set_id", "left").select(
        "fingerprint", coalesce("root", "set_id").alias("root")
    )
    doc_cols = ["key", "size", "n_rows"]
    members = stage_as_parquet(
        candidates.join(set_roots, "fingerprint").select(*doc_cols, "root").distinct()
    )
    first_keys = stage_as_parquet(
        members.groupBy("root").agg(F.min("key").alias("first"))
    )
    singletons = doc_stats.filter("not is_hopeful").select(
        *doc_cols, col("key").alias("first")
    )
    all_docs = (
        members.join(first_keys, "root").select(*doc_cols, "first").union(singletons)
    )
    component_exprs = ["first.doc_id as component_id", "key = first as is_first"]
    return all_docs.selectExpr("key", "n_rows", "size as n_shingles", *component_exprs)


def _counted(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each distinct document's ``size``, ``n_rows``, and whether it may have a match (``is_hopeful``).

    A match can lack at most ``100 - percent`` percent of a set. Sampling twice that fraction of the hash range
    therefore prunes nearly every document that has no match, and never prunes one that has. ``n_own`` counts the
    shingles known to be unique to the document, and ``first_shared`` is the index of the smallest one that is not.
    """
    sample_fraction = min(1.0, max(2 * (100 - percent), 10) / 100)
    cutoff = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def sample_shingles(block: pa.Array) -> HashedTexts:
        shingles, bounds = compute_shingle_sets(block, width)
        is_sampled = shingles <= cutoff
        hashes = shingles[is_sampled].view(np.uint64)
        return HashedTexts(
            hashes,
            hashes << 16,
            lengths_to_bounds(segment_sums(is_sampled, bounds)),
            np.diff(bounds),
        )

    n_unshared = (col("n_hashes") - count_covered_positions("spans")).alias("n_own")
    first_shared = coalesce(get("spans", 0)["start"], lit(0)).alias("first_shared")
    repeats = find_repeated_spans(
        texts, sample_shingles, reach=1, hashes_per_word=sample_fraction
    )
    by_doc = repeats.select("key", "size", n_unshared, first_shared).groupBy(
        "key", "size", "n_own", "first_shared"
    )
    is_candidate = (col("size") > 0) & _meets_threshold(
        col("size") - col("n_own"), "size", percent
    )
    return by_doc.agg(count("*").alias("n_rows")).withColumn("is_hopeful", is_candidate)


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Build each candidate document's shingle set and its 128-bit ``fingerprint``. No other text is shuffled.

    ``signature`` is the smallest shingle that is not unique to the document, so its own edits do not separate it
    from its near-duplicates. ``oddness`` is the fraction of shingles known to be unique to the document.
    """

    def compute_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in text_blocks(batch["text"])
        ):
            shingles, bounds = compute_shingle_sets(block["text"], width)
            computed = {
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, np.split(shingles, bounds[1:-1])),
                    pa.binary(),
                ),
                "signature": shingles[bounds[:-1] + block["first_shared"].to_numpy()],
                "oddness": block["n_own"].to_numpy() / np.diff(bounds),
                "shingles": pa.ListArray.from_arrays(bounds, shingles),
            }
            yield pa.record_batch(
                {name: block[name] for name in ("key", "size", "n_rows")} | computed
            )

    return (
        select_keyed_texts(split_by_possible_match(docs, candidates)[0])
        .join(disable_broadcast(candidates), "key")
        .mapInArrow(compute_sets, _SHINGLE_SET_SCHEMA)
    )


def _assign_blocks(sets: DataFrame, percent: int, sets_per_block: int) -> DataFrame:
    """Add each set's ``group``, ``block``, ``crowd`` (the size of its signature bucket) and ``connected``.

    Each group is a single block, except for the sets of a large bucket that are ``connected`` to its ``anchor_id``.
    """
    n_parts = greatest(
        ceil(count("*") / sets_per_block), ceil(F.sum("size") / _SHINGLES_PER_BLOCK)
    )
    anchor_id = F.min(struct("oddness", "set_id"))["set_id"]
    buckets = sets.groupBy("signature").agg(
        count("*").alias("crowd"),
        n_parts.alias("n_parts"),
        anchor_id.alias("anchor_id"),
    )
    anchors = sets.select(
        col("set_id").alias("anchor_id"), col("shingles").alias("anchor")
    )
    large_buckets = buckets.filter("n_parts > 1").join(anchors, "anchor_id")
    # Staging this side lets the join split a skewed bucket, such as one that holds a third of all sets.
    buckets = stage_as_parquet(
        large_buckets.unionByName(
            buckets.filter("n_parts = 1"), allowMissingColumns=True
        )
    )

    n_common = array_size(array_intersect("shingles", "anchor")).cast("long")
    is_similar = (100 + percent) * n_common >= percent * (
        col("size") + array_size("anchor")
    )
    assigned = sets.join(buckets, "signature").withColumns(
        {
            "connected": coalesce(is_similar, lit(False)),
            "part": pmod(xxhash64("fingerprint"), "n_parts"),
        }
    )
    return assigned.select(
        *[
            "set_id",
            "fingerprint",
            "size",
            "shingles",
            "crowd",
            "connected",
            "anchor_id",
        ],
        xxhash64("signature", when(col("connected"), -1).otherwise(col("part"))).alias(
            "group"
        ),
        xxhash64("signature", "connected", "part").alias("block"),
    )


def _find_candidate_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``set_id, block`` for the blocks in other groups that may contain a match for the set.

    Similarity is symmetric, so only the set from the smaller bucket probes for the other.
    """
    postings = sets.select(
        "set_id",
        "size",
        "block",
        "crowd",
        "group",
        explode("shingles").alias("shingle"),
    )
    in_several_groups = (F.min("group") != F.max("group")).alias("in_several_groups")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n_holders"), in_several_groups
    )
    # A shingle found in only one group yields no cross-group candidates, so the matrix omits it.
    cross_group = stage_as_parquet(
        shingle_stats.filter("in_several_groups").select("shingle", "n_holders")
    )
    shared = stage_as_parquet(
        BloomFilter(cross_group.select("shingle"), cross_group.count())
        .candidates(postings)
        .join(cross_group, "shingle")
    )
    matrix = stage_as_parquet(
        shared.select("shingle", struct("crowd", "group").alias("host")).distinct()
    )

    # Prefix filter: a group with none of a set's probed shingles shares at most the rest, one short of the threshold.
    by_frequency = Window.partitionBy("set_id").orderBy(desc("n_holders"), "shingle")
    prefixes = shared.withColumn("place", row_number().over(by_frequency)).filter(
        _meets_threshold(col("place"), "size", percent)
    )
    query_group = struct("crowd", "group").alias("home")
    probes = prefixes.groupBy("shingle", "block", query_group).agg(
        sort_array(collect_list("set_id")).alias("askers")
    )
    hits = probes.join(matrix, "shingle").filter("home < host")
    # Near-duplicates probe the same shingles, so aggregate identical set id lists before exploding them.
    partial_counts = (
        hits.groupBy("host.group", "askers")
        .count()
        .select("group", "count", explode("askers").alias("set_id"))
    )
    hit_counts = partial_counts.groupBy("set_id", "group").agg(
        F.sum("count").alias("n_hits")
    )

    blocks = sets.groupBy("group", "block").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    with_sizes = hit_counts.join(sets.select("set_id", "size"), "set_id").join(
        blocks, "group"
    )
    # A member's overlap is at most the hits plus the unprobed shingles; similarity is highest if it has no others.
    max_overlap = least(
        col("n_hits") + expr(f"({percent} * size - 1) div 100"), "largest"
    )
    with_bounds = with_sizes.withColumn(
        "least_union", col("size") + greatest("smallest", max_overlap) - max_overlap
    )
    return with_bounds.filter(
        _meets_threshold(max_overlap, "least_union", percent)
    ).select("set_id", "block")


def _meets_threshold(numerator: Column, denominator_col: str, percent: int) -> Column:
    return 100 * numerator.cast("long") >= percent * col(denominator_col)


def _find_verified_links(
    sets: DataFrame, candidates: DataFrame, percent: int, sets_per_block: int
) -> DataFrame:
    """Return ``set_id, other``: enough verified links to preserve the connectivity of all links within or into blocks.

    A block with many query sets is processed in several rounds (``turn``). Rounds are range-partitioned to balance
    the number of sets per task.
    """
    rounds = stage_as_parquet(
        candidates.groupBy("block").agg(
            ceil(count("*") / sets_per_block).alias("n_turns")
        )
    )
    indexed_sets = sets.join(rounds, "block", "left").filter(
        "n_turns is not null or (crowd > 1 and not connected)"
    )
    round_expr = "explode(sequence(0, coalesce(n_turns, 1) - 1)) as turn"
    members = indexed_sets.selectExpr(
        "block", round_expr, "false as visits", "connected", "set_id", "shingles"
    )
    queries = (
        candidates.join(rounds, "block")
        .join(sets.select("set_id", "shingles"), "set_id")
        .withColumn("turn", pmod(xxhash64("set_id"), "n_turns"))
        .selectExpr(
            "block",
            "turn",
            "true as visits",
            "false as connected",
            "set_id",
            "shingles",
        )
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = _iter_links_by_round(batches, percent)
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*link_batch))), ["set_id", "other"]
            )

    n_tasks = task_count(
        sets.sparkSession,
        sets.count() + candidates.count(),
        _ROUNDS_PER_TASK * sets_per_block,
    )
    partitioned = members.union(queries).repartitionByRange(n_tasks, "block", "turn")
    members_first = partitioned.sortWithinPartitions(
        "block", "turn", "visits", "set_id"
    )
    return members_first.mapInArrow(find_links, "set_id bigint, other bigint")


def _iter_links_by_round(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield each round's links. Block members arrive first and are buffered; query sets are streamed against them."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple, ShingleSet]]:
        group_keys = zip(
            *(
                batch[name].to_pylist()
                for name in ("block", "turn", "visits", "connected")
            )
        )
        ends = np.cumsum(batch["shingles"].value_lengths().to_numpy())
        shingles = np.split(batch["shingles"].flatten().to_numpy(), ends[:-1])
        return zip(group_keys, map(ShingleSet, batch["set_id"].to_pylist(), shingles))

    for (_, round_index, is_query, connected), group in groupby(
        chain.from_iterable(map(iter_rows, batches)), itemgetter(0)
    ):
        sets = map(itemgetter(1), group)
        if not is_query:
            members = list(sets)
            block = BitsetBlock(members, percent, connected)
            sets = members if round_index == 0 and not connected else []
        for query in sets:
            yield from (
                (query.set_id, other)
                for other in block.join(query.shingles)
                if other != query.set_id
            )
