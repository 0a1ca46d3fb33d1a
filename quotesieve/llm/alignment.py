"""Cross-tokenizer alignment: match the tokens of two vocabularies that cover the same bytes.

Texts are split into byte-range chunks, each of which yields a fragment (see :mod:`quotesieve.llm.fragments`).
Single-chunk texts are aligned without a shuffle. The chunks of longer texts are tokenised across the cluster, and
their fragments are merged by a tree reduction over adjacent fragments.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, expr, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotesieve.llm.byte_tokens import broadcast_tokenizers
from quotesieve.llm.corpus import KEY_TYPE, document_key, task_count
from quotesieve.llm.encoding import ID_TYPE
from quotesieve.llm.fragments import (
    PAIR_TYPE,
    Fragment,
    split_into_chunks,
    finalize_alignments,
    compose,
    build_fragments,
    pack_pairs,
    unpack_links,
    unpack_pairs,
)
from quotesieve.llm.words import (
    lengths_to_bounds,
    from_binary,
    segment_sums,
    text_blocks,
    to_binary,
)

CHUNK_BYTES = 32 << 10

_POSITION_COLUMNS = ["key", "place", "n_rows"]
_CHUNK_SCHEMA = "context binary, start bigint, end bigint"
_FRAGMENT_SCHEMA = "faithful boolean, a_ids binary, b_ids binary, sizes binary"
_ALIGNMENT_SCHEMA = f"{_FRAGMENT_SCHEMA}, links binary"
_CHUNKED_BYTES_PER_TASK = 32 << 20
# Alignment uses about fifty times as much memory as the input text.
_BLOCK_BYTES = 512 << 10

Columns = dict[str, pa.Array | np.ndarray]


class DerivedColumns(NamedTuple):
    """Extra columns, declared in the DDL ``schema``, that ``compute`` derives from a block of alignments.

    ``compute`` runs in the alignment worker. A Python UDF applied to the result would need a second worker per task.
    """

    schema: str
    compute: Callable[[Columns], Columns]


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    derived: DerivedColumns | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = 16,
) -> DataFrame:
    """Return ``doc_id, faithful, a_ids, b_ids, sizes, links`` and the lengths ``n_a, n_b, n_groups, n_links`` per row.

    Both tokenizers (byte-level or SentencePiece files) encode the text with a leading space. The tokens are split into
    groups at the end offsets common to both. ``sizes`` holds each group's A and B token counts, and ``links`` the ids
    of its last A and B tokens. All four arrays are binary-encoded 32-bit integers, and ``links`` is compressed.
    ``chunk_bytes`` and ``fan_in`` affect only performance.

    Null or empty texts have no tokens. A text that fails to round-trip through either tokenizer also has none, and is
    not ``faithful``. Very long texts are aligned in full. Every input row produces one output row, including duplicate
    rows and those with a null or duplicate id. Other columns are ignored, and empty input produces empty output.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            "a chunk has at least one byte, and a round composes at least two fragments"
        )
    get_tokenizers = broadcast_tokenizers(docs.sparkSession, a_path, b_path)
    prefixed_text = (
        when(col("text") != "", concat(lit(" "), "text")).otherwise("").cast("binary")
    )
    texts = docs.select(document_key().alias("key"), prefixed_text.alias("context"))
    texts = texts.selectExpr("*", "0L as start", "bigint(length(context)) as end")
    result_schema = (
        f"{_ALIGNMENT_SCHEMA}, {derived.schema}" if derived else _ALIGNMENT_SCHEMA
    )

    def tokenize(chunks: pa.RecordBatch) -> Columns:
        return build_fragments(chunks, get_tokenizers())

    def finalize(complete_fragments: Columns) -> Columns:
        alignments = finalize_alignments(complete_fragments)
        return alignments | derived.compute(alignments) if derived else alignments

    short_texts = texts.where(col("end") <= chunk_bytes)
    long_texts = texts.where(col("end") > chunk_bytes)
    aligned = _map_blocks(
        short_texts,
        ["key"],
        "context",
        lambda chunks: finalize(tokenize(chunks)),
        result_schema,
    )
    max_text_bytes, n_bytes = long_texts.agg(F.max("end"), F.sum("end")).first()
    if max_text_bytes:
        chunks = _distribute_chunks(
            long_texts,
            chunk_bytes,
            task_count(docs.sparkSession, n_bytes, _CHUNKED_BYTES_PER_TASK),
        )
        fragments = _map_blocks(
            chunks, _POSITION_COLUMNS, "context", tokenize, _FRAGMENT_SCHEMA
        )
        span_bytes = chunk_bytes * fan_in
        while span_bytes < max_text_bytes:
            fragments = _merge_fragments(fragments, fan_in, dict, _FRAGMENT_SCHEMA)
            span_bytes = span_bytes * fan_in
        merged = _merge_fragments(fragments, fan_in, finalize, result_schema)
        per_row = merged.withColumn("n_rows", explode(sequence(lit(1), "n_rows")))
        aligned = aligned.unionByName(per_row.drop("place", "n_rows"))

    length_specs = {
        "n_a": ("a_ids", 4),
        "n_b": ("b_ids", 4),
        "n_groups": ("sizes", 8),
        "n_links": ("sizes", 8),
    }
    length_cols = [
        expr(f"length({column}) div {width} as {name}")
        for name, (column, width) in length_specs.items()
    ]
    return aligned.select("key.doc_id", *aligned.drop("key").columns, *length_cols)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return corpus-wide ``a_id, b_id, n_links``, with ``is_best`` marking the most frequent A ids for each B id.

    When two tokens end at the same offset, one is a suffix of the other. The number of pairs is therefore bounded by
    the number of suffixes in the vocabularies, regardless of corpus size, and each task emits each pair once.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.empty(0, PAIR_TYPE)
        counts = np.empty(0, np.int64)
        for links in (
            batch["links"][rows]
            for batch in batches
            for rows in text_blocks(batch["links"])
        ):
            block_counts = pc.value_counts(unpack_links(links)[0])
            pairs, indices = np.unique(
                np.concatenate([pairs, block_counts.field("values")]),
                return_inverse=True,
            )
            counts = np.bincount(
                indices, np.concatenate([counts, block_counts.field("counts")])
            ).astype(np.int64)
        yield pa.record_batch(
            [*unpack_pairs(pairs).astype(np.int64), counts], ["a_id", "b_id", "n_links"]
        )

    partial_counts = aligned.select("links").mapInArrow(
        count_partition, "a_id bigint, b_id bigint, n_links bigint"
    )
    totals = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("n_links").alias("n_links")
    )
    return totals.withColumn(
        "is_best", expr("n_links = max(n_links) over (partition by b_id)")
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` with ``n_best`` (number of best links, including ties) and ``count_sum`` (total link counts).

    ``counts`` comes from :func:`count_links`, whose bounded size makes it safe to broadcast. If it was computed on
    another corpus, missing pairs count as 0. Other columns pass through unless an output column overwrites them.
    """
    table = counts.toArrow()
    # Append a zero as the default value for missing pairs.
    lookups = {
        name: np.append(table[name].to_numpy(), 0) for name in ("is_best", "n_links")
    }
    broadcast = aligned.sparkSession.sparkContext.broadcast(
        (pack_pairs(table["a_id"], table["b_id"]), lookups)
    )

    def score_block(block: pa.RecordBatch) -> Columns:
        (links, bounds), (pairs, pair_stats) = (
            unpack_links(block["links"]),
            broadcast.value,
        )
        indices = pc.index_in(links, pa.array(pairs)).fill_null(len(pairs)).to_numpy()
        n_best, count_sum = (
            segment_sums(pair_stats[name][indices], bounds)
            for name in ("is_best", "n_links")
        )
        return {"n_best": n_best, "count_sum": count_sum}

    df = aligned.drop("n_best", "count_sum")
    return _map_blocks(
        df,
        df.drop("links").columns,
        "links",
        score_block,
        "n_best bigint, count_sum bigint",
    )


def format_groups(alignments: Columns) -> pa.Array:
    """Format each alignment's groups as decimal ids, e.g. ``a1,a2|b1;a3|b2,b3``; empty if there are no tokens."""
    run_lengths, run_bounds = from_binary(alignments["sizes"], ID_TYPE)
    is_b = np.repeat(np.tile([False, True], len(run_lengths) // 2), run_lengths)
    run_ends = lengths_to_bounds(run_lengths)
    ids = np.empty(len(is_b), ID_TYPE)
    ids[~is_b], ids[is_b] = (
        from_binary(alignments[name], ID_TYPE)[0] for name in ("a_ids", "b_ids")
    )
    # Multiply each id by ten to add a placeholder digit, which is then overwritten with the separator.
    digits, id_bounds = from_binary(pa.array(ids * 10).cast(pa.string()), np.uint8)
    text = np.insert(digits, id_bounds[np.flatnonzero(ids == 0)], ord("0"))
    ends = id_bounds + lengths_to_bounds(ids == 0)
    (
        text[ends[1:] - 1],
        text[ends[run_ends[1::2]] - 1],
        text[ends[run_ends[2::2]] - 1],
    ) = b",|;"
    return pc.ascii_rtrim(
        to_binary(text, ends[run_ends[run_bounds]]).view(pa.string()), ";"
    )


def _distribute_chunks(texts: DataFrame, chunk_bytes: int, n_tasks: int) -> DataFrame:
    """Split long texts into evenly partitioned chunks indexed by ``place``. Deduplicate, counting in ``n_rows``."""
    schema = to_arrow_schema(
        StructType.fromDDL(f"key {KEY_TYPE}, place bigint, {_CHUNK_SCHEMA}")
    )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["context"]):
                chunks = split_into_chunks(text.as_py(), chunk_bytes)
                columns = [
                    pa.repeat(key, len(chunks)),
                    np.arange(len(chunks)),
                    *map(list, zip(*chunks)),
                ]
                yield pa.record_batch(columns, schema=schema)

    chunks = texts.mapInArrow(
        split_texts, f"key {KEY_TYPE}, place bigint, {_CHUNK_SCHEMA}"
    )
    distinct_chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("n_rows"))
    return distinct_chunks.repartition(n_tasks, "key", "place")


def _merge_fragments(
    fragments: DataFrame,
    fan_in: int,
    finalize: Callable[[Columns], Columns],
    result_schema: str,
) -> DataFrame:
    """Run one reduction round: merge every ``fan_in`` adjacent fragments of a text and apply ``finalize``."""

    def merge_group(group: pa.Table) -> pa.Table:
        sorted_rows = group.sort_by("before").select(Fragment._fields).to_pylist()
        merged = reduce(compose, (Fragment(**row) for row in sorted_rows))
        columns = finalize(
            {name: pa.array([value]) for name, value in merged._asdict().items()}
        )
        return pa.table({name: group[name][:1] for name in _POSITION_COLUMNS} | columns)

    reindexed = fragments.withColumns(
        {"before": col("place"), "place": expr(f"place div {fan_in}")}
    )
    return reindexed.groupBy(*_POSITION_COLUMNS).applyInArrow(
        merge_group, f"key {KEY_TYPE}, place bigint, n_rows bigint, {result_schema}"
    )


def _map_blocks(
    df: DataFrame,
    keep_cols: list[str],
    size_col: str,
    compute: Callable[[pa.RecordBatch], Columns],
    result_schema: str,
) -> DataFrame:
    """Apply ``compute`` to blocks limited by the byte size of ``size_col``, passing ``keep_cols`` through."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in text_blocks(batch[size_col], _BLOCK_BYTES)
        ):
            yield pa.record_batch(
                {name: block[name] for name in keep_cols} | compute(block)
            )

    return df.mapInArrow(
        map_partition,
        StructType(
            [
                *(df.schema[name] for name in keep_cols),
                *StructType.fromDDL(result_schema),
            ]
        ),
    )
