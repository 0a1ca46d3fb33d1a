"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006): count the open sequences by
remaining capacity (gap), and place each piece to minimize the sum of the squared counts. This keeps many gap sizes
available, so later pieces are likely to find an exact fit.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotesieve.llm.corpus import corpus_size, select_keyed_texts
from quotesieve.llm.encoding import ENCODING_BLOCK_BYTES, broadcast_encoder
from quotesieve.llm.words import lengths_to_bounds, segment_ids, text_blocks, to_binary
from quotesieve.session import limit_arrow_batch_size, stage_as_parquet

# Target size of a pool, the partition packed by one task. Each pool wastes about one sequence.
TOKENS_PER_POOL = 8_000_000

# Conservative estimates for prose, used only to size the pools. Per-row overhead is expressed in tokens.
_BYTES_PER_TOKEN = 2.5
_TOKENS_PER_ROW = 32

# Keep the cache small: packing runs last, when executor heaps are already full. Evicted words are just re-encoded.
_CACHE_BYTES = 32 << 20

_PIECE_SCHEMA = "doc_id bigint, text_hash bigint, piece int, start bigint, length bigint, token_ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    tokens_per_pool: int = TOKENS_PER_POOL,
    content: Column | str = "token_ids",
) -> DataFrame:
    """Pack documents, returning one row per piece: ``doc_id, piece, start, length, token_ids, sequence_id, offset``.

    Each document is tokenized and terminated with ``end_id``. Documents longer than ``capacity`` are split into
    full-length pieces, except that the first may be shorter. ``token_ids`` holds little-endian unsigned 32-bit
    integers. ``start`` is the piece's token offset in its document, and ``offset`` is its offset in the sequence.
    Pieces are hash-partitioned into pools, so large sources and long documents cause no skew and the result is
    independent of input order. If the token ids are not needed, pass an expression over them as ``content`` to shuffle
    that instead. Packing runs eagerly and the result is stored in the checkpoint directory.

    Null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates and rows with null ids.
    Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, _CACHE_BYTES)
    n_rows, n_bytes = corpus_size(docs)
    n_pools = max(
        1,
        math.ceil(
            (n_bytes / _BYTES_PER_TOKEN + n_rows * _TOKENS_PER_ROW) / tokens_per_pool
        ),
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch["text"], ENCODING_BLOCK_BYTES):
                yield _split_into_pieces(
                    batch[rows],
                    *get_encoder().encode(batch["text"][rows], end_id),
                    capacity,
                )

    def pack_pool(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        order = np.lexsort([pool["lot"].to_numpy(), -lengths])
        sequences = np.empty_like(order)
        offsets = np.empty_like(order)
        sequences[order], offsets[order] = place_pieces(lengths[order], capacity)
        sequence_ids = sequences * n_pools + pool["pool"][0].as_py()
        packed = pool.drop_columns(["lot", "pool"]).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    texts = select_keyed_texts(docs).select("key.doc_id", "key.text_hash", "text")
    piece_hash = xxhash64("doc_id", "text_hash", "piece").alias("lot")
    pieces = texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA).select(
        "doc_id", "piece", "start", "length", content, piece_hash
    )
    output_schema = (
        StructType([*pieces.drop("lot").schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pooled = pieces.withColumn("pool", pmod("lot", lit(n_pools)).cast("int"))
    with limit_arrow_batch_size(docs.sparkSession):
        return stage_as_parquet(
            pooled.repartitionById(n_pools, "pool")
            .groupBy("pool")
            .applyInArrow(pack_pool, output_schema)
        )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build training sequences: ``sequence_id, n_tokens, token_ids``, plus their pieces' ``doc_ids, offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[list[int], list[int]]:
    """Assign each piece a sequence and offset, in input order, using sum-of-squares bin packing.

    Ties go to the smallest gap. The original algorithm assumes unbounded input and may open a sequence just to make
    more gaps available. Pools are finite, so this version only opens one when a piece fits no existing sequence.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequences, offsets, n_sequences = [], [], 0
    for length in lengths.tolist():
        residuals = np.flatnonzero(gap_counts[length:])
        if len(residuals):
            # Decrementing a count n changes its square by 1 - 2n, incrementing by 2n + 1. Full sequences are closed.
            cost_deltas = (
                1
                - 2 * gap_counts[residuals + length]
                + np.where(residuals > 0, 2 * gap_counts[residuals] + 1, 0)
            )
            gap = int(residuals[cost_deltas.argmin()]) + length
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence = n_sequences
            n_sequences = n_sequences + 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            gap_counts[gap - length] += 1
        sequences.append(sequence)
        offsets.append(capacity - gap)
    return sequences, offsets


def _split_into_pieces(
    docs: pa.RecordBatch, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds)
    n_pieces = -(-doc_lengths // capacity)
    piece_bounds = lengths_to_bounds(n_pieces)
    doc_indices = segment_ids(piece_bounds)
    piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
    ends = doc_lengths[doc_indices] - capacity * (
        n_pieces[doc_indices] - 1 - piece_indices
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "text_hash": docs["text_hash"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": to_binary(token_ids, lengths_to_bounds(lengths)),
        }
    )
