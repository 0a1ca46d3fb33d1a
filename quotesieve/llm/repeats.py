"""Distributed detection of duplicate hashes across a corpus.

There is about one hash per word, so one Spark row per hash would be many times larger than the corpus. Instead, a
task hashes a block of documents, deduplicates locally, and shuffles each distinct hash once, packed into one row
per hash bucket (*cell*) at twelve bytes per hash. Duplicate positions are then sent back to their source block,
whose index maps them to documents. Tasks stream cells in Spark's sort order and hold one in memory at a time.

A large corpus has too many cells for a block to address directly, so hashes are routed through a butterfly network.
Each level resolves one digit of the cell id, and an intermediate cell treats its input as a new block. This bounds
every cell's fan-in and limits skew: even a passage shared by all documents arrives only once per sender.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotesieve.llm.corpus import KEY_TYPE, corpus_size, task_count
from quotesieve.llm.spans import SPANS_TYPE
from quotesieve.llm.words import (
    BASES,
    BLOCK_BYTES,
    BYTES_PER_WORD,
    lengths_to_bounds,
    find_repeats,
    from_binary,
    segment_ids,
    segment_sums,
    text_blocks,
    to_binary,
)

# Each message is processed by its ``cell`` at the given ``step``. A message with ``bounds`` is state that a sender
# addresses to itself: ``places`` holds the positions of its local duplicates, and the other fields map positions to
# their source. A block stores the ``keys`` and ``sizes`` of its texts. A cell stores its upstream ``senders`` and,
# in ``origins``, the corresponding positions within those senders.
MESSAGE_SCHEMA = (
    "cell bigint, step int, sender bigint, hashes binary, routes binary, places binary, bounds binary, "
    f"keys array<{KEY_TYPE}>, sizes binary, senders binary, origins binary"
)


class HashedTexts(NamedTuple):
    """A sequence of 64-bit ``hashes`` per text, with a caller-defined size for each text in ``sizes``.

    ``routes`` are the partition keys that select the cell, and must be equal for equal content. If they come from
    a second hash, a false positive requires both to collide, so its probability stays near 2^-43 per hash and level
    regardless of corpus size.
    """

    hashes: np.ndarray
    routes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray


class PartitionLimits(NamedTuple):
    """Partitioning settings, which affect performance only. One level handles 100 GB of text; two handle 800 TB."""

    block_bytes: int = BLOCK_BYTES
    hashes_per_cell: int = 2_000_000
    cells_per_task: int = 4
    fan_out: int = 8192


class ShuffleNetwork(NamedTuple):
    """Routes hashes to their cells in ``n_levels`` steps, and results back to the blocks in another ``n_levels``."""

    fan_out: int
    n_levels: int
    schema: pa.Schema

    def from_block(
        self, block_id: int, keys: pa.Array, hashed: HashedTexts
    ) -> list[pa.RecordBatch]:
        """Build a block's initial messages, hashing the block id to choose its entry cell."""
        entry_cell = (block_id * BASES[0] % 2**64 >> 32) % self.fan_out**self.n_levels
        metadata = {
            "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
            "bounds": [hashed.bounds.tobytes()],
        }
        metadata["sizes"] = [hashed.sizes.astype(np.int64).tobytes()]
        return self._sent(
            block_id,
            entry_cell,
            0,
            hashed.hashes,
            (hashed.routes >> 32).astype(np.uint32),
            metadata,
        )

    def handle(
        self, step: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reply to or forward the messages for ``step``. Input must be sorted by cell and sender."""
        for _, cell_batches in groupby(
            _split_batches_by_cell(batches), lambda batch: batch["cell"][0]
        ):
            pending = []
            for batch in cell_batches:
                is_current_step = pc.equal(batch["step"], step)
                pending.append(batch.filter(is_current_step))
                yield batch.filter(pc.invert(is_current_step))
            if any(map(len, pending)):
                received = pa.concat_batches(pending)
                pending.clear()
                is_relay_step = step < self.n_levels - 1
                yield from (
                    self._relayed(step, received)
                    if is_relay_step
                    else [self._answers(step, received)]
                )

    def _sent(
        self,
        sender: int,
        cell: int,
        step: int,
        hashes: np.ndarray,
        routes: np.ndarray,
        metadata: dict,
    ) -> list[pa.RecordBatch]:
        is_dup, distinct_indices = find_repeats(hashes)
        stride = self.fan_out**step
        digits = (routes[distinct_indices] // stride % self.fan_out).astype(np.int64)
        positions = (np.sort(digits << 32 | distinct_indices) & 0xFFFFFFFF).astype(
            np.uint32
        )
        digit_counts = np.bincount(digits)
        used_digits = np.flatnonzero(digit_counts)
        bounds = lengths_to_bounds(digit_counts[used_digits])
        outgoing = {
            "cell": cell + (used_digits - cell // stride % self.fan_out) * stride,
            "sender": np.full(len(used_digits), sender),
            "hashes": to_binary(hashes[positions], bounds),
            "places": to_binary(positions, bounds),
        }
        if step < self.n_levels - 1:
            outgoing["routes"] = to_binary(routes[positions], bounds)
        local_dups = {
            "cell": [sender],
            "places": [np.flatnonzero(is_dup).astype(np.uint32).tobytes()],
        }
        return [
            self._batch(step, outgoing),
            self._batch(2 * self.n_levels - 1 - step, local_dups | metadata),
        ]

    def _relayed(self, step: int, received: pa.RecordBatch) -> list[pa.RecordBatch]:
        hashes, bounds = from_binary(received["hashes"], np.uint64)
        # Sort by hash within each sender so that a retried task assigns the same positions.
        order = np.lexsort([hashes, segment_ids(bounds)])
        routes, origins = (
            from_binary(received[name], np.uint32)[0][order]
            for name in ("routes", "places")
        )
        provenance = {
            "bounds": bounds,
            "senders": received["sender"].to_numpy(),
            "origins": origins,
        }
        cell = received["cell"][0].as_py()
        metadata = {name: [values.tobytes()] for name, values in provenance.items()}
        return self._sent(cell, cell, step + 1, hashes[order], routes, metadata)

    def _answers(self, step: int, received: pa.RecordBatch) -> pa.RecordBatch:
        """Build replies listing each sender's duplicate positions, found locally or reported by downstream cells."""
        positions, bounds = from_binary(received["places"], np.uint32)
        if step == self.n_levels - 1:
            senders, (is_dup, _) = received["sender"], find_repeats(
                from_binary(received["hashes"], np.uint64)[0]
            )
        else:
            senders, bounds = (
                _decode_message_field(received, name, np.int64)
                for name in ("senders", "bounds")
            )
            is_dup = np.bincount(positions, minlength=bounds[-1]) > 0
            positions = _decode_message_field(received, "origins", np.uint32)
        dup_counts = segment_sums(is_dup, bounds)
        replies = {
            "cell": senders,
            "places": to_binary(positions[is_dup], lengths_to_bounds(dup_counts)),
        }
        return self._batch(step + 1, replies).filter(dup_counts > 0)

    def _batch(self, step: int, columns: dict) -> pa.RecordBatch:
        n_rows = len(columns["cell"])
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in self.schema
        }
        return pa.record_batch(
            null_columns | columns | {"step": np.full(n_rows, step, np.int32)},
            self.schema,
        )


def find_repeated_spans(
    texts: DataFrame,
    hash_texts: Callable[[pa.Array], HashedTexts],
    reach: int,
    hashes_per_word: float = 1.0,
    limits: PartitionLimits = PartitionLimits(),
) -> DataFrame:
    """Return ``key, size, n_hashes, spans`` for each ``key, text`` row. Stage the result before reusing it.

    Hash ``i`` of a text covers positions ``[i, i + reach)``. The spans are the maximal ranges covered by
    hashes that occur more than once in the corpus.
    """
    estimated_cells = (
        corpus_size(texts)[1]
        / BYTES_PER_WORD
        * hashes_per_word
        / limits.hashes_per_cell
    )
    n_tasks = task_count(texts.sparkSession, estimated_cells, limits.cells_per_task)
    n_cells = n_tasks * max(math.ceil(estimated_cells / n_tasks), 1)
    n_levels = next(n for n in count(1) if limits.fan_out**n >= n_cells)
    network = ShuffleNetwork(
        math.ceil(n_cells ** (1 / n_levels)),
        n_levels,
        to_arrow_schema(StructType.fromDDL(MESSAGE_SCHEMA)),
    )

    def emit_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in text_blocks(batch["text"], limits.block_bytes)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield from network.from_block(
                block_id, block["key"], hash_texts(block["text"])
            )

    def resolve_spans(messages: pa.Table) -> pa.Table:
        return _spans_by_document(pa.concat_batches(messages.to_batches()), reach)

    # Sort so that a retried task builds the same blocks and stays consistent with messages already delivered.
    messages = texts.sortWithinPartitions("key.text_hash", "key").mapInArrow(
        emit_hashes, MESSAGE_SCHEMA
    )
    partition_id = expr(f"int((cell + shiftright(cell, 32)) % {n_tasks})")
    for step in range(2 * n_levels - 1):
        shuffled = messages.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            "cell", "sender"
        )
        messages = shuffled.mapInArrow(partial(network.handle, step), MESSAGE_SCHEMA)
    output_schema = f"key {KEY_TYPE}, size bigint, n_hashes bigint, spans {SPANS_TYPE}"
    return messages.groupBy("cell").applyInArrow(resolve_spans, output_schema)


def _split_batches_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        split_points = np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *split_points.tolist(), len(batch)])
        )


def _decode_message_field(
    messages: pa.RecordBatch, name: str, dtype: type
) -> np.ndarray:
    return from_binary(messages[name].drop_null(), dtype)[0]


def _spans_by_document(messages: pa.RecordBatch, reach: int) -> pa.Table:
    keys = messages["keys"].drop_null()[0].values
    bounds = _decode_message_field(messages, "bounds", np.int64)
    block_positions = np.unique(from_binary(messages["places"], np.uint32)[0]).astype(
        np.int64
    )
    doc_indices = np.searchsorted(bounds, block_positions, side="right") - 1
    positions = (block_positions - bounds[doc_indices]).astype(np.int32)

    breaks = np.ones(len(block_positions) + 1, bool)
    breaks[1:-1] = (np.diff(doc_indices) > 0) | (np.diff(positions) > reach)
    spans = pa.StructArray.from_arrays(
        [positions[breaks[:-1]], positions[breaks[1:]] + reach], ["start", "end"]
    )
    doc_spans = pa.ListArray.from_arrays(
        lengths_to_bounds(np.bincount(doc_indices[breaks[:-1]], minlength=len(keys))),
        spans,
    )
    sizes = _decode_message_field(messages, "sizes", np.int64)
    return pa.table(
        {"key": keys, "size": sizes, "n_hashes": np.diff(bounds), "spans": doc_spans}
    )
