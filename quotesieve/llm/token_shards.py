"""Sharded storage for a tokenised corpus: one stream of token ids that can be queried without decoding the shards.

A store is a folder of ``shard-*.wm`` files and a Parquet ``manifest``, which is written last and records each shard's
offset in the stream. A shard is a single checksummed Zstandard frame with this little-endian layout:

    "QSWM", plane count (u32), document count (u64), token count (u64)
    wavelet matrix bit-planes
    document offsets within the shard (i64), doc_ids (i64), doc_id null mask (u8)
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64

from quotesieve.llm.corpus import task_count, text_or_empty
from quotesieve.llm.encoding import ENCODING_BLOCK_BYTES, ID_TYPE, broadcast_encoder
from quotesieve.llm.wavelet import WaveletMatrix, build_planes, plane_bytes
from quotesieve.llm.words import lengths_to_bounds, text_blocks, to_binary
from quotesieve.sources import filesystem
from quotesieve.sources.task_files import create_file, open_file

_MAGIC = b"QSWM"
_HEADER = "<4sIQQ"
_SHARD_SUMMARY_SCHEMA = (
    "shard string, n_documents bigint, n_tokens bigint, n_bytes bigint"
)
_SHARDS_PER_TASK = 2
_POSITIONS_PER_CELL = 1 << 20


class _Shard(NamedTuple):
    matrix: WaveletMatrix
    bounds: np.ndarray
    doc_ids: pa.Array


class TokenStore:
    """Spark queries over a store written by :func:`write_token_store`. Positions are global token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = filesystem.qualify_path(spark, folder)
        self.manifest = spark.read.schema(
            f"{_SHARD_SUMMARY_SCHEMA}, start bigint"
        ).parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, token_ids``, with the token ids packed as little-endian uint32."""
        return self._per_document(to_binary, "token_ids", "binary")

    def checksums(self) -> DataFrame:
        """Like :meth:`documents`, but with ``ids_crc32`` instead of ``token_ids``. Decoded ids stay in the task."""

        def compute_crc32(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
            return pa.array(
                [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(bounds.tolist())
                ],
                pa.int64(),
            )

        return self._per_document(compute_crc32, "ids_crc32", "bigint")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, count`` for each given id, using two rank queries per bit-plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard, _: int) -> dict:
            counts = [shard.matrix.count(token_id) for token_id in unique_ids]
            return {
                "token_id": np.array(unique_ids, np.int64),
                "count": np.array(counts, np.int64),
            }

        shard_counts = self._per_shard(count_tokens, "token_id bigint, count bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position, doc_id, offset`` (within the document) for every occurrence of the token."""

        def find_occurrences(shard: _Shard, shard_start: int) -> dict:
            local_positions = shard.matrix.occurrences(token_id)
            rows = np.searchsorted(shard.bounds, local_positions, side="right") - 1
            offsets = local_positions - shard.bounds[rows]
            return {
                "position": shard_start + local_positions,
                "doc_id": shard.doc_ids.take(rows),
                "offset": offsets,
            }

        return self._per_shard(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position, token_id`` for each distinct in-range ``position``, reading only the shards needed."""
        folder = self._folder

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name in batch["shard"].unique():
                    shard_rows = batch.filter(pc.equal(batch["shard"], name))
                    ids = _read_shard(f"{folder}/{name.as_py()}").matrix.access(
                        shard_rows["place"].to_numpy()
                    )
                    yield pa.record_batch(
                        {"position": shard_rows["position"], "token_id": ids}
                    )

        bins_expr = f"sequence(start div {_POSITIONS_PER_CELL}, (start + n_tokens - 1) div {_POSITIONS_PER_CELL})"
        shards = self.manifest.selectExpr(
            "shard", "start", "n_tokens", f"explode({bins_expr}) as cell"
        )
        requested = positions.select(col("position").cast("long")).distinct()
        candidates = requested.withColumn(
            "cell", expr(f"position div {_POSITIONS_PER_CELL}")
        ).join(shards, "cell")
        matched = candidates.selectExpr("*", "position - start as place").filter(
            "place >= 0 and place < n_tokens"
        )
        by_shard = (
            matched.select("shard", "position", "place")
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        return by_shard.mapInArrow(lookup_tokens, "position bigint, token_id bigint")

    def _per_document(
        self,
        column_fn: Callable[[np.ndarray, np.ndarray], pa.Array],
        name: str,
        dtype: str,
    ) -> DataFrame:
        def read_documents(shard: _Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                name: column_fn(shard.matrix.decode().astype(ID_TYPE), shard.bounds),
            }

        return self._per_shard(
            read_documents,
            f"doc_id bigint, start bigint, n_tokens bigint, {name} {dtype}",
        )

    def _per_shard(
        self, shard_fn: Callable[[_Shard, int], dict], schema: str
    ) -> DataFrame:
        folder = self._folder

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield pa.record_batch(
                        shard_fn(
                            _read_shard(f"{folder}/{entry['shard']}"), entry["start"]
                        )
                    )

        parallelism = self.manifest.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(parallelism, math.ceil(self.manifest.count() / _SHARDS_PER_TASK))
        return (
            self.manifest.select("shard", "start")
            .repartition(n_tasks)
            .mapInArrow(map_shards, schema)
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 8 * ENCODING_BLOCK_BYTES,
    documents_per_task: int = 32_768,
) -> TokenStore:
    """Tokenise every text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    A shard holds whole documents totalling about ``shard_text_bytes`` of text, or more if texts are very long. A null
    or empty text encodes to just ``end_id``. Rows are not deduplicated: ties on ``doc_id`` are ordered by text hash,
    and null ids sort last. Other columns are ignored. Empty input produces a store with no shards.

    Partitions are sized by row count, which avoids scanning the text. The default gives a task 128 MB of 4 KB
    documents; lower ``documents_per_task`` for book-length documents, or the sorts will spill.
    """
    spark = docs.sparkSession
    output_dir = filesystem.create_empty_folder(spark, folder)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    block_bytes = min(shard_text_bytes, ENCODING_BLOCK_BYTES)

    def encode(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        ids, bounds = get_encoder().encode(block["text"], end_id)
        return ids, np.diff(bounds), block["doc_id"]

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            encode(batch[rows])
            for batch in batches
            for rows in text_blocks(batch["text"], block_bytes)
        )
        for shard_index, first_block in enumerate(blocks):
            name = f"shard-{TaskContext.get().partitionId():010d}-{shard_index:010d}.wm"
            ids, lengths, doc_ids = zip(
                first_block, *islice(blocks, shard_text_bytes // block_bytes - 1)
            )
            ids = np.concatenate(ids)
            doc_ids = pa.concat_arrays(doc_ids)
            content = _serialize_shard(
                ids, lengths_to_bounds(np.concatenate(lengths)), doc_ids
            )
            with create_file(f"{output_dir}/{name}") as file:
                file.write(content)
            summary = {
                "shard": name,
                "n_documents": len(doc_ids),
                "n_tokens": len(ids),
                "n_bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist([summary])

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    n_tasks = task_count(spark, texts.count(), documents_per_task)
    sorted_texts = texts.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shard_summaries = sorted_texts.mapInArrow(write_shards, _SHARD_SUMMARY_SCHEMA)

    # Shard names sort in stream order. The unpartitioned window only processes one row per shard.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_summaries.withColumn("start", shard_start).write.parquet(
        f"{output_dir}/manifest"
    )
    return TokenStore(spark, output_dir)


def _serialize_shard(ids: np.ndarray, bounds: np.ndarray, doc_ids: pa.Array) -> bytes:
    planes = build_planes(ids)
    parts = [
        planes,
        bounds.astype("<i8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.asarray(doc_ids.is_null()),
    ]
    header = struct.pack(_HEADER, _MAGIC, len(planes), len(doc_ids), len(ids))
    content = b"".join([header, *(part.tobytes() for part in parts)])
    return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(content)


def _read_shard(uri: str) -> _Shard:
    with open_file(uri) as file:
        content = zstandard.decompress(file.read())
    magic, n_planes, n_documents, n_tokens = struct.unpack_from(_HEADER, content)
    if magic != _MAGIC:
        raise ValueError(f"{uri} is not a token shard")
    section_sizes = [
        n_planes * plane_bytes(n_tokens),
        8 * (n_documents + 1),
        8 * n_documents,
    ]
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER))
    planes, bounds, doc_ids, is_null = np.split(body, np.cumsum(section_sizes))
    matrix = WaveletMatrix(planes.reshape(n_planes, -1), n_tokens)
    return _Shard(
        matrix,
        bounds.view("<i8"),
        pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
    )
