"""Write WARC archives with payload deduplication, and read them with recovery from corrupt files."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotesieve.llm.corpus import disable_broadcast
from quotesieve.llm.warc_format import (
    Gap,
    Record,
    parse_digest,
    serialize_record,
    recover_records,
    split_http,
)
from quotesieve.llm.words import text_blocks
from quotesieve.session import stage_as_parquet
from quotesieve.sources import filesystem
from quotesieve.sources.outputs import save_table
from quotesieve.sources.task_files import create_file, open_file

# The WARC 1.1 profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The maximum record size that Spark can return.
MAX_ROW_BYTES = 2**31 - 1

_ENTRY_SCHEMA = (
    "path string, offset bigint, length bigint, reason string, record_type string, record_id string, url string, "
    "page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


class ArchiveReadResult(NamedTuple):
    """Valid ``records`` and corrupt byte ranges (``gaps``). Both have ``path, offset, length``; gaps add ``reason``.

    ``records`` add ``record_type, record_id, url, page_id, refers_to, payload_bytes, payload_digest, payload``.
    A revisit has a null ``payload``; its size and SHA-256 hex digest come from its headers, if present.
    """

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    target_file_bytes: int = 256 << 20,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new folder and return ``file, n_records, n_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a response record
    and the others are revisit records that refer to it. With ``compress``, each record is its own gzip member.
    Files roll over at ``target_file_bytes``.

    A null html becomes an empty payload, and a null url becomes ``about:blank``. A null ``page_id`` ranks last when
    choosing the response and is read back as null. Long pages and urls are not truncated. Duplicates that tie for the
    smallest id, or whose ids are all null, are all responses. Other columns are ignored. Empty input writes no files.
    """
    output_dir = filesystem.create_empty_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        blocks = (
            batch[rows].to_pylist()
            for batch in batches
            for rows in text_blocks(batch["payload"])
        )
        records = (
            _serialize_page_record(page, warc_date)
            for page in chain.from_iterable(blocks)
        )
        if compress:
            records = (zlib.compress(record, level=3, wbits=31) for record in records)
        for file_index, first_record in enumerate(records):
            name = f"pages-{partition_id:06d}-{file_index:05d}.warc{'.gz' * compress}"
            yield _write_archive_file(
                output_dir, name, chain([first_record], records), target_file_bytes
            )

    # Sort so that a retried task writes identical files.
    sorted_pages = _with_originals(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    return stage_as_parquet(
        sorted_pages.mapInArrow(
            write_partition, "file string, n_records bigint, n_bytes bigint"
        )
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    quarantine_dir: str | None = None,
    max_record_bytes: int = MAX_ROW_BYTES,
    with_payloads: bool = True,
) -> ArchiveReadResult:
    """Recursively read all ``*.warc`` and ``*.warc.gz`` files in a folder, streaming each file in a single task.

    Corrupt data never fails the job. A record must have a valid version line, header, length and block digest, and
    fit in ``max_record_bytes``. Gzip members have no size limit because they are decompressed record by record. In a
    corrupt multi-record member, records before the corruption are kept if they have digests. Invalid bytes are
    reported as a gap that extends to the next valid record. If ``quarantine_dir`` is set, the gaps are written
    eagerly to its ``gaps`` table.

    Each of the two DataFrames scans the files when evaluated. With ``with_payloads=False``, payloads are validated
    and measured but returned as null, so the entries are small enough to stage and one scan serves both.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    overrides = {} if with_payloads else {"payload": None}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                rows = (
                    {"path": path, **_entry_to_row(entry), **overrides}
                    for entry in recover_records(file, max_record_bytes)
                )
                yield from _iter_record_batches(rows, schema)

    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    entries = files.select("path").mapInArrow(read_partition, _ENTRY_SCHEMA)
    if not with_payloads:
        entries = stage_as_parquet(entries)
    gaps = entries.where("reason is not null").select(
        "path", "offset", "length", "reason"
    )
    if quarantine_dir:
        gaps = save_table(gaps, quarantine_dir, "gaps")
    return ArchiveReadResult(entries.where("reason is null").drop("reason"), gaps)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``digest, page_id, url, payload, original``.

    For a revisit, ``original`` holds the ``page_id, url`` of the response it refers to; otherwise it is null.
    """
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    original_page = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "url"))
    ).alias("original")
    dedup_candidates = payloads.where(length("payload") >= min_revisit_bytes)
    by_digest = dedup_candidates.groupBy("digest").agg(
        original_page, count("*").alias("n")
    )
    # Stage this side so the join can split skewed partitions, e.g. when a third of the pages share one payload.
    joined = payloads.join(
        disable_broadcast(stage_as_parquet(by_digest.where("n > 1").drop("n"))),
        "digest",
        "left",
    )
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    return joined.withColumn("original", when(~is_original, col("original")))


def _serialize_page_record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not original:
        return serialize_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, warc_date),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize_record(fields | revisit_fields, http_header)


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _write_archive_file(
    folder: str, name: str, records: Iterator[bytes], target_file_bytes: int
) -> pa.RecordBatch:
    """Write records until the file reaches ``target_file_bytes``, leaving the rest in the iterator."""
    n_records = n_bytes = 0
    with create_file(f"{folder}/{name}") as file:
        for record in records:
            file.write(record)
            n_records, n_bytes = n_records + 1, n_bytes + len(record)
            if n_bytes >= target_file_bytes:
                break
    return pa.RecordBatch.from_pylist(
        [{"file": name, "n_records": n_records, "n_bytes": n_bytes}]
    )


def _entry_to_row(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    fields = entry.fields
    http_header, payload = split_http(entry)
    row = {
        "offset": entry.offset,
        "length": entry.length,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "refers_to": _parse_long(fields.get("refers-to-page-id", "")),
    }
    if fields["warc-type"] != "revisit":
        computed_digest = hashlib.sha256(payload).hexdigest()
        return row | {
            "payload_bytes": len(payload),
            "payload_digest": computed_digest,
            "payload": payload,
        }
    length_match = _HTTP_LENGTH.search(http_header)
    digest = parse_digest(fields.get("warc-payload-digest", ""))
    return row | {
        "payload_bytes": int(length_match[1]) if length_match else None,
        "payload_digest": digest[1] if digest and digest[0] == "sha256" else None,
    }


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"") + len(row.get("url") or "")
        if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
