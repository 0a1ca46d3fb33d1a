"""Low-level WARC (ISO 28500) support: record serialization and fault-tolerant parsing of a single file."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from itertools import chain, islice, takewhile
from typing import NamedTuple

import pyarrow as pa

from quotesieve.llm.gzip_member import GzipMember

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_VERSION_BYTES = len(_VERSION_LINES[0])
_POSSIBLE_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_BLANK_LINE = b"\r\n\r\n"
# A header ends at a blank line or, if truncated, at the start of the next record.
_HEADER_END = re.compile(rb"\r\n(?:WARC/1\.[01])?\r\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CHUNK_BYTES = 1 << 13

_Readable = pa.NativeFile | GzipMember


class Record(NamedTuple):
    """A validated record with lowercase field names. In a gzip file, the offset and length are those of its member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range containing no valid record, with its first validation error.

    A gzip member truncated without affecting a record produces a zero-length gap, so the corruption is still logged.
    """

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the block digest and content length."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION_LINES[-1], header.encode(), b"\r\n", block, _BLANK_LINE])


def split_http(record: Record) -> tuple[bytes, bytes]:
    """Split a record's block into its HTTP header and raw payload. The header is empty for non-HTTP blocks."""
    if not record.fields.get("content-type", "").lower().startswith("application/http"):
        return b"", record.block
    header, _, payload = record.block.partition(_BLANK_LINE)
    return header, payload


def recover_records(file: _Readable, max_record_bytes: int) -> Iterator[Record | Gap]:
    """Yield every valid record in a plain or gzipped file, and a gap for every corrupt byte range.

    After a validation failure, scanning resumes at the next byte because a corrupt length cannot be trusted.
    Each gzip signature or version line is tried until one starts a valid record.
    """
    offset, size, gap = 0, file.size(), None
    while offset < size:
        try:
            if (
                not isinstance(file, GzipMember)
                and file.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC
            ):
                entries, end, trailing_error = _read_member(
                    file, offset, max_record_bytes
                )
            else:
                record = _read_record(file, offset, max_record_bytes)
                entries, end, trailing_error = [record], offset + record.length, None
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find(file, _POSSIBLE_START, offset + 1, size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset = end
        gap = Gap(end, 0, trailing_error) if trailing_error else None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _read_member(
    file: pa.NativeFile, offset: int, max_bytes: int
) -> tuple[Iterator[Record | Gap], int, str | None]:
    """Return the entries in a gzip member's valid prefix, the file offset where it ends, and any trailing error.

    A corrupt member's checksum is unusable, so records are accepted only while each has its own digest and is
    followed by another version line. This recovers most of a file that was gzipped as a whole and then truncated.
    """
    member = GzipMember(file, offset, reach=max_bytes)

    def is_verified(entry: Record | Gap) -> bool:
        has_digest = (
            isinstance(entry, Record)
            and parse_digest(entry.fields.get("warc-block-digest", "")) is not None
        )
        return (
            has_digest
            and member.read_at(_VERSION_BYTES, entry.offset + entry.length)
            in _VERSION_LINES
        )

    def iter_entries() -> Iterator[Record | Gap]:
        return (
            takewhile(is_verified, recover_records(member, max_bytes))
            if member.damage
            else recover_records(member, max_bytes)
        )

    end = member.end
    if member.damage:
        end = member.position_after(
            max((entry.offset + entry.length for entry in iter_entries()), default=0)
        )
    # Gaps are never consecutive, so if the member has any records, one is among its first two entries.
    lookahead = list(islice(remaining := iter_entries(), 2))
    if not any(isinstance(entry, Record) for entry in lookahead):
        raise _CorruptRecordError(
            member.damage or (lookahead[0].reason if lookahead else "empty gzip member")
        )
    entries = (
        entry._replace(offset=offset, length=end - offset)
        for entry in chain(lookahead, remaining)
    )
    return entries, end, member.damage


def _read_record(file: _Readable, offset: int, max_bytes: int) -> Record:
    if file.read_at(_VERSION_BYTES, offset) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    header_end = _find(file, _HEADER_END, offset, min(offset + max_bytes, file.size()))
    if file.read_at(len(_BLANK_LINE), header_end) != _BLANK_LINE:
        raise _CorruptRecordError("unterminated header")
    fields = _parse_fields(file.read_at(header_end - offset, offset)[_VERSION_BYTES:])

    block_start = header_end + len(_BLANK_LINE)
    block_length = int(fields["content-length"])
    end = block_start + block_length + len(_BLANK_LINE)
    if end > file.size():
        raise _CorruptRecordError("truncated block")
    if end - offset > max_bytes:
        raise _CorruptRecordError("oversized record")
    if file.read_at(len(_BLANK_LINE), end - len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    block = file.read_at(block_length, block_start)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return Record(offset, end - offset, fields, block)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which shows up as duplicate required fields.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip()
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("malformed header")
    return fields


def parse_digest(labelled_digest: str) -> tuple[str, str] | None:
    """Parse a digest such as ``sha1:<base32>`` into its algorithm and hex value, or return ``None`` if unsupported."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return algorithm, value.lower()
    try:
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError:
        return None


def _matches_digest(content: bytes, labelled_digest: str) -> bool:
    expected = parse_digest(labelled_digest)
    return (
        expected is None or hashlib.new(expected[0], content).hexdigest() == expected[1]
    )


def _find(file: _Readable, pattern: re.Pattern, offset: int, limit: int) -> int:
    """Scan in chunks from ``offset`` for a short pattern. Return the first match's offset, or ``limit`` if none."""
    for start in range(offset, limit, _CHUNK_BYTES):
        match = pattern.search(file.read_at(_CHUNK_BYTES + 2 * _VERSION_BYTES, start))
        if match and match.start() < _CHUNK_BYTES:
            return start + match.start()
    return limit
