"""Random access, in bounded memory, to a gzip member of any size that may be corrupt or truncated."""

import zlib
from typing import NamedTuple

import pyarrow as pa

BLOCK_BYTES = 4 << 20

_CHUNK_BYTES = 1 << 13
_MAX_CACHED_BLOCKS = 2


class _InflateCheckpoint(NamedTuple):
    """State from which decompression can resume. The inflater (about 40 KB) is always copied before use."""

    n_inflated: int
    position: int
    inflater: object


class GzipMember:
    """Reader for the recoverable content of the gzip member that starts at ``offset``.

    An initial decompression pass determines the size, the ``end`` offset in the file, and any error (``damage``).
    Blocks are decompressed again on demand, unless the member is a single block. Seeking back by up to ``reach``
    bytes resumes from a nearby checkpoint; seeking back further restarts from the beginning.
    """

    def __init__(self, file: pa.NativeFile, offset: int, reach: int):
        self._file = file
        self._most_points = reach // BLOCK_BYTES + _MAX_CACHED_BLOCKS + 1
        self._first = checkpoint = _InflateCheckpoint(
            0, offset, zlib.decompressobj(wbits=31)
        )
        while True:
            block, checkpoint, self.damage = self._inflate(checkpoint, BLOCK_BYTES)
            if len(block) < BLOCK_BYTES:
                break
        self._size = checkpoint.n_inflated
        self.end = checkpoint.position
        self._blocks = {self._size // BLOCK_BYTES: block}
        self._points = {}

    def size(self) -> int:
        """Return the decompressed size of the recoverable content, in bytes."""
        return self._size

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        """Read ``n_bytes`` of decompressed content starting at ``offset``, or fewer if the content ends first."""
        end = min(offset + n_bytes, self._size)
        starts = range(offset - offset % BLOCK_BYTES, end, BLOCK_BYTES)
        return b"".join(
            self._block(start // BLOCK_BYTES)[max(offset - start, 0) : end - start]
            for start in starts
        )

    def position_after(self, n_bytes: int) -> int:
        """Return the file offset reached after decompressing ``n_bytes`` of content."""
        return self._inflate(
            self._point(n_bytes // BLOCK_BYTES), n_bytes % BLOCK_BYTES
        )[1].position

    def _block(self, index: int) -> bytearray:
        if index not in self._blocks:
            block, next_checkpoint, _ = self._inflate(self._point(index), BLOCK_BYTES)
            _cache_put(self._blocks, index, block, _MAX_CACHED_BLOCKS)
            _cache_put(self._points, index + 1, next_checkpoint, self._most_points)
        return self._blocks[index]

    def _point(self, index: int) -> _InflateCheckpoint:
        nearest = max(
            (cached_index for cached_index in self._points if cached_index <= index),
            default=0,
        )
        checkpoint = self._points.get(nearest, self._first)
        for next_index in range(nearest + 1, index + 1):
            checkpoint = self._inflate(checkpoint, BLOCK_BYTES)[1]
            _cache_put(self._points, next_index, checkpoint, self._most_points)
        return checkpoint

    def _inflate(
        self, start: _InflateCheckpoint, n_bytes: int
    ) -> tuple[bytearray, _InflateCheckpoint, str | None]:
        """Decompress up to ``n_bytes`` from ``start``. Return the content, the next checkpoint, and any error."""
        (_, position, inflater), content, read_size, error = (
            start,
            bytearray(),
            _CHUNK_BYTES,
            None,
        )
        while len(content) < n_bytes and not (inflater.eof or error):
            chunk = self._file.read_at(read_size, position)
            inflater_copy = inflater.copy()
            try:
                output = inflater_copy.decompress(chunk, n_bytes - len(content))
            except zlib.error:
                # zlib discards all output from a failing chunk, so retry that chunk byte by byte.
                error, read_size = "corrupt gzip member" if read_size == 1 else None, 1
                continue
            content += output
            position += len(chunk) - len(
                inflater_copy.unused_data
                if inflater_copy.eof
                else inflater_copy.unconsumed_tail
            )
            inflater = inflater_copy
            error = (
                None
                if chunk or output or inflater_copy.eof
                else "truncated gzip member"
            )
        return (
            content,
            _InflateCheckpoint(start.n_inflated + len(content), position, inflater),
            error,
        )


def _cache_put(cache: dict, key: int, value: object, max_size: int) -> None:
    cache[key] = value
    if len(cache) > max_size:
        del cache[next(iter(cache))]
