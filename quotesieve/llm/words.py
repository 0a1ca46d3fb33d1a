"""Array helpers for processing a block of texts in a task. Words are delimited by ASCII whitespace.

Ragged sequences are stored flat with offsets in ``bounds``: sequence ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20

# Average word length in prose, including the trailing space. Only used to size tasks.
BYTES_PER_WORD = 6

# Two odd 64-bit hash multipliers with well-distributed bits.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as ``ids`` into a ``vocabulary`` of distinct words."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def totals(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sums(np.asarray(word_values)[self.ids], self.bounds)

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as UTF-8 byte strings."""
        return self.vocabulary.cast(pa.large_binary()).to_pylist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence. Hashes are stable across blocks."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.ids
        ]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``block_bytes``. A text longer than that is kept whole."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def release_freed_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_words(texts: pa.Array) -> Words:
    """Split texts into dictionary-encoded words. ``texts`` must not contain nulls."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_non_empty = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_non_empty).dictionary_encode()
    bounds = lengths_to_bounds(is_non_empty)[
        lengths_to_bounds(pc.list_value_length(parts).to_numpy())
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds, which are their prefix sums starting at 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each integer sequence."""
    return np.diff(lengths_to_bounds(values)[bounds])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def window_starts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every ``width``-word sliding window within a text, and the bounds of each text's windows."""
    n_windows = np.maximum(words.counts() - width + 1, 0)
    return ranges(words.bounds[:-1], n_windows), lengths_to_bounds(n_windows)


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = BASES[0],
) -> np.ndarray:
    """Compute the Rabin-Karp hash of ``values[start:start + width]`` for each start, in time independent of width.

    A window's polynomial is the difference of two prefix sums modulo 2^64, divided by the base's power at its start.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


def find_repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur more than once, and the index of one occurrence per distinct value."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[~(is_boundary[:-1] & is_boundary[1:])]] = True
    return is_duplicate, order[is_boundary[:-1]]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence, as a zero-copy view of ``values``."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary(column: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a binary or string column without nulls. Inverse of :func:`to_binary`."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
