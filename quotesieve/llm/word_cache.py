"""A fixed-size, array-backed cache of the token ids of recently seen words, with vectorized lookups."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quotesieve.llm.words import BASES, lengths_to_bounds, from_binary, to_binary

# A key holds the word's bytes, zero-padded, with its length in the last byte.
_KEY_BYTES = 32
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF
_KEY_WEIGHTS = np.cumprod(np.full(_KEY_BYTES // 8, BASES[0], np.uint64))
_IDS_PER_ROW = 11
_SLOTS_PER_ROW = 4
_ROW_BYTES = _KEY_BYTES + 4 * _IDS_PER_ROW + 1 + 4 * _SLOTS_PER_ROW


class WordCache:
    """A ring buffer with FIFO eviction, indexed by a hash table that maps each word to its row.

    Lookups compare the full word, so a hash collision causes a miss and never returns wrong ids. Words with more
    bytes or ids than fit in a row always miss. Ids are passed as binary values of packed 32-bit integers.
    """

    def __init__(self, size_bytes: int):
        n_rows = max(size_bytes // _ROW_BYTES, 1)
        self._keys = np.zeros((n_rows, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((n_rows, _IDS_PER_ROW), np.uint32)
        self._counts = np.zeros(n_rows, np.uint8)
        self._rows = np.zeros(n_rows * _SLOTS_PER_ROW, np.int32)
        self._n_added = 0

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of cache hits and the token ids of those hits."""
        keys, _ = _build_cache_keys(words)
        rows = self._rows[self._slots(keys)]
        is_hit = (self._keys.take(rows, axis=0) == keys).all(axis=1)
        rows = rows[is_hit]
        counts = self._counts[rows]
        ids = self._ids.take(rows, axis=0)[
            np.arange(_IDS_PER_ROW, dtype=np.uint8) < counts[:, None]
        ]
        return is_hit, to_binary(ids, lengths_to_bounds(counts))

    def add(self, words: pa.Array, word_ids: pa.Array) -> None:
        """Cache the token ids of each word, skipping words that do not fit."""
        keys, fits_in_key = _build_cache_keys(words)
        ids, bounds = from_binary(word_ids, np.uint32)
        counts = np.diff(bounds)
        cacheable = np.flatnonzero(fits_in_key & (counts <= _IDS_PER_ROW))[
            : len(self._keys)
        ]
        rows = (self._n_added + np.arange(len(cacheable))) % len(self._keys)
        self._keys[rows], self._counts[rows] = keys[cacheable], counts[cacheable]
        self._ids[rows] = _gather_padded_windows(ids, bounds[cacheable], _IDS_PER_ROW)
        self._rows[self._slots(keys)[cacheable]] = rows
        self._n_added += len(cacheable)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys @ _KEY_WEIGHTS >> 32) * len(self._rows) >> 32).astype(np.int64)


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key and whether the word fits in it without truncation."""
    data, bounds = from_binary(words, np.uint8)
    lengths = np.minimum(np.diff(bounds), _KEY_BYTES)
    keys = _gather_padded_windows(data, bounds[:-1], _KEY_BYTES)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES


def _gather_padded_windows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a window of ``width`` values at each start offset, zero-padded past the end of the array."""
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]
