"""Executor-side helpers for building word shingle sets and linking similar sets within a block."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotesieve.llm.words import (
    lengths_to_bounds,
    ranges,
    rolling_hashes,
    split_words,
    segment_sums,
)


class ShingleSet(NamedTuple):
    """A distinct shingle set, with its shingles in ascending order."""

    set_id: int
    shingles: np.ndarray


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct int64 shingle hashes, and the bounds of each set.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it
    has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts(), width)
    counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    bounds = lengths_to_bounds(counts)
    shingles = rolling_hashes(words.hashes(), starts, np.repeat(widths, counts)).view(
        np.int64
    )
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_bounds(segment_sums(is_first, bounds))


class BitsetBlock:
    """A block of a few hundred sets, stored as bitsets over the union of their shingles.

    Tracks the connected components of its members so that redundant edges are not emitted.
    """

    def __init__(self, members: list[ShingleSet], percent: int, connected: bool):
        self._members, self._percent = members, percent
        self._sizes = np.array([len(member.shingles) for member in members])
        self._union, columns = np.unique(
            np.concatenate([member.shingles for member in members]), return_inverse=True
        )
        self._rows = np.stack(
            [
                self._bits(indices)
                for indices in np.split(columns, np.cumsum(self._sizes)[:-1])
            ]
        )
        self._components = (
            np.zeros(len(members), np.int64) if connected else np.arange(len(members))
        )

    def join(self, shingles: np.ndarray) -> list[int]:
        """Merge the components with a member similar to ``shingles``, and return one matching set id from each."""
        columns = np.searchsorted(self._union, shingles)
        columns = columns[self._union.take(columns, mode="clip") == shingles]
        # The query's overlap with the union is an upper bound on its overlap with any member.
        if 100 * len(columns) < self._percent * len(shingles):
            return []
        query_bits = self._bits(columns)
        nonzero_words = np.flatnonzero(query_bits)
        overlap = np.bitwise_count(
            self._rows[:, nonzero_words] & query_bits[nonzero_words]
        ).sum(axis=1, dtype=np.int64)
        matches = np.flatnonzero(
            100 * overlap >= self._percent * (self._sizes + len(shingles) - overlap)
        )
        matched_components, first_indices = np.unique(
            self._components[matches], return_index=True
        )
        if len(matched_components) > 1:
            self._components[np.isin(self._components, matched_components)] = (
                matched_components[0]
            )
        return [self._members[index].set_id for index in matches[first_indices]]

    def _bits(self, columns: np.ndarray) -> np.ndarray:
        row = np.zeros(-(-len(self._union) // 64) * 64, bool)
        row[columns] = True
        return np.packbits(row).view(np.uint64)
