"""Wavelet matrix (Claude and Navarro, 2012): stores an id sequence as bit-planes that can be queried without decoding.

The first plane holds the most significant bit of every id. The ids are then stably sorted by that bit, zeros first,
the next plane holds their next bit, and so on. Rank maps an id's position to the next plane and select maps it to
the previous one, so a query takes one step per bit regardless of the sequence length.
"""

from collections.abc import Iterator

import numpy as np

from quotesieve.llm.words import lengths_to_bounds

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
# Sort in chunks of this many ids so that their indices stay in the CPU cache.
_CHUNK_SIZE = 1 << 14


def plane_bytes(length: int) -> int:
    """Return the byte size of a ``length``-bit plane, padded to whole blocks so that ``rank(length)`` is valid."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BYTES


def build_planes(ids: np.ndarray) -> np.ndarray:
    """Build the packed bit-planes of a sequence, with one row of bytes per bit of its largest id."""
    max_id = int(ids.max(initial=1))
    planes = np.zeros((max_id.bit_length(), plane_bytes(len(ids))), np.uint8)
    ids = ids.astype(np.min_scalar_type(max_id))
    scratch = np.empty_like(ids)
    bits = np.empty(len(ids), bool)
    for plane, shift in zip(planes, reversed(range(len(planes)))):
        np.not_equal(np.bitwise_and(ids, 1 << shift, out=scratch), 0, out=bits)
        packed = np.packbits(bits, bitorder="little")
        plane[: len(packed)] = packed
        if shift:
            for chunk, indices, dest in _stable_sort_steps(bits):
                ids[chunk].take(indices, out=scratch[dest], mode="clip")
            ids, scratch = scratch, ids
    return planes


def _stable_sort_steps(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield ``(chunk, indices, dest)`` steps of a stable sort by ``bits``: ``output[dest] = input[chunk][indices]``."""
    offset = 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            (indices,) = mask[chunk].nonzero()
            yield chunk, indices, slice(offset, offset + len(indices))
            offset += len(indices)


class BitPlane:
    """A packed bit vector with a per-block rank index. Positions and ranks are passed as arrays."""

    def __init__(self, packed: np.ndarray, length: int):
        self._blocks = packed.reshape(-1, _BLOCK_BYTES)
        self._ones_before = lengths_to_bounds(
            np.bitwise_count(self._blocks.view(np.uint64)).sum(axis=1, dtype=np.int64)
        )
        self._length = length
        self.n_zeros = length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self._blocks, count=self._length, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self._blocks.ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = (
            1 << np.clip(bit_offsets[:, None] - 8 * np.arange(_BLOCK_BYTES), 0, 8)
        ) - 1
        return self._ones_before[blocks] + np.bitwise_count(
            self._blocks[blocks] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``bit`` for each k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks], bitorder="little") == bit
        )
        match_offsets = lengths_to_bounds(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )[inverse]
        return (
            blocks * _BLOCK_BITS
            + matches[match_offsets + ranks - block_ranks[blocks]] % _BLOCK_BITS
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, following the zero or one branch according to ``bits``."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    """Access, count and occurrence queries over the planes from :func:`build_planes`."""

    def __init__(self, planes: np.ndarray, length: int):
        self._planes = [BitPlane(plane, length) for plane in planes]
        self._length = length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of an id in ``[start, end)``."""
        run_start, run_end = self._run_of(
            token_id, start, self._length if end is None else end
        )
        return run_end - run_start

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        positions = np.arange(*self._run_of(token_id, 0, self._length))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, which is much faster than per-position access."""
        ids = np.zeros(self._length, np.min_scalar_type((1 << len(self._planes)) - 1))
        scratch = np.empty_like(ids)
        for shift, plane in enumerate(reversed(self._planes)):
            ids[plane.n_zeros :] |= 1 << shift
            for chunk, indices, source in _stable_sort_steps(plane.bits()):
                scratch[chunk][indices] = ids[source]
            ids, scratch = scratch, ids
        return ids

    def _run_of(self, token_id: int, start: int, end: int) -> tuple[int, int]:
        """Return the contiguous range that the id's occurrences in ``[start, end)`` occupy after the final sort."""
        if not 0 <= token_id < 1 << len(self._planes):
            return 0, 0
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            bounds = plane.descend(token_id >> shift & 1, bounds)
        return int(bounds[0]), int(bounds[1])
