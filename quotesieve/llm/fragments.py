"""The fragment monoid: partial alignments of two tokenizations, A and B, over byte ranges of a text.

A fragment holds the A and B tokens that end in its range. Shared token boundaries split them into runs: an open
prefix, which may continue a run from the previous range, the closed groups, and an open suffix, which later tokens
will close. With no shared boundary there is one run, open at both ends. ``sizes`` holds each run's A and B token counts.

Composing two fragments merges the suffix of the first with the prefix of the second. Composition is associative, and
its identity is the fragment with one empty run, so a text's fragments can be reduced in a tree of any shape.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from quotesieve.llm.byte_tokens import WORD_END, ByteTokenizer
from quotesieve.llm.encoding import ID_TYPE
from quotesieve.llm.words import lengths_to_bounds, from_binary, ranges, to_binary

# A packed pair of 32-bit integers, A then B: the token counts of a run, or the token ids of a link.
PAIR_TYPE = "<u8"

# Maximum distance to search for a word boundary on either side of a chunk boundary.
_CONTEXT_BYTES = 512


class Fragment(NamedTuple):
    """A fragment with its arrays serialized as bytes. ``faithful`` means both tokenizations reproduce the text."""

    faithful: bool = True
    a_ids: bytes = b""
    b_ids: bytes = b""
    sizes: bytes = bytes(8)


class Chunk(NamedTuple):
    """The byte range ``context[start:end]`` of a text. ``context`` extends it to word boundaries on both sides."""

    context: bytes
    start: int
    end: int


def compose(left: Fragment, right: Fragment) -> Fragment:
    """Merge the fragments of two adjacent ranges. If either is not ``faithful``, all tokens are discarded."""
    if not (left.faithful and right.faithful):
        return Fragment(faithful=False)
    merged_run = np.frombuffer(left.sizes[-8:], ID_TYPE) + np.frombuffer(
        right.sizes[:8], ID_TYPE
    )
    sizes = b"".join([left.sizes[:-8], merged_run.tobytes(), right.sizes[8:]])
    return Fragment(True, left.a_ids + right.a_ids, left.b_ids + right.b_ids, sizes)


def split_into_chunks(text: bytes, chunk_bytes: int) -> list[Chunk]:
    """Split a text at multiples of ``chunk_bytes``, even inside a character, but not inside a very long word."""
    chunks, context_start, start = [], 0, 0
    for boundary in range(chunk_bytes, len(text), chunk_bytes):
        prev_ends = [
            match.start()
            for match in WORD_END.finditer(
                text, max(boundary - _CONTEXT_BYTES, 0), boundary + 1
            )
        ]
        next_end = WORD_END.search(text, boundary, boundary + _CONTEXT_BYTES)
        if prev_ends and next_end:
            chunks.append(
                Chunk(
                    text[context_start : next_end.start()],
                    start - context_start,
                    boundary - context_start,
                )
            )
            context_start, start = prev_ends[-1], boundary
    return [
        *chunks,
        Chunk(text[context_start:], start - context_start, len(text) - context_start),
    ]


def build_fragments(
    chunks: pa.RecordBatch, tokenizers: Sequence[ByteTokenizer]
) -> dict[str, pa.Array]:
    """Compute the :class:`Fragment` columns for a batch of :class:`Chunk` rows."""
    contexts = chunks["context"]
    encoded = [tokenizer.encode(contexts) for tokenizer in tokenizers]
    faithful = np.logical_and(*(is_faithful for *_, is_faithful in encoded))
    starts, ends = (chunks[name].to_numpy() * faithful for name in ("start", "end"))
    range_bounds = lengths_to_bounds(ends - starts)

    ids, token_ends, bounds = zip(
        *(
            _select_tokens_ending_in_range(*side[:3], starts, ends, range_bounds)
            for side in encoded
        )
    )
    end_counts = np.zeros(range_bounds[-1] + 1, np.uint8)
    for offsets in token_ends:
        end_counts[offsets] += 1
    splits = [np.flatnonzero(end_counts[offsets] == 2) + 1 for offsets in token_ends]

    split_bounds = np.searchsorted(splits[0], bounds[0], side="right")
    sizes = [
        np.diff(np.insert(side_splits, split_bounds[1:], side_bounds[1:]), prepend=0)
        for side_splits, side_bounds in zip(splits, bounds)
    ]
    return {
        "faithful": pa.array(faithful),
        "a_ids": to_binary(ids[0], bounds[0]),
        "b_ids": to_binary(ids[1], bounds[1]),
        "sizes": to_binary(
            pack_pairs(*sizes), split_bounds + np.arange(len(split_bounds))
        ),
    }


def finalize_alignments(fragments: dict[str, pa.Array]) -> dict[str, pa.Array]:
    """Convert whole-text fragments to alignments: the prefix becomes a group, and the empty suffix is dropped.

    Only a group's last A and B tokens end at the same offset, so they form its single entry in ``links``. Links are
    compressed because they are retained until the whole corpus has been counted; see :func:`unpack_links`.
    """
    runs, run_bounds = from_binary(fragments["sizes"], PAIR_TYPE)
    groups = np.delete(runs, run_bounds[1:] - 1)
    bounds = run_bounds - np.arange(len(run_bounds))
    ids_by_side = (
        from_binary(fragments[name], ID_TYPE)[0] for name in ("a_ids", "b_ids")
    )
    last_ids = [
        ids[lengths_to_bounds(sizes)[1:] - 1]
        for ids, sizes in zip(ids_by_side, unpack_pairs(groups))
    ]
    links = map(
        zstandard.ZstdCompressor(level=1).compress,
        np.split(pack_pairs(*last_ids), bounds[1:-1]),
    )
    return fragments | {
        "sizes": to_binary(groups, bounds),
        "links": pa.array(links, pa.binary()),
    }


def unpack_links(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decompress ``links`` into flattened id pairs and per-alignment bounds."""
    decompressed = map(zstandard.ZstdDecompressor().decompress, links.to_pylist())
    return from_binary(pa.array(decompressed, pa.binary()), PAIR_TYPE)


def pack_pairs(a_values: np.ndarray, b_values: np.ndarray) -> np.ndarray:
    """Pack two arrays of 32-bit integers into one ``PAIR_TYPE`` array."""
    pairs = np.empty((len(a_values), 2), ID_TYPE)
    pairs[:, 0], pairs[:, 1] = a_values, b_values
    return pairs.ravel().view(PAIR_TYPE)


def unpack_pairs(pairs: np.ndarray) -> np.ndarray:
    """Unpack pairs into a two-row array; the inverse of :func:`pack_pairs`."""
    return pairs.view(ID_TYPE).reshape(-1, 2).T


def _select_tokens_ending_in_range(
    ids: np.ndarray,
    lengths: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    range_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, end offsets and bounds of the tokens that end in each context's range.

    End offsets are rebased so that each range starts at its entry in ``range_bounds``.
    """
    offsets = lengths_to_bounds(lengths)
    context_starts = offsets[bounds[:-1]]
    first, last = (
        np.searchsorted(offsets[1:], context_starts + boundary, side="right")
        for boundary in (starts, ends)
    )
    indices = ranges(first, last - first)
    shifts = np.repeat(range_bounds[:-1] - context_starts - starts, last - first)
    return ids[indices], offsets[1:][indices] + shifts, lengths_to_bounds(last - first)
