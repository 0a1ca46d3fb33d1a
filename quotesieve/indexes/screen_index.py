"""An index over screens, for evaluating thousands at once: each row looks up the screens it matches.

The range endpoints of a metric split its axis into intervals, each with a bitset of the matching screens. A row needs
one binary search per metric and the AND of ten bitsets. Its text is scanned once for the terms of all keywords. All
later steps, including counting, process 64 screens per machine word.

The index is built on the executors from the screen definitions, so the rows are neither joined nor shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotesieve.columns import AMOUNT_COLUMNS, RANGE_METRICS
from quotesieve.operators.criteria import Range, Screen, parse_keyword_terms
from quotesieve.operators.measures import with_ratios
from quotesieve.operators.published import read_cells
from quotesieve.operators.relational import union_by_name
from quotesieve.session import stage_as_parquet

# The bitsets for this many screens take 40 MB if all range endpoints are distinct.
SCREENS_PER_PASS = 4096

_ROWS_PER_SLICE = 2048
_MAX_BUFFERED_REPORTS = 256
_COUNT_COLUMNS = ("matched", "in_range", "with_keyword", "total")

NumberedScreen = tuple[int, Screen]


class IntervalIndex:
    """Matches rows against the metric ranges of screens. Bit ``n`` of a bitset represents screen ``n``."""

    def __init__(self, screens: Sequence[Mapping[str, Range]]) -> None:
        self._everyone = _pack_bits(np.ones(len(screens), bool))
        bounded_metrics = (
            metric
            for metric in RANGE_METRICS
            if any(metric in ranges for ranges in screens)
        )
        self._axes = {
            metric: self._axis([ranges.get(metric) for ranges in screens])
            for metric in bounded_metrics
        }

    def passed(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a bitset per row from its double columns. A null or NaN matches only if its metric is unbounded."""
        bitsets = np.tile(self._everyone, (len(batch), 1))
        for metric, (edges, masks) in self._axes.items():
            bitsets &= masks[
                np.searchsorted(
                    edges, batch[metric].to_numpy(zero_copy_only=False), side="right"
                )
            ]
        return bitsets

    def _axis(self, ranges: list[Range | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted edges and a bitset per interval. NaN sorts into the last interval, outside every range.

        A screen's bit is toggled at its lower bound and just above its upper bound; a cumulative XOR fills the range.
        """
        indices = np.array(
            [
                i
                for i, bounds in enumerate(ranges)
                if bounds and bounds.low <= bounds.high
            ],
            np.int64,
        )
        lows, highs = np.array([ranges[i] for i in indices]).reshape(-1, 2).T
        with np.errstate(over="ignore"):
            edges, edge_indices = np.unique(
                np.concatenate([lows, np.nextafter(highs, np.inf)]), return_inverse=True
            )
        toggles = np.zeros((len(edges) + 1, len(self._everyone)), np.uint64)
        toggles[0] = _pack_bits(np.array([bounds is None for bounds in ranges]))
        words, bits = np.divmod(np.tile(indices, 2), 64)
        np.bitwise_xor.at(
            toggles, (edge_indices + 1, words), np.uint64(1) << bits.astype(np.uint64)
        )
        return edges, np.bitwise_xor.accumulate(toggles)


class KeywordIndex:
    """Matches texts against keywords. A keyword is indexed by its longest term and checked only if that term occurs."""

    def __init__(self, keywords: Sequence[str]) -> None:
        self._n_bytes = _pack_bits(np.ones(len(keywords), bool)).nbytes
        masks_by_terms = defaultdict(int)
        for i, keyword in enumerate(keywords):
            masks_by_terms[frozenset(parse_keyword_terms(keyword)) - {""}] |= 1 << i
        self._unconditional = masks_by_terms.pop(frozenset(), 0)
        self._filed = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for terms, mask in masks_by_terms.items():
            self._filed[max(terms, key=len)].append((terms, mask))
            for term in terms:
                self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def passed(self, lowercase_texts: pa.Array) -> np.ndarray:
        """Return a bitset of matching keywords for each text."""
        bitsets = b"".join(
            self._screens(text).to_bytes(self._n_bytes, "little")
            for text in lowercase_texts.to_pylist()
        )
        return np.frombuffer(bitsets, "<u8").reshape(
            len(lowercase_texts), self._n_bytes // 8
        )

    def _screens(self, text: str) -> int:
        found_terms = (
            {term for _, term in self._automaton.iter(text)} if self._filed else set()
        )
        candidates = (
            entry for term in found_terms for entry in self._filed.get(term, ())
        )
        return self._unconditional + sum(
            mask for terms, mask in candidates if terms <= found_terms
        )


def count_matches(
    report_rows: DataFrame, screens: Iterable[NumberedScreen]
) -> DataFrame:
    """Count, per screen and report, the rows matching its ranges, its keyword and both, plus the total rows."""

    def evaluate_pass(
        cells: DataFrame, screen_batch: list[NumberedScreen]
    ) -> DataFrame:
        ids = _ids(screen_batch)
        ranges = [screen.ranges(as_displayed=False) for _, screen in screen_batch]
        keywords = [screen.keyword for _, screen in screen_batch]

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            interval_index = IntervalIndex(ranges)
            keyword_index = KeywordIndex(keywords)
            counts_by_date = defaultdict(
                lambda: np.zeros((len(_COUNT_COLUMNS), len(ids)), np.int64)
            )
            for report_date, rows in _slice_by_report(batches):
                in_range = interval_index.passed(rows)
                with_keyword = keyword_index.passed(rows["search_text"])
                for i, bitsets in enumerate(
                    (in_range & with_keyword, in_range, with_keyword)
                ):
                    counts_by_date[report_date][i] += bit_counts(bitsets)[: len(ids)]
                counts_by_date[report_date][-1] += len(rows)
                if len(counts_by_date) > _MAX_BUFFERED_REPORTS:
                    yield from _flush_counts(counts_by_date, ids)
            yield from _flush_counts(counts_by_date, ids)

        schema = ", ".join(
            [
                "screen_id bigint, report_date date",
                *(f"{name} bigint" for name in _COUNT_COLUMNS),
            ]
        )
        per_report = cells.mapInArrow(count_partition, schema).groupBy(
            "screen_id", "report_date"
        )
        return per_report.agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])

    cells = read_cells(report_rows, RANGE_METRICS).select(
        "report_date", "search_text", *RANGE_METRICS
    )
    return _evaluate_in_passes(cells, screens, evaluate_pass)


def find_range_matches(
    quotes: DataFrame, screens: Iterable[NumberedScreen]
) -> DataFrame:
    """Return the (screen, typed quote) pairs that match on displayed values, exact values, or both."""

    def evaluate_pass(
        metrics_df: DataFrame, screen_batch: list[NumberedScreen]
    ) -> DataFrame:
        ids = _ids(screen_batch)
        ranges = [
            [screen.ranges(as_displayed) for _, screen in screen_batch]
            for as_displayed in (True, False)
        ]

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            displayed_index, exact_index = map(IntervalIndex, ranges)
            for rows in (
                chunk
                for batch in batches
                for chunk in _slice_batch(batch, _ROWS_PER_SLICE // 8)
            ):
                displayed, exact = displayed_index.passed(
                    _mask_missing_amounts(rows)
                ), exact_index.passed(rows)
                row, word, bit = _find_set_bits(displayed | exact)
                match_flags = [
                    bitsets[row, word] >> bit.astype(np.uint64) & 1 == 1
                    for bitsets in (displayed, exact)
                ]
                names = ["screen_id", "quote_id", "passes_displayed", "passes_exact"]
                yield pa.record_batch(
                    [ids[64 * word + bit], rows["quote_id"].take(row), *match_flags],
                    names,
                )

        schema = "screen_id bigint, quote_id bigint, passes_displayed boolean, passes_exact boolean"
        return metrics_df.mapInArrow(match_partition, schema)

    metrics_df = with_ratios(quotes).select(
        "quote_id", *[col(metric).cast("double") for metric in RANGE_METRICS]
    )
    return _evaluate_in_passes(metrics_df, screens, evaluate_pass)


def bit_counts(bitsets: np.ndarray) -> np.ndarray:
    """Count how many bitsets have each bit set (positional popcount).

    The counters are bit-sliced, with one bit plane per binary digit. Adding the lower half of the rows to the upper
    half takes a few operations per plane, and only the final remaining row is unpacked.
    """
    planes = [bitsets]
    while len(planes[0]) > 1:
        half = (len(planes[0]) + 1) // 2
        carry = np.zeros_like(planes[0][:half])
        sum_planes = []
        for plane in planes:
            upper, lower = plane[:half], np.zeros_like(carry)
            lower[: len(plane) - half] = plane[half:]
            sum_planes.append(upper ^ lower ^ carry)
            carry = upper & lower | carry & (upper ^ lower)
        planes = [*sum_planes, carry]
    return sum(
        _unpack_bits(plane).sum(axis=0, dtype=np.int64) << digit
        for digit, plane in enumerate(planes)
    )


def _evaluate_in_passes(
    df: DataFrame,
    screens: Iterable[NumberedScreen],
    evaluate: Callable[[DataFrame, list[NumberedScreen]], DataFrame],
) -> DataFrame:
    remaining = iter(screens)
    screen_batches = list(
        iter(lambda: list(islice(remaining, SCREENS_PER_PASS)), [])
    ) or [[]]
    input_df = stage_as_parquet(df) if len(screen_batches) > 1 else df
    return union_by_name(
        evaluate(input_df, screen_batch) for screen_batch in screen_batches
    )


def _ids(screen_batch: list[NumberedScreen]) -> np.ndarray:
    return np.array([screen_id for screen_id, _ in screen_batch], np.int64)


def _slice_batch(
    batch: pa.RecordBatch, n_rows: int = _ROWS_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, n_rows) for start in range(0, len(batch), n_rows))


def _slice_by_report(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for date in batch["report_date"].unique():
            yield from (
                (date, rows)
                for rows in _slice_batch(
                    batch.filter(pc.equal(batch["report_date"], date))
                )
            )


def _flush_counts(
    counts_by_date: dict[pa.Scalar, np.ndarray], ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    while counts_by_date:
        date, counts = counts_by_date.popitem()
        yield pa.record_batch(
            [ids, pa.repeat(date, len(ids)), *counts],
            ["screen_id", "report_date", *_COUNT_COLUMNS],
        )


def _mask_missing_amounts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace amounts that are displayed as a dash with null."""
    masked_columns = {
        name: (
            pc.if_else(pc.less(pc.abs(column), 1.0), None, column)
            if name in AMOUNT_COLUMNS
            else column
        )
        for name, column in zip(batch.schema.names, batch.columns)
    }
    return pa.record_batch(masked_columns)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), axis=-1, bitorder="little"
    )


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, word and bit index of every set bit. Only nonzero words are unpacked."""
    rows, words = np.nonzero(bitsets)
    indices, bits = np.nonzero(_unpack_bits(bitsets[rows, words][:, None]))
    return rows[indices], words[indices], bits
