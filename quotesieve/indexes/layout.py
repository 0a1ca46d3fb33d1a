"""A data layout, learned from a sample, that clusters quotes passing and failing the same screens.

Ten metrics are too many for a space-filling curve alone: a thousand blocks would split each metric only once, at
values no query filters on. Quotes are therefore first partitioned into *regions* at the range endpoints of saved
screens, as in Yang et al., "Qd-tree: Learning Data Layouts for Big Data Analytics" (2020). Within a region they are
Z-ordered by the quantiles of all metrics, which supports data skipping for bounds that no screen has used yet.
"""

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from quotesieve.columns import RANGE_METRICS
from quotesieve.operators.criteria import Range

_BITS_PER_METRIC = 3


class RangeEndpoint(NamedTuple):
    """A lower- or upper-bound predicate on a metric. Missing values never satisfy it."""

    metric: str
    comparison: str
    limit: float

    def holds(self, sample: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return a boolean mask of the sampled quotes that satisfy the predicate."""
        return (
            sample[self.metric] >= self.limit
            if self.comparison == ">="
            else sample[self.metric] <= self.limit
        )

    def sql(self) -> str:
        """Return the predicate as a SQL expression."""
        return f"{self.metric} {self.comparison} double('{self.limit!r}')"


@dataclass
class _Region:
    rows: np.ndarray
    cut: RangeEndpoint | None = None
    parts: tuple["_Region", ...] = ()


def region_sql(
    sample: Mapping[str, np.ndarray],
    workload: Sequence[Mapping[str, Range]],
    max_regions: int,
    min_rows: int,
) -> str:
    """Build SQL for a quote's region ID. ``sample`` holds one array per metric, with NaN for missing values.

    A screen must scan a region if each of its endpoints is satisfied by some quote in it. Splits are chosen greedily
    to maximize skipped rows, as long as a split improves skipping and leaves ``min_rows`` sampled rows on each side.
    """
    endpoints_by_screen = [set(_get_endpoints(ranges)) for ranges in workload]
    endpoints = sorted(set().union(*endpoints_by_screen))
    if not endpoints:
        return "0"
    satisfied = np.column_stack([endpoint.holds(sample) for endpoint in endpoints])
    usage_matrix = np.array(
        [[endpoint in used for used in endpoints_by_screen] for endpoint in endpoints],
        np.float32,
    )

    def count_scans(match_counts: np.ndarray) -> np.ndarray:
        return ((match_counts == 0).astype(np.float32) @ usage_matrix == 0).sum(axis=-1)

    def push_best_split(region: _Region) -> None:
        matches = satisfied[region.rows].astype(np.float32)
        joint_counts = matches.T @ matches
        n_inside = joint_counts.diagonal().astype(np.int64)
        n_outside = len(matches) - n_inside
        gains = (
            len(matches) * count_scans(n_inside)
            - n_inside * count_scans(joint_counts)
            - n_outside * count_scans(n_inside - joint_counts)
        )
        gains[np.minimum(n_inside, n_outside) < max(min_rows, 1)] = 0
        if gains.max() > 0:
            heapq.heappush(
                split_heap,
                (-gains.max(), next(tiebreaker), int(gains.argmax()), region),
            )

    split_heap = []
    tiebreaker = count()
    root = _Region(np.arange(len(satisfied)))
    push_best_split(root)
    for _ in range(max_regions - 1):
        if not split_heap:
            break
        *_, best_index, region = heapq.heappop(split_heap)
        is_inside = satisfied[region.rows, best_index]
        region.cut, region.parts = endpoints[best_index], (
            _Region(region.rows[is_inside]),
            _Region(region.rows[~is_inside]),
        )
        for child in region.parts:
            push_best_split(child)
    return _routing_sql(root, count())


def z_order_sql(sample: Mapping[str, np.ndarray]) -> str:
    """Build SQL for a quote's Z-order value by interleaving each metric's quantile bits. Nulls rank lowest."""

    def build_metric_bits_sql(index: int, metric: str) -> str:
        values = sample[metric][~np.isnan(sample[metric])]
        probabilities = np.arange(1, 2**_BITS_PER_METRIC) / 2**_BITS_PER_METRIC
        thresholds = np.quantile(
            values if len(values) else [0.0], probabilities, method="lower"
        ).tolist()
        when_clauses = [
            f"when {metric} > double('{threshold!r}') then {_spread_bits(quantile) << index}L"
            for quantile, threshold in enumerate(thresholds, 1)
        ]
        return f"case {' '.join(reversed(when_clauses))} else 0L end"

    return " + ".join(
        build_metric_bits_sql(index, metric)
        for index, metric in enumerate(reversed(RANGE_METRICS))
    )


def _get_endpoints(ranges: Mapping[str, Range]) -> list[RangeEndpoint]:
    lower_bounds = [
        RangeEndpoint(metric, ">=", low)
        for metric, (low, _) in ranges.items()
        if low > Range().low
    ]
    return lower_bounds + [
        RangeEndpoint(metric, "<=", high)
        for metric, (_, high) in ranges.items()
        if high < Range().high
    ]


def _routing_sql(region: _Region, region_ids: count) -> str:
    if region.cut is None:
        return str(next(region_ids))
    inside_sql, outside_sql = (
        _routing_sql(child, region_ids) for child in region.parts
    )
    return f"if({region.cut.sql()}, {inside_sql}, {outside_sql})"


def _spread_bits(quantile: int) -> int:
    return sum(
        (quantile >> bit & 1) << bit * len(RANGE_METRICS)
        for bit in range(_BITS_PER_METRIC)
    )
