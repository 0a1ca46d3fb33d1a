"""Screening criteria: range filters, a keyword and a sort order. Unknown column names raise an error."""

import math
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import contains, expr, forall, lit

from quotesieve.columns import AMOUNT_COLUMNS, DISPLAY_COLUMNS, RANGE_METRICS
from quotesieve.operators.ranking import SortKey

DEFAULT_ORDER = (SortKey("market_cap", descending=True),)

# Cell texts are joined with a newline for searching. Cells never contain one, so a term cannot match across cells.
CELL_SEPARATOR = "\n"

_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


class UnknownColumnError(ValueError):
    """Raised when a screen references a column that does not support range filtering or sorting."""


class Range(NamedTuple):
    """An inclusive range of unrounded values. A non-empty range has finite limits, which also excludes NaN."""

    low: float = -sys.float_info.max
    high: float = sys.float_info.max


@dataclass(frozen=True)
class Bound:
    """An inclusive range filter on a metric. A ``None`` or NaN limit is unbounded; missing values never match."""

    metric: str
    low: float | None = None
    high: float | None = None

    def __post_init__(self) -> None:
        if self.metric not in RANGE_METRICS:
            raise UnknownColumnError(
                f"cannot bound {self.metric!r}; choose from {', '.join(RANGE_METRICS)}"
            )


@dataclass(frozen=True)
class Screen:
    """Bounds and a keyword that must all match, plus a sort order. Defaults to all rows by descending market cap."""

    bounds: Sequence[Bound] = ()
    keyword: str = ""
    order: Sequence[SortKey] = DEFAULT_ORDER

    def __post_init__(self) -> None:
        for key in self.order:
            if key.column not in DISPLAY_COLUMNS:
                raise UnknownColumnError(
                    f"cannot sort by {key.column!r}; choose from {', '.join(DISPLAY_COLUMNS)}"
                )

    def ranges(self, as_displayed: bool) -> dict[str, Range]:
        """Intersect the bounds into one range per metric. A bound with no limits is ignored, even for missing values.

        With ``as_displayed`` the bounds apply to the values shown in the report, so a PER of 10.004 passes an
        upper limit of 10. Rounding is monotonic, so the limits are adjusted instead of rounding every value.
        The predicates stay plain comparisons, which can be pushed down and checked against Parquet statistics.
        """
        ranges = {}
        for bound in self.bounds:
            to_displayed = (
                math.trunc
                if bound.metric in AMOUNT_COLUMNS
                else partial(round, ndigits=2)
            )
            min_raw_value = (
                partial(_min_value_displayed_as, to_displayed)
                if as_displayed
                else float
            )
            low, high = ranges.get(bound.metric, Range())
            if _is_bound_set(bound.low):
                ranges[bound.metric] = Range(
                    low := max(low, min_raw_value(bound.low)), high
                )
            if _is_bound_set(bound.high):
                ranges[bound.metric] = Range(
                    low, min(high, -min_raw_value(-bound.high))
                )
        return ranges

    def in_range(self, as_displayed: bool = True) -> Column:
        """Build a predicate that is true if every bound holds, and false or null otherwise.

        With ``as_displayed``, an amount that truncates to 0 is shown as a dash and counts as missing.
        """
        predicates = []
        for metric, (low, high) in self.ranges(as_displayed).items():
            predicates += [
                f"{metric} >= double('{low!r}')",
                f"{metric} <= double('{high!r}')",
            ]
            if as_displayed and metric in AMOUNT_COLUMNS:
                predicates.append(f"({metric} >= 1 or {metric} <= -1)")
        return expr(" and ".join(predicates) or "true")


# Low-debt dividend payers with a modest PER, foreign ownership and treasury shares.
FLAGSHIP = Screen(
    bounds=(
        Bound("per", 0, 20),
        Bound("debt_ratio", high=100),
        Bound("dividend_yield", low=2),
        Bound("foreign_ratio", low=5),
        Bound("treasury_ratio", low=1),
    )
)


def parse_keyword_terms(keyword: str) -> list[str]:
    """Split a keyword on spaces into lowercase terms, treating a double-quoted phrase as one term."""
    terms = (term.replace('"', "") for term in re.findall(r'"[^"]+"|[^ ]+', keyword))
    # Cells never contain tabs either, and unlike a newline a tab cannot accidentally match the cell separator.
    return [term.lower().replace(CELL_SEPARATOR, "\t") for term in terms if term]


def contains_all_terms(lower_text: Column | str, terms: Column | str) -> Column:
    """Check that lowercase text contains an array of :func:`parse_keyword_terms` terms, literally and in any order."""
    return forall(terms, lambda term: contains(lower_text, term))


def matches_keyword(lower_text: Column | str, keyword: str) -> Column:
    """Check that lowercase text contains every term of the keyword."""
    terms = parse_keyword_terms(keyword)
    return contains_all_terms(lower_text, lit(terms)) if terms else lit(True)


def _is_bound_set(limit: float | None) -> bool:
    return limit is not None and not math.isnan(limit)


def _min_value_displayed_as(shown: Callable[[float], float], target: float) -> float:
    """Binary search for the smallest double that is displayed as ``target`` or more."""
    if abs(target) >= _INTEGRAL_DOUBLE_THRESHOLD:
        return float(target)
    low, high = target - 2.0, target + 2.0
    while low < (mid := (low + high) / 2) < high:
        if shown(mid) >= target:
            high = mid
        else:
            low = mid
    return high
