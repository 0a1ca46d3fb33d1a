"""Numeric parsing for scraped and displayed text.

Strings are validated against a regex before casting, because Spark would also accept ``nan``, ``inf`` and
``12d``. These functions never fail on malformed input and never return NaN or infinity.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    when,
)

from quotesieve.columns import PERCENT_MEASURES
from quotesieve.functions.expressions import bind, built_once
from quotesieve.functions.text import SPACE_PATTERN

_UNSIGNED = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def finite_or_null(value: Column) -> Column:
    """Return the value as a double, replacing NaN and infinities with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, so ``value`` is evaluated only once.
    return nanvl(value % math.inf, lit(None))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def clip_to_unit_range(value: Column) -> Column:
    """Clip a non-null value to [-1, 1] so that a single outlier cannot dominate a model."""
    return greatest(lit(-1.0), least(lit(1.0), value))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number, allowing thousands commas and surrounding whitespace. Return null if invalid."""
    return _extract_double(
        replace(text, lit(",")),
        rf"\A{SPACE_PATTERN}*([+-]?{_UNSIGNED}){SPACE_PATTERN}*\z",
    )


def parse_percent(text: Column | str) -> Column:
    """Parse like :func:`parse_number`, ignoring percent signs. The result is not divided by 100."""
    return parse_number(replace(text, lit("%")))


def extract_digits(text: Column | str) -> Column:
    """Concatenate the digits 0-9 in a string, or return null if there are none."""
    return when(regexp(text, lit("[0-9]")), regexp_replace(text, "[^0-9]+", ""))


@built_once
def measure_value(measure: str) -> Column:
    """Parse a measure column according to its format. The daily change is unsigned and embedded in text."""
    if measure == "change_abs":
        return finite_or_null(extract_digits(measure).cast("double"))
    return (
        parse_percent(measure) if measure in PERCENT_MEASURES else parse_number(measure)
    )


def parse_displayed_number(text: Column | str) -> Column:
    """Parse the leading number of a report cell after removing commas, arrows, ``%`` and ``+``."""
    return _extract_double(
        replace(text, lit(",")), rf"\A{SPACE_PATTERN}*(-?{_UNSIGNED})", ignored="%▲▼+"
    )


def _extract_double(text: Column, pattern: str, ignored: str = "") -> Column:
    """Remove the ``ignored`` characters and return the pattern's first capture group as a double, or null.

    Nearly all cells are short plain numbers, so a fast path casts those directly.
    """

    def extract_with_regex(raw_text: Column) -> Column:
        groups = regexp_extract_all(translate(raw_text, ignored, ""), lit(pattern), 1)
        return finite_or_null(get(groups, 0).cast("double"))

    is_plain_number = text.rlike(r"\A[+-]?[0-9]{1,20}+\.?[0-9]{0,20}\z")
    return when(is_plain_number, text.cast("double")).otherwise(
        bind(text, extract_with_regex)
    )
