"""Helpers for whitespace, security codes, dates and URL parameters in scraped text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    least,
    length,
    lit,
    lpad,
    regexp,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
SPACE_PATTERN = r"\p{IsWhite_Space}"

CODE_WIDTH = 6


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. ``text`` is evaluated several times, so it should be cheap."""
    first = F.ascii(text)
    last = F.ascii(substring(text, -1, 1))
    # Trimming by a set of characters is slow, and most cells begin and end with a visible ASCII character.
    may_be_padded = (least(first, last) <= ord(" ")) | (
        greatest(first, last) > ord("~")
    )
    return coalesce(when(may_be_padded, btrim(text, lit(WHITE_SPACE))), text)


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, f"{SPACE_PATTERN}+", " "))


def has_text(text: Column | str) -> Column:
    """Check for a non-whitespace character. Null input returns null, which a filter also drops."""
    return regexp(text, lit(f"[^{SPACE_PATTERN}]"))


def zero_pad_code(code: Column, width: int = CODE_WIDTH) -> Column:
    """Left-pad a security code to restore the zeros that spreadsheets drop. Longer codes are never truncated."""
    text = code.cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")


def looks_like_date(text: Column) -> Column:
    """Check for a ten-character string with exactly two dots, without validating the date."""
    return (length(text) == 10) & (length(replace(text, lit("."))) == 8)


def parse_dotted_date(text: Column) -> Column:
    """Parse a ``yyyy.MM.dd`` date, returning null for any other format or an invalid date."""
    is_well_formed = text.rlike(r"\A(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z")
    return when(is_well_formed, replace(text, lit("."), lit("-")).try_cast("date"))


def get_query_parameter(url: Column | str, name: str) -> Column:
    """Return the undecoded value of the first query parameter called ``name``, or an empty string.

    Spark's ``parse_url`` rejects a URL with even one unescaped character, which stored URLs may contain.
    """
    name_pattern = rf"{re.escape(name)}(?![^=&#])"
    return regexp_extract(
        url, rf"\A[^?#]*\?(?:(?!{name_pattern})[^&#]*&)*+{name_pattern}=([^&#]*)", 1
    )
