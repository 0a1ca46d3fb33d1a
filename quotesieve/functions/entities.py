"""Column expressions for encoding and decoding HTML entities."""

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    decode,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from quotesieve.functions.expressions import bind, nested_literal

# Characters to escape in element content and double-quoted attributes. The ampersand must be replaced first.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

# Spark map lookups are linear scans, so sort by character to put the common entities first.
_NAMED_ENTITIES = {
    f"&{name}": text for name, text in sorted(html5.items(), key=lambda entry: entry[1])
}

# Legacy entity names that browsers accept without a semicolon, longest first.
_BARE_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
# Entity names that have a legacy name as a prefix and must not be matched as that legacy entity.
_LONGER_NAMES = "|".join(
    name for name in html5 if re.match(f"(?>{_BARE_NAMES})[^;]", name)
)

# Browsers decode numeric entities 128 to 159 as Windows-1252.
_CP1252_CHARS = "".join(
    bytes([number]).decode("cp1252", "ignore") or chr(number)
    for number in range(128, 160)
)


def escape_html(text: Column) -> Column:
    """Escape scraped text so it is safe to embed in an HTML element."""
    for character, entity in _ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def unescape_html(text: Column, in_attribute: bool = False) -> Column:
    """Decode each named and numeric HTML entity exactly once.

    In attributes, a name without a semicolon is not decoded when followed by a letter, a digit or ``=``, which
    preserves URL parameters such as ``&region=``. ``text`` is referenced several times and should be cheap to evaluate.
    """
    lookahead = "(?![A-Za-z0-9=;])" if in_attribute else "(?!;)"
    with_semicolons = regexp_replace(
        text, f"&(?!{_LONGER_NAMES})(?>{_BARE_NAMES}){lookahead}", "$0;"
    )
    tokens = regexp_extract_all(
        with_semicolons, lit(r"&#[0-9]+;?|&#[xX]\p{XDigit}+;?|&\p{Alnum}+;|&|[^&]+"), 0
    )
    return when(
        text.contains("&"), array_join(transform(tokens, _decode_entity), "")
    ).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    return (
        when(~piece.like("&_%"), piece)
        .when(
            piece.startswith("&#"), bind(_parse_code_point(piece), _code_point_to_char)
        )
        .otherwise(
            coalesce(
                try_element_at(
                    nested_literal(_NAMED_ENTITIES, "map<string,string>"), piece
                ),
                piece,
            )
        )
    )


def _parse_code_point(entity: Column) -> Column:
    digits = regexp_extract(entity, r"\A&#[xX]?0*(\p{XDigit}{1,7});?\z", 1)
    return (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )


def _code_point_to_char(number: Column) -> Column:
    is_valid_code_point = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    return (
        when(number.between(128, 159), substr(lit(_CP1252_CHARS), number - 127, lit(1)))
        .when(number == 0xFEFF, "\N{ZERO WIDTH NO-BREAK SPACE}")
        .when(is_valid_code_point, decode(unhex(lpad(F.hex(number), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
