"""Format typed columns as report cells. Values stay typed until this final projection."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from quotesieve.columns import AMOUNT_COLUMNS, DISPLAY_COLUMNS, NET_FLOW_COLUMNS
from quotesieve.functions import formats
from quotesieve.functions.entities import escape_html
from quotesieve.functions.numbers import extract_digits
from quotesieve.functions.text import normalize_whitespace
from quotesieve.operators.measures import text_column
from quotesieve.operators.relational import select_present

# Columns that fall back to their scraped text when it is not numeric, if the raw text column is present.
TEXT_BACKED_COLUMNS = ("change_abs", "change_pct", *NET_FLOW_COLUMNS)


@dataclass(frozen=True)
class Style:
    """Cell formatting options. Without ``markup``, cells contain only the visible plain text."""

    markup: bool = True
    detail_url: str = formats.DETAIL_URL
    name_width_px: int = formats.NAME_WIDTH_PX


HTML = Style()
PLAIN = Style(markup=False)


def format_table(
    df: DataFrame, passthrough_cols: Sequence[str] = (), style: Style = HTML
) -> DataFrame:
    """Select ``passthrough_cols``, then the formatted report columns in order, skipping any missing from ``df``."""
    cells = format_cells(df.columns, style)
    return select_present(df.withColumns(cells), [*passthrough_cols, *cells])


def format_cells(columns: Collection[str], style: Style = HTML) -> dict[str, Column]:
    """Build a formatting expression for each report column in ``columns``, in report order. Cells are never null."""
    placeholder = lit(formats.MISSING)
    return {
        name: coalesce(_format_cell(name, columns, style), placeholder)
        for name in DISPLAY_COLUMNS
        if name in columns
    }


def _format_cell(name: str, columns: Collection[str], style: Style) -> Column:
    if name == "name":
        return _format_name_cell(columns, style)
    if name in AMOUNT_COLUMNS:
        return formats.format_amount(name)
    if name not in TEXT_BACKED_COLUMNS:
        return formats.format_two_decimals(name)

    if name == "change_abs":
        formatted = _format_change_cell(columns, style)
    elif name == "change_pct":
        formatted = formats.rate(name, style.markup)
    else:
        formatted = formats.format_net_flow(name, style.markup)
    if text_column(name) not in columns:
        return formatted
    raw_text = col(text_column(name))
    return coalesce(
        formatted,
        when(raw_text != "", escape_html(raw_text) if style.markup else raw_text),
    )


def _format_name_cell(columns: Collection[str], style: Style) -> Column:
    name = col("name")
    if not style.markup:
        return normalize_whitespace(name)
    if "code" not in columns:
        return escape_html(name)
    return formats.format_name_link(
        col("code"), name, style.detail_url, style.name_width_px
    )


def _format_change_cell(columns: Collection[str], style: Style) -> Column:
    """Format the price change, which is unsigned and takes its direction from ``change_pct``."""
    has_text = text_column("change_abs") in columns
    magnitude = (
        formats.add_thousands_separators(extract_digits(text_column("change_abs")))
        if has_text
        else formats.format_abs_integer("change_abs")
    )
    if "change_pct" not in columns:
        return magnitude
    formatted = formats.format_change(magnitude, "change_pct", style.markup)
    if not has_text or text_column("change_pct") not in columns:
        return formatted
    # An unparseable rate leaves the direction unknown, so the scraped text is more informative than the magnitude.
    is_rate_unparseable = isnull("change_pct") & (col(text_column("change_pct")) != "")
    return when(is_rate_unparseable & (magnitude != "0"), None).otherwise(formatted)
