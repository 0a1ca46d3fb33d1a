"""Parse investor flows (institutional and foreign net purchases) from stored pages or their scraped cells."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    nvl2,
    regexp_extract,
    size,
    transform,
    when,
)

from quotesieve.columns import FLOW_CELLS, FLOW_MEASURES
from quotesieve.functions import markup
from quotesieve.functions.expressions import bind, built_once
from quotesieve.functions.text import (
    parse_dotted_date,
    looks_like_date,
    trim_whitespace,
)
from quotesieve.operators.html_tables import page_tables
from quotesieve.operators.listings import DAY_KEYS, RUN_KEYS
from quotesieve.operators.measures import parse_measures
from quotesieve.operators.pages import DEFAULT_SITE, HTTP_OK, SiteLayout
from quotesieve.operators.relational import first_per_key, select_existing_columns

MIN_CELLS = 9

# Default values for a security with no flow record.
_FLOW_DEFAULTS = {"inst_net": "0", "foreign_net": "0", "foreign_ratio": "0.00"}


def parse_dated_rows(scraped_rows: DataFrame) -> DataFrame:
    """Filter scraped flow rows to data rows and replace ``cells`` with the trimmed fields.

    A data row has at least ``MIN_CELLS`` cells and starts with a date-like value. ``trade_date`` is null
    unless that value is a valid date.
    """
    is_data_row, fields, trade_date = _scraped_fields()
    return (
        scraped_rows.filter(is_data_row)
        .withColumns(fields)
        .withColumn("trade_date", trade_date)
        .drop("cells")
    )


def get_latest_flow_rows(
    dated_rows: DataFrame, keys: Sequence[str] = DAY_KEYS
) -> DataFrame:
    """Return the first row of the latest fetch for each key.

    Dates are not compared, so a page sorted oldest first yields its oldest day;
    :func:`quotesieve.analytics.audits.find_stale_flows` detects these cases.
    """
    return first_per_key(
        dated_rows, keys, [desc("fetched_at"), desc("fetch_id"), "table_pos", "row_pos"]
    )


def get_daily_flows(scraped_rows: DataFrame) -> DataFrame:
    """Return one row of typed flows per code and valid trade date, taken from the latest fetch."""
    valid_rows = parse_dated_rows(scraped_rows).filter(isnotnull("trade_date"))
    return parse_measures(
        get_latest_flow_rows(valid_rows, ["code", "trade_date"]), FLOW_MEASURES
    )


def with_flow_record(
    pages: DataFrame, site: SiteLayout = DEFAULT_SITE, any_row: bool = False
) -> DataFrame:
    """Add each flow page's first data row as text; null if the fetch failed, has no data row or has a field group.

    With ``any_row``, parsing stops early. The same pages get a record, but with unusual markup its values may be
    truncated or come from another data row, so use it only to check whether a record exists.
    """
    should_parse = expr(f"field_group is null and status = {HTTP_OK}")
    find_dated_row = _any_dated_row if any_row else _top_dated_row
    extracted = select_existing_columns(
        pages, {"top_row": when(should_parse, find_dated_row(site.flow_table_class))}
    )
    return extracted.selectExpr(
        *pages.columns,
        *[f"top_row[{position}] as {name}" for name, position in FLOW_CELLS.items()],
    )


def get_latest_flows_per_run(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch per run and code from the output of :func:`with_flow_record`.

    A code with no successful fetch, or whose page has no data row, defaults to zeros and is flagged ``flow_missing``.
    """
    priority_order = [
        desc(expr(f"status <=> {HTTP_OK}")),
        desc("fetched_at"),
        desc("page_id"),
    ]
    return _with_flow_defaults(
        first_per_key(fetches, RUN_KEYS, priority_order).select(*RUN_KEYS, *FLOW_CELLS)
    )


def join_flows(
    listings: DataFrame, flow_records: DataFrame, keys: Sequence[str] = DAY_KEYS
) -> DataFrame:
    """Left join each security's flow record as text columns. ``flow_records`` must be unique on ``keys``.

    Unmatched securities default to zeros and are flagged ``flow_missing``. Blank cells in a record stay blank.
    """
    return _with_flow_defaults(
        listings.join(flow_records.select(*keys, *FLOW_CELLS), list(keys), "left")
    ).drop("date_text")


@built_once
def _scraped_fields() -> tuple[Column, dict[str, Column], Column]:
    fields = {
        name: trim_whitespace(get("cells", position))
        for name, position in FLOW_CELLS.items()
    }
    is_data_row = (size("cells") >= MIN_CELLS) & looks_like_date(fields["date_text"])
    return is_data_row, fields, parse_dotted_date(col("date_text"))


@built_once
def _top_dated_row(table_class: str) -> Column:
    return _first_dated_row(page_tables(table_class))


@built_once
def _any_dated_row(table_class: str) -> Column:
    """Parse the page through its first date-like row, falling back to the full page if no data row is found.

    Markup is parsed left to right, so a data row in any prefix of a page is also a data row in the full page.
    """
    html_prefix = regexp_extract(
        "html",
        rf"(?s)\A(?>.*?{re.escape(table_class)})(?>.*?\.\d\d\.).*?</?[tT][rR]",
        0,
    )
    prefix_row = bind(
        html_prefix,
        lambda html: _first_dated_row(markup.find_tables_by_class(html, table_class)),
    )
    return coalesce(prefix_row, _top_dated_row(table_class))


def _first_dated_row(tables: Column) -> Column:
    def is_data_row(cells: Column) -> Column:
        return when(
            size(cells) >= MIN_CELLS,
            bind(markup.cell_text(get(cells, 0)), looks_like_date),
        )

    def keep_first_match(acc: Column, row: Column) -> Column:
        cells = markup.cells(row, with_headers=False)
        return coalesce(
            acc, bind(cells, lambda row_cells: when(is_data_row(row_cells), row_cells))
        )

    # Rows after the first data row are not parsed into cells.
    rows = flatten(transform(tables, markup.rows))
    return transform(
        aggregate(rows, lit(None).cast("array<string>"), keep_first_match),
        markup.cell_text,
    )


def _with_flow_defaults(df: DataFrame) -> DataFrame:
    is_missing = isnull("date_text")
    filled_cols = {
        name: nvl2("date_text", name, lit(default))
        for name, default in _FLOW_DEFAULTS.items()
    }
    return df.withColumns({**filled_cols, "flow_missing": is_missing})
