"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favours clarity over performance and shares no code with the Spark implementation.
"""

from collections.abc import Iterable

SPACE = r"[\s\x{0B}\x{85}\p{Z}]"
DECIMAL = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

FUNDAMENTAL_MEASURES = (
    "revenue",
    "operating_profit",
    "net_income",
    "total_assets",
    "total_debt",
    "dividend",
)
VALUATION_MEASURES = ("market_cap", "per", "pbr", "volume", "listed_shares_k")


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for every ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_number(text: str) -> str:
    """Return SQL that parses a cell as a number, yielding null if it is invalid."""
    cleaned = trim_whitespace(f"replace({text}, ',', '')")
    return f"CASE WHEN regexp_full_match({cleaned}, '[+-]?{DECIMAL}') THEN {finite_or_null(f'TRY_CAST({cleaned} AS DOUBLE)')} END"


def parse_percent(text: str) -> str:
    """Return SQL that parses a cell as a number, ignoring percent signs and yielding null if it is invalid."""
    return parse_number(f"replace({text}, '%', '')")


def safe_percentage(numerator: str, denominator: str) -> str:
    """Return SQL that computes a percentage, yielding 0 unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN coalesce({numerator}, 0)::DOUBLE / ({denominator}) * 100 ELSE 0 END"


def round_finite(value: str) -> str:
    """Return SQL that rounds a value to two decimal places, yielding null if it is not finite."""
    return f"CASE WHEN isfinite({value}) THEN printf('%.2f', {value})::DOUBLE + 0 END"


def valid_listing_rows(table: str) -> str:
    """Return SQL that selects distinct listing rows with a non-blank name and a non-null code."""
    return f"(SELECT DISTINCT * FROM {table} WHERE code IS NOT NULL AND {trim_whitespace('name')} <> '')"


def deduplicate_listing(table: str) -> str:
    """Return SQL that deduplicates a listing, keeping the first valid row per snapshot date and code."""
    return f"""(
        SELECT * FROM {valid_listing_rows(table)}
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, code ORDER BY market_id, page_no, row_pos, row_id) = 1
    )"""


def _extract_query_param(name: str) -> str:
    pairs = "string_split(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '&')"
    return f"substr([p FOR p IN {pairs} IF split_part(p, '=', 1) = '{name}'][1], {len(name) + 2})"


CLASSIFIED_PAGES = f"""(
    SELECT *,
           CASE WHEN field_group IN (1, 2) AND market IN ('0', '1') AND regexp_full_match(page, '[0-9]+')
                     AND TRY_CAST(page AS INT) BETWEEN 1 AND 44 THEN 'listing'
                WHEN field_group IS NULL AND code <> '' THEN 'flow'
                ELSE 'other' END AS kind
    FROM (SELECT DISTINCT *, {_extract_query_param("sosok")} AS market, {_extract_query_param("page")} AS page, {_extract_query_param("code")} AS code
          FROM crawl_pages)
)"""

LISTED_CODES = f"(SELECT DISTINCT snapshot_date, code FROM {valid_listing_rows('fundamental_rows')})"

DATED_ROWS = f"""(
    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}[.][0-9]{{2}}[.][0-9]{{2}}')
                   THEN try_strptime(date_text, '%Y.%m.%d')::DATE END AS trade_date
    FROM (SELECT * EXCLUDE (cells), {trim_whitespace("cells[1]")} AS date_text, {trim_whitespace("cells[6]")} AS inst_net,
                 {trim_whitespace("cells[7]")} AS foreign_net, {trim_whitespace("cells[9]")} AS foreign_ratio
          FROM flow_rows WHERE len(cells) >= 9)
    WHERE length(date_text) = 10 AND len(string_split(date_text, '.')) = 3
)"""

FLOW_NUMBERS = (
    f"{parse_number('inst_net')} AS inst_net, {parse_number('foreign_net')} AS foreign_net, "
    f"{parse_percent('foreign_ratio')} AS foreign_ratio"
)

_ORDER_BY_LATEST = "ORDER BY fetched_at DESC, fetch_id DESC, table_pos, row_pos"

FLOW_RECORDS = f"""(
    SELECT * FROM {DATED_ROWS} QUALIFY row_number() OVER (PARTITION BY snapshot_date, code {_ORDER_BY_LATEST}) = 1
)"""

FLOW_DAYS = f"""(
    SELECT code, trade_date, {FLOW_NUMBERS}, fetch_id, fetched_at FROM {DATED_ROWS} WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, trade_date {_ORDER_BY_LATEST}) = 1
)"""

TREASURY_LINES = f"""(
    SELECT row_id, snapshot_date, repeat('0', 6 - length(code)) || code AS code,
           {parse_number("treasury_shares")} AS treasury_shares, {parse_number("issued_shares")} AS issued_shares
    FROM treasury_rows
)"""

EQUITY = "coalesce(total_assets, 0)::DOUBLE - coalesce(total_debt, 0)::DOUBLE"

LISTING_RATIOS = f"""
    {safe_percentage("dividend", "price")} AS dividend_yield,
    {safe_percentage("operating_profit", "revenue")} AS operating_margin,
    {safe_percentage("total_debt", EQUITY)} AS debt_ratio
"""

FLAGSHIP_PREDICATES = {
    metric: f"coalesce({round_finite(metric)} {condition}, false)"
    for metric, condition in {
        "per": "BETWEEN 0 AND 20",
        "debt_ratio": "<= 100",
        "dividend_yield": ">= 2",
        "foreign_ratio": ">= 5",
        "treasury_ratio": ">= 1",
    }.items()
}

QUOTES = f"""(
    SELECT *, {" AND ".join(FLAGSHIP_PREDICATES.values())} AS passes
    FROM (SELECT *, {EQUITY} AS equity, {LISTING_RATIOS},
                 CASE WHEN treasury_shares IS NOT NULL OR issued_shares IS NOT NULL
                      THEN {safe_percentage("treasury_shares", "issued_shares")} END AS treasury_ratio
          FROM daily_quotes)
)"""

LATEST_DAILY_QUOTES = f"""(
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS day_no FROM {QUOTES}
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY snapshot_date, code)
)"""
