"""DuckDB SQL for the :mod:`quotesieve.plans.reports` jobs that do not require HTML or CSV parsing."""

from quotesieve.plans.shared_sql import (
    DATED_ROWS,
    QUOTES,
    expand_template,
    finite_or_null,
    parse_number,
    parse_percent,
)


def _escape_html(text: str) -> str:
    return f"""replace(replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')"""


def _format_thousands(value: str) -> str:
    return f"format('{{:,}}', {value})"


def _colour_by_sign(
    direction: str, magnitude: str, up_prefix: str, down_prefix: str
) -> str:
    return f"""CASE WHEN {direction} > 0 THEN '<span style="color: #ff4d4d;">{up_prefix}' || {magnitude} || '</span>'
                    WHEN {direction} < 0 THEN '<span style="color: #4da6ff;">{down_prefix}' || {magnitude} || '</span>'
                    ELSE {magnitude} END"""


def _format_amount(value: str) -> str:
    return f"coalesce({_format_thousands(f'nullif(TRY_CAST(trunc({value}) AS BIGINT), 0)')}, '-')"


def _format_decimal(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN printf('%.2f', {value}) ELSE '-' END"


def _format_rate(value: str) -> str:
    return _colour_by_sign(value, f"printf('%.2f%%', abs({value}))", "+", "-")


def _format_flow(net_flow: str) -> str:
    return _colour_by_sign(
        net_flow, _format_thousands(f"abs({net_flow}::HUGEINT)"), "+", "-"
    )


def _format_change(magnitude: str, rate: str) -> str:
    return f"CASE WHEN {magnitude} = 0 THEN '0' ELSE {_colour_by_sign(rate, _format_thousands(magnitude), '▲ ', '▼ ')} END"


_URL_ENCODED_CODE = (
    "replace(replace(replace(url_encode(code), '%20', '+'), '%2A', '*'), '~', '%7E')"
)

_ANCHOR = f"""
    '<a href="https://quotes.example/item?code=' || {_URL_ENCODED_CODE} || '" target="_blank" '
    || 'class="text-info text-decoration-none fw-bold" style="display: inline-block; max-width: 90px; '
    || 'overflow: hidden; text-overflow: ellipsis; white-space: nowrap; vertical-align: middle;">'
    || {_escape_html("name")} || '</a>'
"""

_CELLS = {
    "name": _ANCHOR,
    "price": _format_amount("price"),
    "change_abs": f"coalesce({_format_change('abs(change_abs)', finite_or_null('change_pct'))}, '-')",
    "change_pct": f"coalesce({_format_rate(finite_or_null('change_pct'))}, '-')",
    "inst_net": f"coalesce({_format_flow('inst_net')}, '-')",
    "foreign_net": f"coalesce({_format_flow('foreign_net')}, '-')",
    "foreign_ratio": _format_decimal("foreign_ratio"),
    "market_cap": _format_amount("market_cap"),
    "revenue": _format_amount("revenue"),
    "operating_profit": _format_amount("operating_profit"),
    "operating_margin": _format_decimal("operating_margin"),
    "net_income": _format_amount("net_income"),
    "debt_ratio": _format_decimal("debt_ratio"),
    "per": _format_decimal("per"),
    "pbr": _format_decimal("pbr"),
    "dividend": _format_amount("dividend"),
    "dividend_yield": _format_decimal("dividend_yield"),
    "volume": _format_amount("volume"),
    "listed_shares_k": _format_amount("listed_shares_k"),
    "treasury_ratio": _format_decimal("treasury_ratio"),
}

DISPLAY_TABLE = f"""
SELECT quote_id, strftime(loaded_at + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M') AS as_of,
       {", ".join(f"{cell} AS {name}" for name, cell in _CELLS.items())}
FROM {QUOTES}
"""

HTML_TABLE_SINK = f"""
SELECT snapshot_date,
       row_number() OVER (
           PARTITION BY snapshot_date ORDER BY nullif(q.market_cap, 0) DESC NULLS LAST, code, quote_id) AS row_no,
       '<tr>' || {expand_template("'<td>' || d.@ || '</td>'", _CELLS, " || ")} || '</tr>' AS html_row
FROM daily_quotes q JOIN ({DISPLAY_TABLE}) d USING (quote_id)
"""

FORMAT_CHANGE = f"""
SELECT row_id,
       CASE WHEN coalesce(change_abs, '') = '' THEN '-'
            WHEN size IS NULL THEN {_escape_html("change_abs")}
            WHEN size = 0 THEN '0'
            WHEN change_pct <> '' AND rate IS NULL THEN {_escape_html("change_abs")}
            ELSE {_format_change("size", "rate")} END AS change_abs,
       CASE WHEN coalesce(change_pct, '') = '' THEN '-'
            WHEN rate IS NULL THEN {_escape_html("change_pct")}
            ELSE {_format_rate("rate")} END AS change_pct
FROM (SELECT DISTINCT row_id, change_abs, change_pct, {parse_percent("change_pct")} AS rate,
             TRY_CAST(regexp_replace(change_abs, '[^0-9]', '', 'g') AS HUGEINT) AS size
      FROM fundamental_rows)
"""

_FORMATTED_FLOW_CELL = f"""
    coalesce({_format_flow(f"TRY_CAST(trunc({parse_number('@')}) AS BIGINT)")}, nullif({_escape_html("@")}, ''), '-') AS @
"""

FORMAT_NET_FLOW = f"""
SELECT DISTINCT fetch_id, table_pos, row_pos, {expand_template(_FORMATTED_FLOW_CELL, ["inst_net", "foreign_net"])} FROM {DATED_ROWS}
"""

FORMAT_NUMBERS = f"""
SELECT DISTINCT row_id,
       {expand_template(f"{_format_amount(parse_number('@'))} AS @", ["price", "market_cap", "volume", "listed_shares_k"])},
       {expand_template(f"{_format_decimal(parse_percent('@'))} AS @", ["per", "pbr"])}
FROM valuation_rows
"""

LINK_COLUMN = f"SELECT DISTINCT code, name, {_ANCHOR} AS anchor FROM daily_quotes"
