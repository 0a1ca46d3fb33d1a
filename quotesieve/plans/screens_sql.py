"""DuckDB SQL for the :mod:`quotesieve.plans.screens` jobs."""

from quotesieve.columns import DISPLAY_COLUMNS, DISPLAY_MEASURES, RANGE_METRICS
from quotesieve.plans.reports_sql import DISPLAY_TABLE
from quotesieve.plans.shared_sql import (
    DECIMAL,
    QUOTES,
    SPACE,
    expand_template,
    finite_or_null,
    round_finite,
)

# DuckDB has no general HTML entity decoder, so only the entities used in reports are handled.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "''",
    "&amp;": "&",
}


def _strip_html(cell: str) -> str:
    text = f"regexp_replace({cell}, '<[^>]*>', '', 'g')"
    for entity, character in _ENTITIES.items():
        text = f"replace({text}, '{entity}', '{character}')"
    return f"trim(regexp_replace({text}, '{SPACE}+', ' ', 'g'))"


def _value(text: str) -> str:
    return finite_or_null(
        f"TRY_CAST(regexp_extract(trim(translate({text}, ',%▲▼+', '')), '^-?{DECIMAL}') AS DOUBLE)"
    )


def _parse_search_terms(keyword: str) -> str:
    return f"""[replace(t, '"', '') FOR t IN regexp_extract_all(lower({keyword}), '"[^"]+"|[^ ]+')]"""


def _contains_all_terms(texts: str, terms: str) -> str:
    return f"len([t FOR t IN {terms} IF len([x FOR x IN {texts} IF contains(x, t)]) = 0]) = 0"


def _within_bounds(values: str) -> str:
    value = f"{values}[b.metric]"
    in_range = f"{value} BETWEEN coalesce(b.low, '-inf'::DOUBLE) AND coalesce(b.high, 'inf'::DOUBLE)"
    return f"len([b FOR b IN set_bounds IF NOT coalesce({in_range}, false)]) = 0"


def _map_by_name(template: str, names: tuple[str, ...]) -> str:
    return f"MAP {{{expand_template(template, names)}}}"


REPORT_CELLS = f"""(
    SELECT row_id, report_date, name, {expand_template(f"{_value('@')} AS @", DISPLAY_MEASURES)},
           contains(change_abs, '▼') AS fell, [{expand_template("lower(@)", DISPLAY_COLUMNS)}] AS texts
    FROM (SELECT row_id, report_date, {expand_template(f"{_strip_html('@')} AS @", DISPLAY_COLUMNS)} FROM report_rows)
)"""

_VALID_SCREENS = f"""(
    SELECT screen_id, {_parse_search_terms("coalesce(keyword, '')")} AS terms,
           [b FOR b IN all_bounds IF b.low IS NOT NULL OR b.high IS NOT NULL] AS set_bounds,
           coalesce(sort_column, 'market_cap') AS sorted_by,
           sort_column IS NULL OR coalesce(sort_desc, false) AS descending
    FROM (SELECT *, [{{metric: b.metric, low: nullif(b.low, 'nan'::DOUBLE), high: nullif(b.high, 'nan'::DOUBLE)}}
                     FOR b IN coalesce(bounds, [])] AS all_bounds
          FROM saved_screens)
    WHERE len([b FOR b IN all_bounds IF coalesce(b.metric, '') NOT IN {RANGE_METRICS}]) = 0
      AND coalesce(sort_column, 'name') IN {DISPLAY_COLUMNS}
)"""

_SCREENED_REPORTS = f"""(
    SELECT *, {_within_bounds("numbers")} AS is_in_range, {_contains_all_terms("texts", "terms")} AS has_keyword
    FROM {_VALID_SCREENS}, (SELECT *, {_map_by_name("'@': @", DISPLAY_MEASURES)} AS numbers FROM {REPORT_CELLS})
)"""

FLAGSHIP_SCREEN = f"""
SELECT quote_id, snapshot_date,
       row_number() OVER (
           PARTITION BY snapshot_date ORDER BY nullif(market_cap, 0) DESC NULLS LAST, code, quote_id) AS row_no,
       code, name, price, market_cap, per, debt_ratio, dividend_yield, foreign_ratio, treasury_ratio
FROM {QUOTES} WHERE passes
"""

QUOTE_SEARCH = f"""
SELECT quote_id, snapshot_date,
       row_number() OVER (
           PARTITION BY snapshot_date ORDER BY {round_finite("dividend_yield")} DESC, code, quote_id) AS row_no,
       code, name, price, market_cap, operating_profit, pbr, dividend_yield
FROM {QUOTES}
JOIN (SELECT quote_id, [{expand_template(f"lower({_strip_html('@')})", DISPLAY_COLUMNS)}] AS texts FROM ({DISPLAY_TABLE}))
USING (quote_id)
WHERE price BETWEEN 1000 AND 200000 AND operating_profit > 0 AND {round_finite("pbr")} <= 3
  AND {_contains_all_terms("texts", "['tech', '▲']")}
"""

SORT_ROWS = f"""
SELECT quote_id, snapshot_date, code,
       row_number() OVER (day ORDER BY nullif(market_cap, 0) DESC NULLS LAST, code, quote_id) AS default_pos,
       row_number() OVER (day ORDER BY abs(change_abs) * CASE WHEN {finite_or_null("change_pct")} < 0 THEN -1 ELSE 1 END
                          NULLS FIRST, code, quote_id) AS change_pos,
       row_number() OVER (day ORDER BY {round_finite("dividend_yield")} DESC NULLS LAST, {round_finite("per")} NULLS FIRST,
                          code, quote_id) AS yield_pos
FROM {QUOTES} WINDOW day AS (PARTITION BY snapshot_date)
"""

PARSE_DISPLAY_NUMBERS = (
    f"SELECT row_id, {expand_template('@', DISPLAY_MEASURES)} FROM {REPORT_CELLS}"
)

REPORT_SCREEN = f"""
SELECT row_id, report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY dividend_yield DESC NULLS LAST, row_id) AS row_no,
       name, price, operating_profit, pbr, dividend_yield, count(*) OVER (PARTITION BY report_date) AS matched, total
FROM (SELECT *, count(*) OVER (PARTITION BY report_date) AS total FROM {REPORT_CELLS})
WHERE price BETWEEN 1000 AND 200000 AND operating_profit >= 0 AND pbr <= 3 AND {_contains_all_terms("texts", "['tech', '▲']")}
"""

REPORT_SCREEN_EXPORT = f"""
SELECT row_id, report_date, name, {expand_template("@", DISPLAY_MEASURES)}, count(*) OVER () AS matched,
       (SELECT count(*) FROM report_rows) AS total
FROM {REPORT_CELLS}
WHERE price BETWEEN 1000 AND 200000 AND operating_profit >= 0 AND pbr <= 3 AND {_contains_all_terms("texts", "['tech', '▲']")}
"""

_DISPLAYED_VALUES = ", ".join(
    f"'{name}': {f'nullif({name}, 0)' if name in ('price', 'market_cap', 'operating_profit') else round_finite(name)}"
    for name in RANGE_METRICS
)

RANGE_SCREEN = f"""
SELECT screen_id, quote_id, {_within_bounds("shown")} AS passes_displayed, {_within_bounds("exact")} AS passes_exact
FROM {_VALID_SCREENS},
     (SELECT quote_id, MAP {{{_DISPLAYED_VALUES}}} AS shown, {_map_by_name("'@': " + finite_or_null("@::DOUBLE"), RANGE_METRICS)} AS exact
      FROM {QUOTES})
WHERE len(set_bounds) > 0 AND (passes_displayed OR passes_exact)
"""

KEYWORD_SEARCH = f"""
SELECT keyword, row_id, {_contains_all_terms("texts[:1]", "terms")} AS in_name
FROM (SELECT *, {_parse_search_terms("keyword")} AS terms
      FROM (SELECT DISTINCT coalesce(keyword, '') AS keyword FROM saved_screens)),
     {REPORT_CELLS}
WHERE {_contains_all_terms("texts", "terms")}
"""

MATCH_COUNTS = f"""
SELECT screen_id, report_date, count(*) FILTER (is_in_range AND has_keyword) AS matched,
       count(*) FILTER (is_in_range) AS in_range, count(*) FILTER (has_keyword) AS with_keyword, count(*) AS total
FROM {_SCREENED_REPORTS} GROUP BY ALL
"""

SAVED_SCREEN_RESULTS = f"""
SELECT screen_id, row_id, report_date,
       CASE WHEN descending THEN row_number() OVER (result ORDER BY by_text DESC, by_value DESC NULLS LAST, row_id)
            ELSE row_number() OVER (result ORDER BY by_text, by_value NULLS FIRST, row_id) END AS row_no,
       name
FROM (SELECT *, CASE WHEN sorted_by = 'name' THEN lower(name) END AS by_text,
             numbers[sorted_by] * CASE WHEN sorted_by = 'change_abs' AND fell THEN -1 ELSE 1 END + 0 AS by_value
      FROM {_SCREENED_REPORTS} WHERE is_in_range AND has_keyword)
WINDOW result AS (PARTITION BY screen_id, report_date)
"""
