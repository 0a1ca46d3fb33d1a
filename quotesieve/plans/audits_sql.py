"""DuckDB SQL for the jobs in :mod:`quotesieve.plans.audits` that need no parser or Unicode normaliser."""

from quotesieve.plans.shared_sql import (
    DATED_ROWS,
    FLOW_RECORDS,
    FUNDAMENTAL_MEASURES,
    QUOTES,
    LATEST_DAILY_QUOTES,
    VALUATION_MEASURES,
    expand_template,
    parse_number,
    parse_percent,
    trim_whitespace,
)


def _unpivot_cells(
    field_group: int, table: str, group_measures: tuple[str, ...]
) -> str:
    measures = ["price", "change_pct", *group_measures]
    return f"""
        SELECT {field_group} AS field_group, snapshot_date, unnest({measures}) AS measure,
               unnest([{expand_template("@", measures)}]) AS cell
        FROM (SELECT DISTINCT * FROM {table} WHERE {trim_whitespace("name")} <> '')
    """


CELL_QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT *, {trim_whitespace("cell")} AS bare,
           CASE WHEN measure IN ('change_pct', 'per', 'pbr') THEN {parse_percent("cell")} ELSE {parse_number("cell")} END AS parsed
    FROM ({_unpivot_cells(1, "fundamental_rows", FUNDAMENTAL_MEASURES)}
          UNION ALL {_unpivot_cells(2, "valuation_rows", VALUATION_MEASURES)})
), sorted AS (
    SELECT *, count(*) OVER (PARTITION BY field_group, snapshot_date, measure, bare) AS frequency,
           CASE WHEN coalesce(bare, '') = '' THEN 'blank' WHEN bare IN ('N/A', '-') THEN 'placeholder'
                WHEN parsed IS NOT NULL THEN 'number' ELSE 'junk' END AS kind
    FROM cells
)
SELECT field_group, snapshot_date, measure, count(*) AS n_cells,
       {expand_template("count(*) FILTER (kind = '@') AS n_@", ["blank", "placeholder", "number", "junk"])},
       count(*) FILTER (parsed = 0) AS n_zero, min(parsed) AS min_value, max(parsed) AS max_value,
       first(bare ORDER BY frequency DESC, bare) FILTER (kind = 'junk') AS top_junk
FROM sorted GROUP BY ALL
"""

STALE_FLOW_AUDIT = f"""
SELECT snapshot_date, code, fetch_id,
       CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN trade_date < newest_date THEN 'not_newest'
            WHEN trade_date < snapshot_date THEN 'stale' WHEN trade_date > snapshot_date THEN 'future' END AS finding,
       date_text, newest_date, (snapshot_date - trade_date)::INT AS days_behind
FROM {FLOW_RECORDS}
JOIN (SELECT snapshot_date, code, fetch_id, max(trade_date) AS newest_date FROM {DATED_ROWS} GROUP BY ALL)
USING (snapshot_date, code, fetch_id)
WHERE finding IS NOT NULL
"""

MASKED_RATIO_AUDIT = f"""
SELECT snapshot_date, ratio,
       CASE WHEN part IS NULL OR divisor IS NULL THEN 'missing_input' WHEN divisor < 0 THEN 'negative_divisor'
            WHEN divisor = 0 THEN 'zero_divisor' ELSE 'sound' END AS reason,
       count(*) AS n_rows, count(DISTINCT code) AS n_codes, count(*) FILTER (passes) AS n_in_screen
FROM (SELECT *, unnest(['dividend_yield', 'operating_margin', 'debt_ratio', 'treasury_ratio']) AS ratio,
             unnest([dividend, operating_profit, total_debt, treasury_shares]) AS part,
             unnest([price, revenue, total_assets - total_debt, issued_shares]) AS divisor
      FROM {QUOTES})
GROUP BY ALL
"""

PRICE_CHANGE_AUDIT = f"""
WITH standing AS {LATEST_DAILY_QUOTES}
SELECT *, price - expected_price AS gap
FROM (SELECT s.snapshot_date, s.code, s.quote_id, p.price AS previous_price,
             p.price + sign(s.change_pct)::BIGINT * abs(s.change_abs) AS expected_price, s.price
      FROM standing s JOIN standing p ON p.code = s.code AND p.day_no = s.day_no - 1
      WHERE p.price > 0 AND isfinite(s.change_pct))
WHERE abs(price - expected_price) * 100 > previous_price
"""
