"""DuckDB SQL for the jobs in :mod:`quotesieve.plans.cells`."""

from quotesieve.plans.shared_sql import (
    DATED_ROWS,
    FLOW_NUMBERS,
    FLOW_RECORDS,
    FUNDAMENTAL_MEASURES,
    LISTED_CODES,
    TREASURY_LINES,
    VALUATION_MEASURES,
    expand_template,
    deduplicate_listing,
    valid_listing_rows,
    parse_number,
    parse_percent,
    safe_percentage,
)

DEDUP_KEEP_FIRST = f"""
SELECT snapshot_date, code, row_id, market_id, page_no, row_pos, name, price, change_abs, change_pct,
       {expand_template("@", FUNDAMENTAL_MEASURES)}, n_seen
FROM {deduplicate_listing("fundamental_rows")}
JOIN (SELECT snapshot_date, code, count(*) AS n_seen FROM {valid_listing_rows("fundamental_rows")} GROUP BY ALL)
USING (snapshot_date, code)
"""

ROW_SHAPE_FILTER = f"""
SELECT DISTINCT fetch_id, table_pos, row_pos, code, date_text, trade_date, inst_net, foreign_net, foreign_ratio
FROM {DATED_ROWS}
"""

FIRST_VALID_ROW = f"""
SELECT snapshot_date, code, fetch_id, table_pos, row_pos, date_text, inst_net, foreign_net, foreign_ratio
FROM {FLOW_RECORDS}
"""

UNION_BY_NAME = """
SELECT 1 AS field_group, * FROM fundamental_rows
UNION ALL BY NAME
SELECT 2 AS field_group, * FROM valuation_rows
"""

FIELD_GROUP_JOIN = f"""
SELECT snapshot_date, code, name, f.market_id, f.price, f.change_abs, f.change_pct,
       {expand_template("f.@", FUNDAMENTAL_MEASURES)}, {expand_template("v.@", VALUATION_MEASURES)}, v.row_id IS NOT NULL AS has_valuation
FROM {deduplicate_listing("fundamental_rows")} f
LEFT JOIN {deduplicate_listing("valuation_rows")} v USING (snapshot_date, code, name)
"""

FLOW_LOOKUP_JOIN = f"""
SELECT snapshot_date, code,
       {expand_template("CASE WHEN fetch_id IS NULL THEN 0 ELSE @ END AS @", ["inst_net", "foreign_net", "foreign_ratio"])},
       fetch_id IS NULL AS flow_missing
FROM {LISTED_CODES}
LEFT JOIN (SELECT snapshot_date, code, fetch_id, {FLOW_NUMBERS} FROM {FLOW_RECORDS}) USING (snapshot_date, code)
"""

TREASURY_JOIN = f"""
SELECT snapshot_date, code, (row_number() OVER (PARTITION BY snapshot_date, code ORDER BY row_id))::INT AS match_no,
       CASE WHEN row_id IS NOT NULL THEN coalesce(t.treasury_shares, 0) END AS treasury_shares,
       CASE WHEN row_id IS NOT NULL THEN coalesce(t.issued_shares, 0) END AS issued_shares,
       CASE WHEN row_id IS NOT NULL THEN {safe_percentage("t.treasury_shares", "t.issued_shares")} END AS treasury_ratio
FROM {LISTED_CODES} LEFT JOIN {TREASURY_LINES} t USING (snapshot_date, code)
"""

TREASURY_AS_OF = f"""
WITH records AS (
    SELECT * FROM {TREASURY_LINES} WHERE code IS NOT NULL AND treasury_shares IS NOT NULL AND issued_shares > 0
    QUALIFY row_id = min(row_id) OVER (PARTITION BY snapshot_date, code)
), changes AS (
    SELECT *, treasury_shares - lag(treasury_shares) OVER (PARTITION BY code ORDER BY snapshot_date) AS shares_change
    FROM records
)
SELECT l.snapshot_date, l.code, r.snapshot_date AS record_date, (l.snapshot_date - r.snapshot_date)::INT AS age_days,
       treasury_shares / issued_shares * 100 AS treasury_ratio, shares_change
FROM {LISTED_CODES} l ASOF LEFT JOIN changes r ON l.code = r.code AND l.snapshot_date >= r.snapshot_date
"""

CLEAN_NUMBERS = f"""
SELECT DISTINCT row_id,
       {expand_template(f"coalesce({parse_number('@')}, 0) AS @", ["price", "market_cap", "volume", "listed_shares_k"])},
       {expand_template(f"{parse_percent('@')} AS @", ["change_pct", "per", "pbr"])}
FROM valuation_rows
"""
