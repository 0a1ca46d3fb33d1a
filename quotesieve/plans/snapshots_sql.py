"""DuckDB SQL for the :mod:`quotesieve.plans.snapshots` jobs that do not require HTML or CSV parsing."""

from quotesieve.plans.cells_sql import FIELD_GROUP_JOIN, FLOW_LOOKUP_JOIN, TREASURY_JOIN
from quotesieve.plans.shared_sql import (
    LISTING_RATIOS,
    QUOTES,
    expand_template,
    parse_number,
    parse_percent,
)

SNAPSHOT_FROM_CELLS = f"""
WITH listings AS (
    SELECT snapshot_date, code, name, market_id, {parse_number("price")} AS price,
           TRY_CAST(regexp_replace(change_abs, '[^0-9]', '', 'g') AS DOUBLE) AS change_abs,
           {parse_percent("change_pct")} AS change_pct,
           {expand_template(f"{parse_number('@')} AS @", ["revenue", "operating_profit", "net_income", "total_assets", "total_debt"])},
           coalesce({parse_number("dividend")}, 0) AS dividend, {parse_number("market_cap")} AS market_cap,
           {expand_template(f"{parse_percent('@')} AS @", ["per", "pbr"])}, {expand_template(f"{parse_number('@')} AS @", ["volume", "listed_shares_k"])}
    FROM ({FIELD_GROUP_JOIN})
)
SELECT snapshot_date, code, match_no, listings.* EXCLUDE (snapshot_date, code),
       inst_net, foreign_net, foreign_ratio, flow_missing, {LISTING_RATIOS}, treasury_ratio
FROM listings
JOIN ({FLOW_LOOKUP_JOIN}) USING (snapshot_date, code)
JOIN ({TREASURY_JOIN}) USING (snapshot_date, code)
"""

FINANCIAL_RATIOS = f"""
SELECT quote_id, snapshot_date, code, equity, dividend_yield, operating_margin, debt_ratio, treasury_ratio
FROM {QUOTES}
"""
