"""DuckDB SQL for the output tables of the :mod:`quotesieve.plans.streams` jobs that do not require HTML parsing."""

from quotesieve.plans.shared_sql import (
    CLASSIFIED_PAGES,
    QUOTES,
    valid_listing_rows,
    parse_number,
    parse_percent,
)

CRAWL_HEALTH = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, kind, count(*) AS n_requests,
       count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status IN (429, 503)) AS n_throttled,
       count(*) FILTER (status IS NULL) AS n_no_answer, count(*) FILTER (status NOT IN (200, 429, 503)) AS n_other,
       sum(coalesce(length(html), 0))::BIGINT AS html_chars
FROM {CLASSIFIED_PAGES} GROUP BY ALL
"""

LATEST_QUOTES = f"""
SELECT code, quote_id, snapshot_date, name, price, market_cap, dividend_yield, operating_margin, debt_ratio,
       treasury_ratio, count(*) OVER (PARTITION BY code) AS n_loads
FROM {QUOTES} QUALIFY row_number() OVER (PARTITION BY code ORDER BY snapshot_date DESC, quote_id DESC) = 1
"""

SCREEN_ALERTS = f"""
WITH counted AS (
    SELECT * FROM {QUOTES} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY code ORDER BY quote_id)
), changed AS (
    SELECT * FROM counted QUALIFY passes <> lag(passes, 1, false) OVER (PARTITION BY code ORDER BY quote_id)
)
SELECT quote_id, code, snapshot_date, CASE WHEN passes THEN 'enter' ELSE 'exit' END AS alert,
       (row_number() OVER (PARTITION BY code ORDER BY quote_id))::INT AS alert_no
FROM changed
"""

LISTING_PAIRS = f"""
SELECT f.row_id AS fundamental_id, v.row_id AS valuation_id, snapshot_date, code, name, {parse_number("f.price")} AS price,
       {parse_number("net_income")} AS net_income, {parse_number("market_cap")} AS market_cap, {parse_percent("per")} AS per
FROM {valid_listing_rows("fundamental_rows")} f JOIN {valid_listing_rows("valuation_rows")} v USING (snapshot_date, code, name)
WHERE v.fetched_at BETWEEN f.fetched_at - INTERVAL 60 MINUTE AND f.fetched_at + INTERVAL 60 MINUTE
"""
