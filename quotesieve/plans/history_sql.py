"""DuckDB SQL for the output tables of the :mod:`quotesieve.plans.history` jobs that do not require HTML parsing."""

from quotesieve.plans.shared_sql import FLOW_DAYS, LATEST_DAILY_QUOTES

FLOW_HISTORY = f"SELECT * FROM {FLOW_DAYS}"

SECURITY_NAME_HISTORY = f"""
WITH starts AS (
    SELECT code, name, market_id, snapshot_date, row_number() OVER days AS place,
           count(*) OVER (PARTITION BY code) AS n_quotes
    FROM {LATEST_DAILY_QUOTES}
    WINDOW days AS (PARTITION BY code ORDER BY snapshot_date)
    QUALIFY name IS DISTINCT FROM lag(name) OVER days OR market_id <> lag(market_id) OVER days
)
SELECT code, (row_number() OVER versions)::INT AS version_no, name, market_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, n_quotes + 1) - place AS n_days
FROM starts WINDOW versions AS (PARTITION BY code ORDER BY snapshot_date)
"""
