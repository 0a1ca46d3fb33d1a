"""DuckDB SQL for the jobs in :mod:`quotesieve.plans.flows` that produce exact results."""

from quotesieve.plans.shared_sql import FLOW_DAYS

FLOW_ROLLING_TOTALS = f"""
SELECT code, trade_date,
       sum(coalesce(inst_net, 0)) OVER five AS inst_5, sum(coalesce(foreign_net, 0)) OVER five AS foreign_5,
       sum(coalesce(inst_net, 0)) OVER twenty AS inst_20, sum(coalesce(foreign_net, 0)) OVER twenty AS foreign_20,
       (count(*) OVER twenty)::INT AS n_days,
       foreign_ratio - lag(foreign_ratio, 5) OVER (PARTITION BY code ORDER BY trade_date) AS ratio_change
FROM {FLOW_DAYS}
WINDOW five AS (PARTITION BY code ORDER BY trade_date ROWS 4 PRECEDING),
       twenty AS (PARTITION BY code ORDER BY trade_date ROWS 19 PRECEDING)
"""

FLOW_BUYING_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date DESC) AS age FROM {FLOW_DAYS}
), buying AS (
    SELECT *, age + row_number() OVER (PARTITION BY code ORDER BY trade_date) AS streak
    FROM numbered WHERE inst_net > 0 AND foreign_net > 0
)
SELECT code, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
       sum(inst_net) AS inst_total, sum(foreign_net) AS foreign_total, min(age) = 1 AS is_open
FROM buying GROUP BY code, streak HAVING count(*) >= 3
"""

HEAVY_CODES = """
SELECT code, count(*) AS rows_est, (SELECT count(*) FROM flow_rows) AS total_rows
FROM flow_rows GROUP BY code HAVING 100 * count(*) >= (SELECT count(*) FROM flow_rows)
"""
