"""DuckDB SQL for the :mod:`quotesieve.plans.market` jobs that are neither iterative nor approximate."""

from quotesieve.plans.shared_sql import (
    FLAGSHIP_PREDICATES,
    QUOTES,
    LATEST_DAILY_QUOTES,
    expand_template,
    finite_or_null,
)

SCREEN_FUNNEL = f"""
SELECT snapshot_date, step_no::INT AS step_no, {list(FLAGSHIP_PREDICATES)}[step_no] AS metric, count(*) AS n_total,
       count(*) FILTER (metrics[step_no] IS NULL) AS n_missing,
       count(*) FILTER (tests[step_no]) AS n_passing,
       count(*) FILTER (list_bool_and(tests[:step_no])) AS n_remaining,
       count(*) FILTER (NOT tests[step_no] AND len([t FOR t IN tests IF t]) = 4) AS n_near_miss
FROM (SELECT snapshot_date, [{expand_template(finite_or_null("@"), FLAGSHIP_PREDICATES)}] AS metrics,
             [{", ".join(FLAGSHIP_PREDICATES.values())}] AS tests
      FROM {QUOTES}),
     range(1, 6) steps(step_no)
GROUP BY snapshot_date, steps.step_no
"""

SCREEN_RESTATEMENTS = f"""
WITH known AS (
    SELECT * FROM {QUOTES} WHERE (loaded_at + INTERVAL 9 HOUR)::DATE <= snapshot_date
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY snapshot_date, code)
)
SELECT snapshot_date, code,
       CASE WHEN s.passes AND k.passes THEN 'kept' WHEN s.passes THEN 'added' ELSE 'removed' END AS change_kind,
       k.quote_id AS known_quote_id, k.price AS known_price, s.quote_id, s.loaded_at, s.price
FROM {LATEST_DAILY_QUOTES} s LEFT JOIN known k USING (snapshot_date, code)
WHERE (s.loaded_at + INTERVAL 9 HOUR)::DATE > snapshot_date AND (s.passes OR k.passes)
"""

SCREEN_SPELLS = f"""
WITH standing AS {LATEST_DAILY_QUOTES},
firsts AS (
    SELECT * FROM standing s WHERE passes
    AND NOT EXISTS (SELECT 1 FROM standing o WHERE o.code = s.code AND o.day_no = s.day_no - 1 AND o.passes)
), lasts AS (
    SELECT s.*, CASE WHEN s.day_no = (SELECT max(day_no) FROM standing) THEN 'open'
                     WHEN o.code IS NULL THEN 'no_quote' ELSE 'failed' END AS ended_by
    FROM standing s LEFT JOIN standing o ON o.code = s.code AND o.day_no = s.day_no + 1
    WHERE s.passes AND o.passes IS NOT TRUE
)
SELECT f.code, f.snapshot_date AS first_date, l.snapshot_date AS last_date, l.day_no - f.day_no + 1 AS n_days,
       f.price AS first_price, l.price AS last_price, ended_by
FROM firsts f ASOF JOIN lasts l ON f.code = l.code AND f.day_no <= l.day_no
"""

SCREEN_BACKTEST = f"""
WITH standing AS {LATEST_DAILY_QUOTES},
growths AS (
    SELECT s.snapshot_date, s.passes,
           CASE WHEN s.price > 0 AND n.price / s.price BETWEEN 0.5 AND 2 THEN n.price / s.price END AS growth
    FROM standing s LEFT JOIN standing n ON n.code = s.code AND n.day_no = s.day_no + 1
    WHERE s.day_no < (SELECT max(day_no) FROM standing)
), days AS (
    SELECT snapshot_date, count(growth) FILTER (passes) AS n_held, count(growth) AS n_market,
           coalesce(avg(growth) FILTER (passes), 1) AS screen_growth, coalesce(avg(growth), 1) AS market_growth
    FROM growths GROUP BY ALL
)
SELECT *, {expand_template("product(@_growth) OVER (ORDER BY snapshot_date) AS @_value", ["screen", "market"])} FROM days
"""

RATIO_RANKS = f"""
WITH ranked AS (
    SELECT snapshot_date, code, market_id,
           rank() OVER (peers ORDER BY per) AS per_rank,
           rank() OVER (peers ORDER BY pbr) AS pbr_rank,
           rank() OVER (peers ORDER BY dividend_yield DESC) AS yield_rank,
           rank() OVER (peers ORDER BY operating_margin DESC) AS margin_rank
    FROM {LATEST_DAILY_QUOTES} WHERE {finite_or_null("per")} > 0 AND {finite_or_null("pbr")} > 0
    WINDOW peers AS (PARTITION BY snapshot_date, market_id)
)
SELECT *, rank() OVER overall AS overall_rank, percent_rank() OVER overall AS percentile
FROM ranked
WINDOW overall AS (PARTITION BY snapshot_date, market_id ORDER BY per_rank + pbr_rank + yield_rank + margin_rank)
"""

VALUE_FRONTIER = f"""
WITH candidates AS (
    SELECT snapshot_date, code, name, per, debt_ratio, dividend_yield FROM {LATEST_DAILY_QUOTES}
    WHERE {finite_or_null("per")} > 0 AND price > 0 AND total_assets > total_debt
)
SELECT * FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM candidates o
    WHERE o.snapshot_date = c.snapshot_date
      AND o.per <= c.per AND o.debt_ratio <= c.debt_ratio AND o.dividend_yield >= c.dividend_yield
      AND (o.per < c.per OR o.debt_ratio < c.debt_ratio OR o.dividend_yield > c.dividend_yield))
"""

TOP_MOVERS = f"""
SELECT snapshot_date, market_id, board,
       (row_number() OVER (PARTITION BY snapshot_date, market_id, board ORDER BY way * score DESC, code))::INT AS place,
       code, name, score
FROM (SELECT *, unnest(['gainers', 'losers', 'most_traded', 'inst_buying', 'foreign_buying']) AS board,
             unnest([change_pct, change_pct, volume, inst_net, foreign_net]) AS score, unnest([1, -1, 1, 1, 1]) AS way
      FROM {LATEST_DAILY_QUOTES})
WHERE isfinite(score) AND way * score > 0
QUALIFY place <= 20
"""

MARKET_BREADTH = f"""
SELECT snapshot_date, coalesce(market_id::VARCHAR, 'all') AS market, count(*) AS n_securities,
       count(*) FILTER (change_pct > 0) AS n_up, count(*) FILTER (change_pct < 0) AS n_down,
       count(*) FILTER (change_pct = 0) AS n_flat,
       {expand_template("sum(coalesce(@, 0))::BIGINT AS total_@", ["market_cap", "inst_net", "foreign_net"])},
       sum(foreign_ratio * market_cap) FILTER (market_cap > 0)
           / sum(market_cap) FILTER (market_cap > 0 AND foreign_ratio IS NOT NULL) AS foreign_share,
       median(per) FILTER (per > 0) AS median_per
FROM (SELECT * REPLACE ({expand_template(finite_or_null("@") + " AS @", ["change_pct", "foreign_ratio", "per"])}) FROM {LATEST_DAILY_QUOTES})
GROUP BY snapshot_date, ROLLUP (market_id)
"""

PRICE_RISK = f"""
SELECT code, count(*) AS n_days, arg_max(price, snapshot_date) / arg_min(price, snapshot_date) AS growth,
       stddev_samp(step) AS volatility, max(drawdown) AS max_drawdown,
       first(snapshot_date ORDER BY drawdown DESC, snapshot_date) FILTER (drawdown > 0) AS trough_date
FROM (SELECT *, ln(price / lag(price) OVER days) AS step,
             (max(price) OVER days - price) / max(price) OVER days AS drawdown
      FROM {LATEST_DAILY_QUOTES} WHERE price > 0 WINDOW days AS (PARTITION BY code ORDER BY snapshot_date))
GROUP BY code
"""
