"""DuckDB SQL for the jobs in :mod:`quotesieve.plans.extraction` that need no HTML or CSV parser."""

from quotesieve.plans.shared_sql import CLASSIFIED_PAGES

PAGE_SCAN = f"""
SELECT * EXCLUDE (fetched_at)
FROM (SELECT page_id, run_id, kind, field_group,
             CASE WHEN kind = 'listing' THEN market::INT END AS market_id,
             CASE WHEN kind = 'listing' THEN page::INT END AS page_no,
             CASE WHEN kind = 'flow' THEN code END AS code,
             length(html)::INT AS html_chars, fetched_at
      FROM {CLASSIFIED_PAGES}
      WHERE kind = 'listing' OR (kind = 'flow' AND status = 200))
QUALIFY row_number() OVER (
    PARTITION BY run_id, field_group, market_id, page_no, code ORDER BY fetched_at DESC, page_id DESC) = 1
"""
