"""DuckDB SQL for :mod:`quotesieve.plans.indexes`. Index-backed queries reuse the SQL of their full-scan equivalents."""

from quotesieve.plans.screens_sql import REPORT_CELLS

REPORT_GRAMS = f"""
SELECT report_date, gram, count(DISTINCT row_id) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT report_date, row_id, unnest([substr(text, n + 1, 3) FOR n IN range(length(text))]) AS gram
      FROM (SELECT report_date, row_id, unnest(texts) AS text FROM {REPORT_CELLS}))
GROUP BY ALL
"""
