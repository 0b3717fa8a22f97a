"""DuckDB SQL equivalents of the plans in `universe`."""

from tickerloom.plans.inputs_sql import SYMBOLS_CTES

UNIVERSE_FROM_HTML = f"""WITH {SYMBOLS_CTES}
SELECT page_id, row_no::INT AS row_no, index_code, ticker, contains(ticker, '.B') AS excluded
FROM symbols"""

EXCLUDE_SHARE_CLASS = f"WITH {SYMBOLS_CTES} SELECT ticker FROM universe"

PAGE_VALIDATION = rf"""WITH {SYMBOLS_CTES},
counts AS (
    SELECT page_id, count(DISTINCT ticker) AS n_all,
           count(DISTINCT ticker) FILTER (contains(ticker, '.B')) AS n_class_b
    FROM symbols GROUP BY ALL)
SELECT page_id, index_code,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN NOT regexp_matches(coalesce(html, ''), '(?i)<table\b') THEN 'no_table'
            WHEN list_position(lines[1], 'Symbol') IS NULL THEN 'no_symbol_column'
            WHEN n_all IS NULL THEN 'no_symbols'
            ELSE 'ok' END AS verdict,
       coalesce(n_all, 0) AS n_symbols, coalesce(n_class_b, 0) AS n_excluded
FROM page_tables LEFT JOIN counts USING (page_id)"""

MEMBERSHIP_HISTORY = f"""WITH {SYMBOLS_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY index_code ORDER BY page_id) AS page_no FROM usable),
listed AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY index_code, ticker ORDER BY page_no) AS run
    FROM (SELECT DISTINCT page_id, ticker FROM symbols) JOIN numbered USING (page_id)),
runs AS (
    SELECT index_code, ticker, min(page_id) AS first_page_id, count(*) AS n_pages,
           arg_min(fetched_at, page_id) AS joined_at, max(page_no) + 1 AS page_no
    FROM listed GROUP BY index_code, ticker, run)
SELECT index_code, ticker, first_page_id, joined_at, fetched_at AS left_at, n_pages
FROM runs LEFT JOIN numbered USING (index_code, page_no)"""
