"""DuckDB reference queries for the jobs in `loaders`."""

from tickerloom.plans.inputs_sql import (
    CLOSES_CTES,
    LOADED_HISTORY,
    loaded,
    parse_strict_date_sql,
)

UNIVERSE_PRICES = f"WITH {LOADED_HISTORY} SELECT * FROM loaded"

RECENT_UNIVERSE_PRICES = (
    f"WITH {loaded('2025-10-01', '2025-10-24', 0)} SELECT * FROM loaded"
)

_REQUESTS = f"""{CLOSES_CTES},
accepted AS (
    SELECT request_id, list_sort(list_distinct(tickers)) AS wanted,
           {parse_strict_date_sql("coalesce(start_date, '2025-10-01')")} AS first_day,
           {parse_strict_date_sql("coalesce(end_date, '2025-10-24')")} AS end_day
    FROM price_requests WHERE len(wanted) > 0 AND first_day < end_day),
asked AS (SELECT request_id, unnest(wanted) AS ticker, first_day, end_day FROM accepted)"""

_IN_RANGE = "trade_date >= first_day AND trade_date < end_day"

TICKER_PRICES = f"""WITH {_REQUESTS},
calendars AS (
    SELECT DISTINCT request_id, trade_date FROM asked JOIN bars USING (ticker) WHERE {_IN_RANGE})
SELECT request_id, ticker, trade_date, close_price
FROM asked JOIN calendars USING (request_id) LEFT JOIN closes USING (ticker, trade_date)"""

REQUEST_CACHE = f"""WITH {_REQUESTS},
counts AS (
    SELECT request_id, count(*) FILTER ({_IN_RANGE}) AS n_closes
    FROM asked LEFT JOIN closes USING (ticker) GROUP BY ALL),
served AS (
    SELECT request_id, min(request_id) OVER (PARTITION BY wanted, first_day, end_day) AS served_by
    FROM accepted)
SELECT request_id,
       CASE WHEN served_by = request_id THEN 'built'
            WHEN served_by < request_id THEN 'reused' ELSE 'rejected' END AS outcome,
       served_by, n_closes
FROM price_requests LEFT JOIN served USING (request_id) LEFT JOIN counts USING (request_id)"""

MATERIALIZED_PRICES = (
    f"WITH {CLOSES_CTES} SELECT ticker, trade_date, close_price FROM closes"
)

PRICE_MATRIX = f"""WITH {CLOSES_CTES},
entries AS (SELECT DISTINCT * FROM watchlists WHERE ticker IS NOT NULL),
calendars AS (
    SELECT DISTINCT watchlist_id, trade_date FROM entries JOIN closes USING (ticker)
    WHERE trade_date >= '2025-10-01' AND trade_date < '2025-10-24')
SELECT watchlist_id, trade_date, list(ticker ORDER BY ticker) AS tickers,
       list(close_price ORDER BY ticker) AS closes
FROM entries JOIN calendars USING (watchlist_id) LEFT JOIN closes USING (ticker, trade_date)
GROUP BY ALL"""
