"""DuckDB reference queries for the `coverage` jobs."""

from tickerloom.plans.inputs_sql import TICKER_WINDOW, PANEL_CTES

OBSERVATION_COUNTS = """
SELECT ticker, count(*) FILTER (isfinite(close_price)) AS n_obs,
       min(trade_date) FILTER (isfinite(close_price)) AS first_date,
       max(trade_date) FILTER (isfinite(close_price)) AS last_date, n_obs >= 100 AS is_dense
FROM price_history GROUP BY ticker"""

DENSE_TICKERS = f"""
SELECT ticker, trade_date, if(isfinite(close_price), close_price, NULL) AS close_price
FROM price_history JOIN ({OBSERVATION_COUNTS}) USING (ticker) WHERE is_dense"""

CALENDAR_ALIGN = f"WITH {PANEL_CTES} SELECT * FROM grid"

FILL_PRICE_GAPS = f"""WITH {PANEL_CTES}
SELECT ticker, trade_date, close_price, price AS filled_price,
       (date_no - max(if(close_price IS NULL, NULL, date_no)) OVER {TICKER_WINDOW})::INT AS stale_dates
FROM filled"""

PRICE_GAPS = f"""WITH {PANEL_CTES},
runs AS (
    SELECT *, count(close_price) OVER {TICKER_WINDOW} AS run,
           lead(close_price) OVER {TICKER_WINDOW} AS next_close
    FROM filled)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_dates,
       max(price) AS price_before, max(next_close) AS price_after
FROM runs WHERE close_price IS NULL AND run > 0 GROUP BY ticker, run"""
