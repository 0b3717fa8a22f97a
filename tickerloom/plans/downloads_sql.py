"""DuckDB SQL equivalents of the `downloads` jobs."""

from tickerloom.plans.inputs_sql import CLOSES_CTES, QUOTES_CTE, panel_sql

_FIELDS = """
    arg_max(value, download_id) FILTER (field = 'Open') AS open_price,
    arg_max(value, download_id) FILTER (field = 'High') AS high_price,
    arg_max(value, download_id) FILTER (field = 'Low') AS low_price,
    arg_max(value, download_id) FILTER (field = 'Close') AS close_price,
    arg_max(value, download_id) FILTER (field = 'Volume') AS volume
    FROM (SELECT *, if(isfinite(field_value), field_value, NULL) AS value FROM bars)"""

PRICE_HISTORY_SCAN = f"""
SELECT ticker, trade_date, {_FIELDS}
WHERE trade_date >= '2025-10-01' AND trade_date < '2025-10-24'
  AND ticker IN (SELECT ticker FROM watchlists)
GROUP BY ALL"""

SELECT_CLOSE = f"""WITH {CLOSES_CTES}
SELECT ticker, trade_date, close_price
FROM (SELECT DISTINCT ticker, trade_date FROM bars) LEFT JOIN closes USING (ticker, trade_date)"""

LATEST_CLOSES = f"""WITH {CLOSES_CTES}
SELECT * FROM closes
JOIN (SELECT ticker, trade_date, count(*) AS n_downloads FROM quotes GROUP BY ALL)
USING (ticker, trade_date)"""

BAR_VALIDATION = f"""
WITH delivered AS (SELECT download_id, ticker, trade_date, {_FIELDS} GROUP BY ALL)
SELECT download_id, ticker, trade_date,
       CASE WHEN close_price IS NULL THEN 'missing_close'
            WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
                THEN 'non_positive_price'
            WHEN volume < 0 THEN 'negative_volume'
            WHEN high_price < low_price THEN 'high_below_low'
            WHEN close_price > high_price OR close_price < low_price THEN 'close_outside_range'
            WHEN isodow(trade_date) > 5 THEN 'weekend' END AS reason,
       close_price
FROM delivered WHERE reason IS NOT NULL"""

CLOSE_REVISIONS = f"""WITH {QUOTES_CTE},
marked AS (
    SELECT *, close_price IS DISTINCT FROM lag(close_price) OVER w AS starts
    FROM quotes WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY download_id)),
numbered AS (
    SELECT *, (count_if(starts) OVER w)::INT AS version_no
    FROM marked WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY download_id)),
versions AS (
    SELECT ticker, trade_date, version_no, min(close_price) AS close_price,
           count(*) AS n_downloads, arg_min(fetched_at, download_id) AS valid_from
    FROM numbered GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY ticker, trade_date ORDER BY version_no) AS valid_to
FROM versions QUALIFY count(*) OVER (PARTITION BY ticker, trade_date) > 1"""

CLOSES_AS_KNOWN = f"""WITH {CLOSES_CTES},
asked AS (
    SELECT DISTINCT * FROM (
        SELECT request_id, requested_at, unnest(tickers) AS ticker FROM price_requests)
    WHERE ticker IS NOT NULL),
seen AS (
    SELECT request_id, a.ticker, trade_date, download_id, close_price AS known_close
    FROM asked a LEFT JOIN quotes q ON a.ticker = q.ticker AND fetched_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, a.ticker ORDER BY trade_date DESC, download_id DESC) = 1)
SELECT seen.*, close_price AS final_close FROM seen LEFT JOIN closes USING (ticker, trade_date)"""

TICKER_SLICE = f"""WITH {CLOSES_CTES},
chosen AS (
    SELECT * FROM (SELECT DISTINCT 'ZUXQA' AS ticker, trade_date FROM bars)
    LEFT JOIN closes USING (ticker, trade_date)),
{panel_sql("chosen")}
SELECT ticker, trade_date, ret_1d FROM panel"""

_PAIRED_CTES = f"""{CLOSES_CTES},
paired AS (
    SELECT ticker, trade_date, h.ticker IS NOT NULL AS was_stored, c.close_price AS fresh,
           if(isfinite(h.close_price), h.close_price, NULL) AS kept
    FROM price_history h FULL JOIN closes c USING (ticker, trade_date))"""

PRICE_HISTORY_UPSERT = f"""WITH {_PAIRED_CTES}
SELECT ticker, trade_date, coalesce(fresh, kept) AS close_price,
       CASE WHEN NOT was_stored THEN 'inserted'
            WHEN fresh IS NULL OR fresh = kept THEN 'kept'
            ELSE 'updated' END AS outcome
FROM paired"""

STORE_RECONCILIATION = f"""WITH {_PAIRED_CTES}
SELECT ticker, count(*) FILTER (fresh IS NULL) AS n_stored_only,
       count(*) FILTER (kept IS NULL) AS n_downloaded_only,
       count(*) FILTER (fresh = kept) AS n_equal, count(*) FILTER (fresh <> kept) AS n_different,
       median(fresh / nullif(kept, 0)) AS median_ratio
FROM paired WHERE coalesce(fresh, kept) IS NOT NULL GROUP BY ALL"""
