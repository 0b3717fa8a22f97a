"""DuckDB reference queries for the `benchmark` jobs."""

from tickerloom.plans.inputs_sql import (
    BENCHMARK_SERIES_CTE,
    LOADED_HISTORY,
    PANEL_CTES,
    RSI_PANEL_CTES,
    SYMBOLS_CTES,
    metrics_sql,
    panel_sql,
)

BENCHMARK_PERFORMANCE = f"""WITH {PANEL_CTES}, {BENCHMARK_SERIES_CTE}, {metrics_sql("series")}
SELECT * EXCLUDE (ratio, rate) FROM metrics"""

_YEARLY_COLUMNS = """year(trade_date)::INT AS year, count(*) AS n_days,
       100 * (product(1 + ret) - 1) AS return_pct"""

BENCHMARK_FROM_DOWNLOADS = f"""WITH {LOADED_HISTORY}, {panel_sql("loaded")}, {BENCHMARK_SERIES_CTE}
SELECT {_YEARLY_COLUMNS} FROM daily GROUP BY ALL"""

BENCHMARK_DAILY = f"WITH {PANEL_CTES}, {BENCHMARK_SERIES_CTE} SELECT * FROM daily"

BENCHMARK_CURVE = f"""WITH {PANEL_CTES}, {BENCHMARK_SERIES_CTE}
SELECT trade_date, n_tickers, ret, product(1 + ret) OVER (ORDER BY trade_date) AS growth,
       100 * (product(1 + ret) OVER this_year - 1) AS ytd_pct
FROM daily WINDOW this_year AS (PARTITION BY year(trade_date) ORDER BY trade_date)"""

TICKER_PERFORMANCE = f"""WITH {PANEL_CTES},
daily AS (SELECT ticker, trade_date, fwd_ret_1d AS ret FROM panel), {metrics_sql("ticker")}
SELECT * EXCLUDE (years, ratio, rate) FROM metrics"""

WATCHLIST_BENCHMARKS = f"""WITH {RSI_PANEL_CTES},
held AS (SELECT * FROM (SELECT DISTINCT * FROM watchlists) JOIN rsi_panel USING (ticker)),
sizes AS (SELECT watchlist_id, count(DISTINCT ticker) AS n_tickers FROM held GROUP BY ALL),
daily AS (
    SELECT watchlist_id, trade_date, avg(fwd_ret_1d) AS all_held,
           avg(if(rsi < 30, fwd_ret_1d, 0)) AS oversold_held
    FROM held GROUP BY ALL)
SELECT watchlist_id, n_tickers, count(*) AS n_days, product(1 + all_held) AS benchmark_growth,
       product(1 + oversold_held) AS strategy_growth
FROM daily JOIN sizes USING (watchlist_id) GROUP BY ALL"""

POINT_IN_TIME_BENCHMARK = f"""WITH {PANEL_CTES}, {SYMBOLS_CTES},
dates AS (SELECT DISTINCT trade_date FROM panel),
chosen AS (
    SELECT index_code, 'as_listed' AS basis, trade_date, max(page_id) AS page_id
    FROM usable JOIN dates ON fetched_at < trade_date GROUP BY ALL
    UNION ALL
    SELECT index_code, 'current', trade_date, max(page_id) FROM usable, dates GROUP BY ALL),
members AS (SELECT DISTINCT page_id, ticker FROM symbols WHERE NOT contains(ticker, '.B')),
daily AS (
    SELECT index_code, basis, trade_date, avg(fwd_ret_1d) AS ret
    FROM chosen JOIN members USING (page_id) JOIN panel USING (ticker, trade_date) GROUP BY ALL)
SELECT index_code, basis, {_YEARLY_COLUMNS} FROM daily GROUP BY ALL"""
