"""DuckDB reference queries for the jobs in `strategy`."""

from tickerloom.plans.inputs_sql import (
    COMPARISON_SERIES_CTES,
    TICKER_WINDOW,
    IN_BAND_PREDICATE,
    LOADED_HISTORY,
    PANEL_CTES,
    RSI_PANEL_CTES,
    SHARPE_EXPR,
    known_scores_sql,
    metrics_sql,
    panel_sql,
    rsi_sql,
)
from tickerloom.plans.loaders_sql import TICKER_PRICES

STRATEGY_PERFORMANCE = f"""WITH {RSI_PANEL_CTES}, {COMPARISON_SERIES_CTES}, {metrics_sql("series")}
SELECT * EXCLUDE (years, ratio, rate) FROM metrics"""

RESEARCH_RUN = f"""WITH {LOADED_HISTORY}, {panel_sql("loaded")}, rsi_panel AS {rsi_sql()},
{COMPARISON_SERIES_CTES}
SELECT trade_date, product(1 + benchmark_ret) OVER w AS benchmark_growth,
       product(1 + strategy_ret) OVER w AS strategy_growth
FROM both_series WINDOW w AS (ORDER BY trade_date)"""

POSITION_RETURNS = f"""WITH {RSI_PANEL_CTES}
SELECT ticker, trade_date, rsi, if(rsi < 30, 1, 0)::DOUBLE AS position,
       if(rsi < 30, fwd_ret_1d, 0) AS strategy_ret
FROM rsi_panel"""

THRESHOLD_SIGNAL = f"SELECT ticker, trade_date, position FROM ({POSITION_RETURNS})"

STRATEGY_TRADES = f"""WITH {RSI_PANEL_CTES},
marked AS (
    SELECT *, min(if(rsi < 30, NULL, trade_date)) OVER (
                  PARTITION BY ticker ORDER BY trade_date DESC) AS exit_date
    FROM rsi_panel)
SELECT ticker, min(trade_date) AS entry_date, exit_date, arg_min(rsi, trade_date) AS entry_rsi,
       count(*) AS n_days, product(1 + fwd_ret_1d) AS growth
FROM marked WHERE rsi < 30 GROUP BY ALL"""

STRATEGY_NET_OF_COSTS = f"""WITH {RSI_PANEL_CTES},
weights AS (
    SELECT ticker, trade_date, fwd_ret_1d,
           if(rsi < 30, 1 / count(ret_1d) OVER (PARTITION BY trade_date), 0) AS weight
    FROM grid LEFT JOIN rsi_panel USING (ticker, trade_date)
    WHERE trade_date IN (SELECT trade_date FROM panel)),
daily AS (
    SELECT trade_date, sum(change) AS turnover, sum(weight * fwd_ret_1d) AS gross_ret,
           gross_ret - 0.001 * turnover AS net_ret
    FROM (SELECT *, abs(weight - lag(weight, 1, 0) OVER {TICKER_WINDOW}) AS change FROM weights)
    GROUP BY trade_date)
SELECT *, product(1 + net_ret) OVER (ORDER BY trade_date) AS net_growth FROM daily"""

_THRESHOLDS = "(SELECT unnest([20, 25, 30, 35, 40]) AS threshold)"

_ALL_WINDOWS = " UNION ALL ".join(
    f"SELECT {n} AS rsi_window, * FROM {rsi_sql(window=n)}" for n in (5, 10, 14, 21, 28)
)

RSI_PARAMETER_SWEEP = f"""WITH {PANEL_CTES},
daily AS (
    SELECT rsi_window, threshold, trade_date, count(*) FILTER (rsi < threshold) AS n_held,
           avg(if(rsi < threshold, fwd_ret_1d, 0)) AS ret
    FROM ({_ALL_WINDOWS}), {_THRESHOLDS} GROUP BY ALL)
SELECT rsi_window, threshold, sum(n_held)::BIGINT AS n_long, product(1 + ret) AS final_growth,
       {SHARPE_EXPR} AS sharpe
FROM daily GROUP BY ALL"""

WALK_FORWARD_THRESHOLD = f"""WITH {RSI_PANEL_CTES},
daily AS (
    SELECT threshold, trade_date, avg(if(rsi < threshold, fwd_ret_1d, 0)) AS ret
    FROM rsi_panel, {_THRESHOLDS} GROUP BY ALL),
yearly AS (
    SELECT threshold, year(trade_date)::INT AS year, 100 * (product(1 + ret) - 1) AS pct
    FROM daily GROUP BY ALL)
SELECT traded.year, traded.threshold, prior.pct AS prior_pct, traded.pct AS return_pct
FROM yearly traded
JOIN yearly prior ON prior.threshold = traded.threshold AND prior.year = traded.year - 1
QUALIFY row_number() OVER (
    PARTITION BY traded.year ORDER BY round(prior.pct, 9) DESC, traded.threshold) = 1"""

_RULE_RESULTS = f"""
daily AS (
    SELECT rule_id, trade_date, count(*) FILTER (held <> 0) AS n_held, avg(held * fwd_ret_1d) AS ret
    FROM (SELECT *, if({IN_BAND_PREDICATE}, weight, 0) AS held FROM readings)
    WHERE isfinite(weight) GROUP BY ALL)
SELECT rule_id, sum(n_held)::BIGINT AS n_active, coalesce(product(1 + ret), 1) AS final_growth,
       {SHARPE_EXPR} AS sharpe
FROM daily GROUP BY ALL"""

CUSTOM_STRATEGY = f"""WITH {RSI_PANEL_CTES},
readings AS (
    SELECT *, if(indicator_name = 'rsi', rsi, ret_1d) AS indicator
    FROM strategy_rules LEFT JOIN rsi_panel ON true WHERE indicator_name IN ('rsi', 'ret_1d')),
{_RULE_RESULTS}"""

MODEL_STRATEGY_PERFORMANCE = f"""WITH {PANEL_CTES}, {known_scores_sql("panel")},
readings AS (
    SELECT *, score AS indicator
    FROM (SELECT *, indicator_name AS model_name FROM strategy_rules) LEFT JOIN panel ON true
    LEFT JOIN known USING (model_name, ticker, trade_date)
    WHERE indicator_name IN (SELECT model_name FROM model_scores)),
{_RULE_RESULTS}"""

MOMENTUM_STRATEGY_RUN = f"""WITH {LOADED_HISTORY}, {panel_sql("loaded")},
months AS (
    SELECT ticker, trade_date, price / nullif(lag(price, 21) OVER {TICKER_WINDOW}, 0) - 1 AS ret_21d
    FROM filled QUALIFY ret_21d IS NOT NULL),
daily AS (
    SELECT series, trade_date, avg(if(series = 'benchmark' OR ret_21d > 0, fwd_ret_1d, 0)) AS ret
    FROM panel JOIN months USING (ticker, trade_date), (VALUES ('benchmark'), ('ret_21d')) s(series)
    GROUP BY ALL),
{metrics_sql("series")}
SELECT series, n_days, final_growth, sharpe FROM metrics"""

REQUEST_REPORTS = f"""
WITH served AS (SELECT * REPLACE (request_id || ' ' || ticker AS ticker) FROM ({TICKER_PRICES})),
carried AS (SELECT *, last_value(close_price IGNORE NULLS) OVER {TICKER_WINDOW} AS price FROM served),
panel AS (
    SELECT request_id, ticker, trade_date,
           lead(price) OVER {TICKER_WINDOW} / nullif(price, 0) - 1 AS fwd_ret_1d,
           price / nullif(lag(price) OVER {TICKER_WINDOW}, 0) - 1 AS ret_1d
    FROM carried QUALIFY fwd_ret_1d IS NOT NULL AND ret_1d IS NOT NULL),
daily AS (
    SELECT request_id, trade_date, count(*) FILTER (rsi < 30) AS n_long,
           avg(fwd_ret_1d) AS benchmark_ret, avg(if(rsi < 30, fwd_ret_1d, 0)) AS strategy_ret
    FROM {rsi_sql()} GROUP BY ALL)
SELECT request_id, count(*) AS n_days, sum(n_long)::BIGINT AS n_long,
       product(1 + benchmark_ret) AS benchmark_growth, product(1 + strategy_ret) AS strategy_growth
FROM daily GROUP BY ALL"""
