"""DuckDB SQL equivalents of the final tables produced by `replays`."""

from tickerloom.plans.inputs_sql import (
    BENCHMARK_SERIES_CTE,
    TICKER_WINDOW,
    CLOSES_CTES,
    IN_BAND_PREDICATE,
    QUOTES_CTE,
    SYMBOLS_CTES,
    panel_sql,
    rsi_sql,
)

STREAM_CLOSE_UPSERT = f"""WITH {CLOSES_CTES}
SELECT ticker, trade_date, download_id, close_price FROM closes"""

STREAM_FEED_ACTIVITY = """
SELECT date_trunc('hour', fetched_at) AS hour_start, field, sum(copies)::BIGINT AS n_received,
       count(*) AS n_values, count(*) FILTER (isfinite(field_value) IS NOT TRUE) AS n_missing,
       count(*) FILTER (fetched_at::DATE - trade_date > 7) AS n_backdated
FROM (SELECT *, count(*) AS copies FROM bars GROUP BY ALL) GROUP BY ALL"""

STREAM_RSI_SIGNALS = f"""WITH {CLOSES_CTES},
returns AS (
    SELECT *, close_price / nullif(lag(close_price) OVER {TICKER_WINDOW}, 0) - 1 AS ret_1d FROM closes)
SELECT ticker, trade_date, close_price, rsi, if(rsi < 30, 1, 0)::DOUBLE AS position
FROM {rsi_sql("returns")} QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)"""

STREAM_BENCHMARK_CURVE = f"""WITH {CLOSES_CTES}, {panel_sql("closes")}, {BENCHMARK_SERIES_CTE}
SELECT trade_date, n_tickers, ret, product(1 + ret) OVER (ORDER BY trade_date) AS growth
FROM daily"""

STREAM_CURRENT_UNIVERSE = f"WITH {SYMBOLS_CTES} SELECT * FROM current_members"

STREAM_SCORE_POSITIONS = f"""
WITH newest AS (
    SELECT *, score AS indicator FROM model_scores WHERE isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, ticker ORDER BY score_date DESC, score_id DESC) = 1)
SELECT rule_id, ticker, score_id, score_date, score, if({IN_BAND_PREDICATE}, weight, 0) AS position
FROM newest JOIN strategy_rules ON indicator_name = model_name WHERE isfinite(weight)"""

STREAM_SCORE_ENTRY_PRICES = f"""WITH {QUOTES_CTE}
SELECT score_id, s.ticker, published_at, trade_date AS entry_date, download_id,
       close_price AS entry_price
FROM model_scores s
LEFT JOIN quotes q ON q.ticker = s.ticker AND trade_date > published_at::DATE
    AND fetched_at > published_at AND fetched_at <= published_at + INTERVAL 168 HOUR
WHERE isfinite(score)
QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY trade_date, download_id DESC) = 1"""
