"""DuckDB SQL equivalents of the plans in `study`."""

from tickerloom.plans.inputs_sql import (
    RSI_BUCKET_EXPR,
    TICKER_WINDOW,
    PANEL_CTES,
    RSI_PANEL_CTES,
    QUOTES_CTE,
    SHARPE_EXPR,
    average_rank_sql,
)

BUCKET_FORWARD_RETURNS = f"""WITH {RSI_PANEL_CTES}
SELECT {RSI_BUCKET_EXPR} AS bucket, count(*) AS n_rows, avg(fwd_ret_1d) AS mean_fwd_ret
FROM rsi_panel WHERE rsi IS NOT NULL GROUP BY ALL"""

SIGNAL_STUDY = BUCKET_FORWARD_RETURNS

RSI_BUCKETS = f"""WITH {RSI_PANEL_CTES}
SELECT ticker, trade_date, rsi, {RSI_BUCKET_EXPR} AS bucket FROM rsi_panel"""

_POINTS = f"{RSI_PANEL_CTES}, points AS (SELECT * FROM rsi_panel WHERE rsi IS NOT NULL)"


def _bins_sql(column: str) -> str:
    return f"""(
    SELECT i::INT AS bin, low + i * ((high - low) / 50) AS lower_edge,
           low + (i + 1) * ((high - low) / 50) AS upper_edge
    FROM range(50) numbers(i), (
        SELECT if(min({column}) = max({column}), 0.5, 0)::DOUBLE AS margin,
               min({column}) - margin AS low, max({column}) + margin AS high
        FROM points HAVING count(*) > 0))"""


RSI_HISTOGRAM = f"""WITH {_POINTS}, bins AS {_bins_sql("rsi")}
SELECT bins.*, count(rsi) AS n_rows
FROM bins LEFT JOIN points ON rsi >= lower_edge AND (rsi < upper_edge OR bin = 49)
GROUP BY ALL"""

RSI_RETURN_DENSITY = f"""WITH {_POINTS}
SELECT x.bin AS rsi_bin, y.bin AS ret_bin, count(*) AS n_rows
FROM points
ASOF JOIN {_bins_sql("rsi")} x ON rsi >= x.lower_edge
ASOF JOIN {_bins_sql("fwd_ret_1d")} y ON fwd_ret_1d >= y.lower_edge
GROUP BY ALL"""

CORRELATION_MATRIX = f"""WITH {RSI_PANEL_CTES},
cells AS (UNPIVOT rsi_panel ON rsi, fwd_ret_1d INTO NAME label VALUE value)
SELECT x, y, count(a) AS n_pairs,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM (VALUES ('rsi'), ('fwd_ret_1d')) xs(x) CROSS JOIN (VALUES ('rsi'), ('fwd_ret_1d')) ys(y)
LEFT JOIN (
    SELECT one.label AS x, other.label AS y, one.value AS a, other.value AS b
    FROM cells one JOIN cells other USING (ticker, trade_date)) USING (x, y)
GROUP BY ALL"""

OVERSOLD_SCREEN = f"WITH {RSI_PANEL_CTES} SELECT * FROM rsi_panel WHERE rsi < 30"

OVERSOLD_SUMMARY = f"""
WITH cells AS (
    UNPIVOT (SELECT fwd_ret_1d, ret_1d, rsi, 0::DOUBLE AS bucket FROM ({OVERSOLD_SCREEN}))
    ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, count(value) AS n_rows, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (VALUES ('fwd_ret_1d'), ('ret_1d'), ('rsi'), ('bucket')) names(column_name)
LEFT JOIN cells USING (column_name) GROUP BY ALL"""

TOP_OVERSOLD_DAILY = f"""
SELECT trade_date,
       (row_number() OVER (PARTITION BY trade_date ORDER BY rsi, ticker))::INT AS pick_no,
       ticker, rsi, company, sector
FROM ({OVERSOLD_SCREEN}) LEFT JOIN listings USING (ticker) QUALIFY pick_no <= 10"""

SECTOR_BREADTH = f"""WITH {RSI_PANEL_CTES},
daily AS (
    SELECT coalesce(sector, 'unknown') AS sector, trade_date, count(*) AS n_tickers,
           count(*) FILTER (rsi <= 30) AS n_oversold,
           count(*) FILTER (rsi > 30 AND rsi <= 70) AS n_neutral,
           count(*) FILTER (rsi > 70) AS n_overbought, avg(fwd_ret_1d) AS ret
    FROM rsi_panel LEFT JOIN listings USING (ticker) GROUP BY ALL)
SELECT * EXCLUDE (ret), product(1 + ret) OVER (PARTITION BY sector ORDER BY trade_date) AS growth
FROM daily"""

INFORMATION_COEFFICIENT = f"""WITH {_POINTS},
ranks AS (SELECT trade_date, {average_rank_sql("rsi")} AS a, {average_rank_sql("fwd_ret_1d")} AS b FROM points),
daily AS (
    SELECT trade_date, count(*) AS n_tickers,
           if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS rank_ic
    FROM ranks GROUP BY ALL)
SELECT *, avg(rank_ic) OVER (ORDER BY trade_date ROWS 251 PRECEDING) AS mean_ic_252 FROM daily"""

MOMENTUM_QUINTILE_RETURNS = f"""WITH {PANEL_CTES},
numbered AS (
    SELECT lookback, panel.trade_date, fwd_ret_1d, count(*) OVER d AS n,
           row_number() OVER (d ORDER BY today.price / earlier.price - 1, panel.ticker) - 1 AS place
    FROM panel JOIN filled today USING (ticker, trade_date)
    CROSS JOIN (SELECT unnest([1, 5, 21, 63, 252]) AS lookback)
    JOIN filled earlier
        ON earlier.ticker = panel.ticker AND earlier.date_no = today.date_no - lookback
    WHERE earlier.price <> 0 WINDOW d AS (PARTITION BY lookback, panel.trade_date)),
daily AS (
    SELECT lookback, (5 * place // n + 1)::INT AS quintile, trade_date, avg(fwd_ret_1d) AS ret
    FROM numbered WHERE n >= 5 GROUP BY ALL)
SELECT lookback, quintile, count(*) AS n_days, 252 * avg(ret) AS ann_return, {SHARPE_EXPR} AS sharpe
FROM daily GROUP BY ALL"""

SIGNAL_DECAY = f"""WITH {RSI_PANEL_CTES},
turns AS (
    SELECT ticker, trade_date FROM rsi_panel
    QUALIFY rsi < 30 AND coalesce(lag(rsi) OVER {TICKER_WINDOW}, 30) >= 30),
outcomes AS (
    SELECT horizon, later.price / today.price - 1 AS ret
    FROM turns JOIN filled today USING (ticker, trade_date)
    CROSS JOIN (SELECT unnest([1, 2, 5, 10, 21, 63]) AS horizon)
    JOIN filled later ON later.ticker = turns.ticker AND later.date_no = today.date_no + horizon)
SELECT horizon, count(*) AS n_events, avg(ret) AS mean_ret, avg((ret > 0)::INT) AS hit_rate
FROM outcomes GROUP BY ALL"""

SIGNAL_LOOKAHEAD_AUDIT = f"""WITH {QUOTES_CTE},
days AS (
    SELECT ticker, fetched_at::DATE AS known_on,
           max(max(trade_date)) OVER (PARTITION BY ticker ORDER BY known_on) AS latest
    FROM quotes GROUP BY ticker, known_on),
histories AS (
    SELECT ticker, known_on, is_final, trade_date, arg_max(close_price, download_id) AS price
    FROM days JOIN quotes USING (ticker), (VALUES (false), (true)) kinds(is_final)
    WHERE if(is_final, trade_date <= latest, fetched_at::DATE <= known_on) GROUP BY ALL),
steps AS (
    SELECT *, price / nullif(lag(price) OVER w, 0) - 1 AS ret FROM histories
    WINDOW w AS (PARTITION BY ticker, known_on, is_final ORDER BY trade_date)),
last_moves AS (
    FROM steps WHERE ret <> 0
    WINDOW w AS (PARTITION BY ticker, known_on, is_final, ret > 0 ORDER BY trade_date DESC)
    QUALIFY row_number() OVER w <= 14),
indexes AS (
    SELECT ticker, known_on, is_final, 100 * sum(greatest(ret, 0)) / sum(abs(ret)) AS rsi
    FROM last_moves GROUP BY ALL HAVING count(*) = 28)
SELECT ticker, known_on, latest AS trade_date, max(rsi) FILTER (NOT is_final) AS known_rsi,
       max(rsi) FILTER (is_final) AS final_rsi, count(*) FILTER (rsi < 30) = 1 AS flipped
FROM days LEFT JOIN indexes USING (ticker, known_on) GROUP BY ALL"""
