"""DuckDB reference queries for the jobs in `risk` that can be expressed in SQL."""

from tickerloom.plans.comparison_sql import CUMULATIVE_GROWTH
from tickerloom.plans.inputs_sql import TICKER_WINDOW, PANEL_CTES

PRICE_SPIKES = f"""
SELECT *, lag(close_price) OVER {TICKER_WINDOW} AS price_before,
       lead(close_price) OVER {TICKER_WINDOW} AS price_after
FROM price_history WHERE isfinite(close_price)
QUALIFY price_before > 0 AND price_after > 0
    AND price_before <= 1.5 * price_after AND price_after <= 1.5 * price_before
    AND (close_price > 1.5 * price_before AND close_price > 1.5 * price_after
         OR 1.5 * close_price < price_before AND 1.5 * close_price < price_after)"""


def _drawdowns_sql(prices_table: str) -> str:
    return f"""
WITH highs AS (
    SELECT *, max(close_price) OVER {TICKER_WINDOW} AS high,
           if(close_price = high, trade_date, NULL) AS high_date
    FROM {prices_table} WHERE isfinite(close_price)),
framed AS (
    SELECT *, max(high_date) OVER {TICKER_WINDOW} AS peak_date,
           min(high_date) OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS recovery_date
    FROM highs)
SELECT ticker, peak_date, first(trade_date ORDER BY close_price, trade_date) AS trough_date,
       recovery_date, min(close_price) / max(high) - 1 AS depth, count(*) AS n_obs
FROM framed WHERE close_price < high GROUP BY ALL"""


DRAWDOWN_EPISODES = _drawdowns_sql("(FROM price_history WHERE close_price > 0)")

_CURVES = f"""(
    WITH points(ticker, trade_date, close_price) AS ({CUMULATIVE_GROWTH})
    FROM points UNION ALL SELECT ticker, min(trade_date) - 1, 1 FROM points GROUP BY ticker)"""

STRATEGY_DRAWDOWNS = (
    f"SELECT * RENAME (ticker AS series) FROM ({_drawdowns_sql(_CURVES)})"
)

ROLLING_RISK = f"""WITH {PANEL_CTES}
SELECT ticker, trade_date, sqrt(252) * stddev_samp(ret_1d) OVER w AS ann_vol,
       if(min(market) OVER w < max(market) OVER w,
          covar_samp(ret_1d, market) OVER w / var_samp(market) OVER w, NULL) AS beta
FROM (SELECT *, avg(ret_1d) OVER (PARTITION BY trade_date) AS market FROM panel)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 251 PRECEDING)
QUALIFY count(*) OVER w = 252"""

_SECTOR_PAIRS = f"""{PANEL_CTES},
dates AS (SELECT DISTINCT trade_date FROM panel ORDER BY trade_date DESC LIMIT 252),
eligible AS (
    SELECT ticker FROM panel JOIN dates USING (trade_date) GROUP BY ticker
    HAVING count(*) = (SELECT count(*) FROM dates) AND min(ret_1d) < max(ret_1d)),
recent AS (
    SELECT * FROM panel JOIN dates USING (trade_date)
    JOIN eligible USING (ticker) JOIN listings USING (ticker)),
pairs AS MATERIALIZED (
    SELECT a.ticker, b.ticker AS peer, corr(a.ret_1d, b.ret_1d) AS correlation
    FROM recent a JOIN recent b USING (sector, trade_date)
    WHERE a.ticker <> b.ticker GROUP BY ALL)"""

CORRELATED_PEERS = f"""WITH {_SECTOR_PAIRS}
SELECT ticker, (row_number() OVER w)::INT AS peer_no, peer, correlation
FROM pairs WINDOW w AS (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)
QUALIFY peer_no <= 5"""

CORRELATION_CLUSTERS = f"""WITH RECURSIVE {_SECTOR_PAIRS},
reach AS (
    SELECT ticker, ticker AS member FROM eligible
    UNION
    SELECT reach.ticker, peer FROM reach JOIN pairs ON pairs.ticker = member AND correlation >= 0.7)
SELECT ticker, min(member) AS cluster_root, count(*) AS cluster_size FROM reach GROUP BY ALL"""
