"""DuckDB SQL equivalents of the `features` jobs."""

from tickerloom.plans.inputs_sql import (
    TICKER_WINDOW,
    PANEL_CTES,
    known_scores_sql,
    average_rank_sql,
)


def _trailing_returns_sql(*periods: int) -> str:
    return ", ".join(
        f"price / nullif(lag(price, {n}) OVER {TICKER_WINDOW}, 0) - 1 AS ret_{n}d"
        for n in periods
    )


_FORWARD_RETURN_EXPR = (
    f"lead(price) OVER {TICKER_WINDOW} / nullif(price, 0) - 1 AS fwd_ret_1d"
)

RETURNS_PANEL = f"""WITH {PANEL_CTES}
SELECT ticker, trade_date, {_FORWARD_RETURN_EXPR}, {_trailing_returns_sql(1, 2)}
FROM filled QUALIFY fwd_ret_1d + ret_1d + ret_2d IS NOT NULL"""

COMPLETE_CASES = f"WITH {PANEL_CTES} SELECT * FROM panel"

RETURNS_PANEL_UNFILLED = f"""WITH {PANEL_CTES}
SELECT ticker, trade_date, {_FORWARD_RETURN_EXPR}, {_trailing_returns_sql(1)}
FROM (SELECT *, close_price AS price FROM grid) QUALIFY fwd_ret_1d + ret_1d IS NOT NULL"""

FORWARD_RETURNS = (
    f"WITH {PANEL_CTES} SELECT ticker, trade_date, {_FORWARD_RETURN_EXPR} FROM filled"
)

MOMENTUM_RETURNS = f"""WITH {PANEL_CTES}
SELECT ticker, trade_date, {_trailing_returns_sql(1, 5, 21, 63, 126, 252)}
FROM filled QUALIFY price IS NOT NULL"""

MONTHLY_RETURNS = """
WITH priced AS (
    SELECT *, date_trunc('month', trade_date)::DATE AS month_start
    FROM price_history WHERE isfinite(close_price)),
months AS (
    SELECT ticker, unnest(generate_series(
               min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM priced GROUP BY ticker),
ends AS (
    SELECT m.*, count(*) FILTER (p.month_start = m.month_start) AS n_obs,
           arg_max(close_price, trade_date) AS month_close
    FROM months m JOIN priced p ON p.ticker = m.ticker AND p.month_start <= m.month_start
    GROUP BY ALL)
SELECT e.*, e.month_close / nullif(prior.month_close, 0) - 1 AS ret,
       e.month_close / nullif(december.month_close, 0) - 1 AS ytd_ret
FROM ends e
LEFT JOIN ends prior
    ON prior.ticker = e.ticker AND prior.month_start = e.month_start - INTERVAL 1 MONTH
LEFT JOIN ends december ON december.ticker = e.ticker
    AND december.month_start = make_date(year(e.month_start) - 1, 12, 1)"""

PANEL_PREVIEW = f"""WITH {PANEL_CTES}
SELECT (row_number() OVER (ORDER BY ticker, trade_date))::INT AS row_no, *
FROM panel QUALIFY row_no <= 5"""


def _model_scores_sql(model_name: str) -> str:
    return f"""(
    SELECT ticker, score_date AS trade_date, arg_max(score, score_id) AS {model_name}
    FROM model_scores WHERE model_name = '{model_name}' AND isfinite(score) GROUP BY ALL)"""


FEATURE_OUTER_JOIN = f"""WITH {PANEL_CTES}
SELECT * FROM (SELECT ticker, trade_date, {_trailing_returns_sql(1)} FROM filled QUALIFY ret_1d IS NOT NULL)
FULL JOIN {_model_scores_sql("drift")} USING (ticker, trade_date)
FULL JOIN {_model_scores_sql("tone")} USING (ticker, trade_date)
FULL JOIN {_model_scores_sql("crowding")} USING (ticker, trade_date)"""

MODEL_SCORES_ASOF = f"""
WITH priced AS (SELECT * FROM price_history WHERE isfinite(close_price)), {known_scores_sql("priced")}
SELECT * FROM known"""

PER_TICKER_TRANSFORM = f"""WITH RECURSIVE {PANEL_CTES},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER {TICKER_WINDOW} AS n, greatest(ret_1d, 0) AS gain,
           greatest(-ret_1d, 0) AS loss
    FROM panel),
smoothed AS (
    SELECT ticker, 14 AS n, avg(gain) AS g, avg(loss) AS l FROM steps WHERE n <= 14 GROUP BY ticker
    UNION ALL
    SELECT s.ticker, s.n, (13 * g + gain) / 14, (13 * l + loss) / 14
    FROM smoothed JOIN steps s ON s.ticker = smoothed.ticker AND s.n = smoothed.n + 1)
SELECT ticker, trade_date, ret_1d, 100 * g / nullif(g + l, 0) AS smoothed_rsi
FROM steps LEFT JOIN smoothed USING (ticker, n)"""

PER_DATE_TRANSFORM = f"""WITH {PANEL_CTES}
SELECT ticker, trade_date, ret_1d,
       if(min(ret_1d) OVER d < max(ret_1d) OVER d,
          (ret_1d - avg(ret_1d) OVER d) / stddev_samp(ret_1d) OVER d, NULL) AS z_score,
       {average_rank_sql("ret_1d")} / count(*) OVER d AS pct_rank
FROM panel WINDOW d AS (PARTITION BY trade_date)"""
