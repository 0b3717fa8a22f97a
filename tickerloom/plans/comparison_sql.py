"""DuckDB reference queries for the `comparison` jobs."""

from tickerloom.plans.inputs_sql import (
    COMPARISON_SERIES_CTES,
    RSI_PANEL_CTES,
    SHARPE_EXPR,
    metrics_sql,
)

_SERIES_CTES = f"WITH {RSI_PANEL_CTES}, {COMPARISON_SERIES_CTES}"

COMPARE_GROWTH = f"""{_SERIES_CTES}
SELECT * EXCLUDE (n_tickers), product(1 + benchmark_ret) OVER w AS benchmark_growth,
       product(1 + strategy_ret) OVER w AS strategy_growth
FROM both_series WINDOW w AS (ORDER BY trade_date)"""

COMPARE_CALENDAR_RETURNS = f"""{_SERIES_CTES}
SELECT year(trade_date)::INT AS year, count(*) AS n_days,
       100 * (product(1 + benchmark_ret) - 1) AS benchmark_pct,
       100 * (product(1 + strategy_ret) - 1) AS strategy_pct
FROM both_series GROUP BY ALL"""

STRATEGY_DAILY = f"""{_SERIES_CTES}
SELECT trade_date, n_tickers, 'rsi' AS series, n_long AS n_active, strategy_ret AS ret
FROM both_series"""

CUMULATIVE_GROWTH = f"""{_SERIES_CTES}
SELECT series, trade_date, product(1 + ret) OVER (PARTITION BY series ORDER BY trade_date) AS growth
FROM daily"""

YTD_RETURNS = f"""{_SERIES_CTES}
SELECT series, trade_date, 100 * (product(1 + ret) OVER w - 1) AS ytd_pct
FROM daily WINDOW w AS (PARTITION BY series, year(trade_date) ORDER BY trade_date)"""

CALENDAR_RETURNS = f"""{_SERIES_CTES}
SELECT series, year(trade_date)::INT AS year, count(*) AS n_days,
       100 * (product(1 + ret) - 1) AS return_pct
FROM daily GROUP BY ALL"""

CAGR = f"{_SERIES_CTES}, {metrics_sql('series')} SELECT series, years, cagr_pct FROM metrics"


def _yearly_and_overall_sql(metric: str) -> str:
    return f"""{_SERIES_CTES}
SELECT series, coalesce(year::VARCHAR, 'all') AS period_label, count(*) AS n_days, {metric}
FROM (SELECT *, year(trade_date) AS year FROM daily) GROUP BY series, ROLLUP (year)"""


ANNUALIZED_RETURN = _yearly_and_overall_sql("252 * avg(ret) AS ann_return")

ANNUALIZED_VOLATILITY = _yearly_and_overall_sql(
    "sqrt(252) * stddev_samp(ret) AS ann_vol"
)

SHARPE_RATIO = _yearly_and_overall_sql(f"round_even({SHARPE_EXPR}, 2) AS sharpe")
