"""Shared DuckDB SQL fragments for the reference queries that tests compare job output against.

The queries are deliberately naive. They use cross joins, pairwise joins and plain windows where the
jobs avoid them, so that the two are unlikely to share a bug. Spark never runs them.
"""

QUOTES_CTE = """
quotes AS (
    SELECT DISTINCT ticker, trade_date, field_value AS close_price, download_id, fetched_at
    FROM bars WHERE field = 'Close' AND isfinite(field_value))"""

CLOSES_CTES = f"""{QUOTES_CTE},
closes AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY download_id DESC) = 1)"""

TICKER_WINDOW = "(PARTITION BY ticker ORDER BY trade_date)"


def panel_sql(prices_table: str) -> str:
    """Build the `grid`, `filled` and `panel` CTEs from a price table."""
    return f"""
grid AS (
    SELECT ticker, trade_date, if(isfinite(close_price), close_price, NULL) AS close_price
    FROM (SELECT DISTINCT ticker FROM {prices_table})
    CROSS JOIN (SELECT DISTINCT trade_date FROM {prices_table})
    LEFT JOIN {prices_table} USING (ticker, trade_date)),
filled AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER {TICKER_WINDOW} AS price,
           row_number() OVER {TICKER_WINDOW} AS date_no
    FROM grid),
panel AS (
    SELECT ticker, trade_date,
           lead(price) OVER {TICKER_WINDOW} / nullif(price, 0) - 1 AS fwd_ret_1d,
           price / nullif(lag(price) OVER {TICKER_WINDOW}, 0) - 1 AS ret_1d
    FROM filled QUALIFY fwd_ret_1d IS NOT NULL AND ret_1d IS NOT NULL)"""


def moves(comparison_op: str, window: int = 14, source_table: str = "panel") -> str:
    """Build a subquery of gains (">") or losses ("<") with their rolling mean `move`.

    `move` is null until the window is full.
    """
    return f"""(
    SELECT ticker, trade_date, ret_1d, if(count(*) OVER w = {window}, avg(ret_1d) OVER w, NULL) move
    FROM {source_table} WHERE ret_1d {comparison_op} 0
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS {window - 1} PRECEDING))"""


def rsi_sql(source_table: str = "panel", window: int = 14) -> str:
    """Build a subquery that adds an `rsi` column to a table of daily returns."""
    return f"""(
    SELECT p.*, 100 * g.move / (g.move - l.move) AS rsi
    FROM {source_table} p
    ASOF LEFT JOIN {moves(">", window, source_table)} g USING (ticker, trade_date)
    ASOF LEFT JOIN {moves("<", window, source_table)} l USING (ticker, trade_date))"""


PANEL_CTES = panel_sql("price_history")

RSI_PANEL_CTES = f"{PANEL_CTES}, rsi_panel AS {rsi_sql()}"

RSI_BUCKET_EXPR = (
    "CASE WHEN rsi <= 30 THEN 0 WHEN rsi <= 70 THEN 1 WHEN rsi > 70 THEN 2 END"
)

BENCHMARK_SERIES_CTE = """
daily AS (
    SELECT 'benchmark' AS series, trade_date, count(*) AS n_tickers, avg(fwd_ret_1d) AS ret
    FROM panel GROUP BY ALL)"""

COMPARISON_SERIES_CTES = """
both_series AS (
    SELECT trade_date, count(*) AS n_tickers, count(*) FILTER (rsi < 30) AS n_long,
           avg(fwd_ret_1d) AS benchmark_ret, avg(if(rsi < 30, fwd_ret_1d, 0)) AS strategy_ret
    FROM rsi_panel GROUP BY ALL),
daily AS (
    SELECT 'benchmark' AS series, trade_date, benchmark_ret AS ret FROM both_series
    UNION ALL SELECT 'rsi', trade_date, strategy_ret FROM both_series)"""

SHARPE_EXPR = "if(min(ret) < max(ret), sqrt(252) * avg(ret) / stddev_samp(ret), NULL)"

IN_BAND_PREDICATE = """(lower_bound IS NULL OR isnan(lower_bound) OR indicator >= lower_bound)
    AND (upper_bound IS NULL OR isnan(upper_bound) OR indicator < upper_bound)
    AND indicator IS NOT NULL"""


def metrics_sql(group_key: str) -> str:
    """Build the `curves` and `metrics` CTEs from the `daily` CTE, grouped by `group_key`."""
    return f"""
curves AS (
    SELECT *, product(1 + ret) OVER w AS growth, row_number() OVER w AS day_no
    FROM daily WINDOW w AS (PARTITION BY {group_key} ORDER BY trade_date)),
metrics AS (
    SELECT {group_key}, count(*) / 252 AS years, count(*) AS n_days,
           arg_max(growth, trade_date) AS final_growth,
           final_growth / nullif(max(growth) FILTER (day_no = 2), 0) AS ratio,
           100 * (pow(if(ratio >= 0, ratio, NULL), 252 / n_days) - 1) AS rate,
           if(isfinite(rate), round_even(rate, 2), NULL) AS cagr_pct,
           252 * avg(ret) AS ann_return, sqrt(252) * stddev_samp(ret) AS ann_vol,
           round_even({SHARPE_EXPR}, 2) AS sharpe
    FROM curves GROUP BY {group_key})"""


# Only the HTML entities that occur in the sample pages are decoded here.
_CELL_TEXT_EXPR = r"""regexp_replace(
    replace(replace(replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'),
        '&nbsp;', chr(160)), '&#46;', '.'), '&#x2D;', '-'), '&amp;', '&'),
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')"""

SYMBOLS_CTES = rf"""
page_tables AS (
    SELECT *, list_transform(
        regexp_extract_all(
            regexp_extract(html, '(?is)<table\b.*?</table>'), '(?is)<tr\b[^>]*>(.*?)</tr>', 1),
        lambda line: list_transform(
            regexp_extract_all(line, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1),
            lambda cell: {_CELL_TEXT_EXPR})) AS lines
    FROM constituent_pages),
symbols AS (
    SELECT * FROM (
        SELECT page_id, index_code, fetched_at, generate_subscripts(lines, 1) - 1 AS row_no,
               unnest(lines)[list_position(lines[1], 'Symbol')] AS ticker
        FROM page_tables WHERE http_status < 400)
    WHERE row_no > 0 AND ticker <> ''),
usable AS (SELECT DISTINCT page_id, index_code, fetched_at FROM symbols),
current_members AS (
    SELECT DISTINCT index_code, ticker, page_id, fetched_at FROM symbols
    WHERE page_id IN (SELECT max(page_id) FROM usable GROUP BY index_code)
      AND NOT contains(ticker, '.B')),
universe AS (SELECT DISTINCT ticker FROM current_members)"""


def loaded(start_date: str, end_date: str, min_obs: int) -> str:
    """Build the `loaded` CTE and its dependencies: the universe's closes over a date range."""
    date_filter = f"trade_date >= '{start_date}' AND trade_date < '{end_date}'"
    return f"""{SYMBOLS_CTES}, {CLOSES_CTES},
loaded AS (
    SELECT ticker, trade_date, close_price
    FROM universe
    CROSS JOIN (SELECT DISTINCT trade_date FROM bars JOIN universe USING (ticker) WHERE {date_filter})
    LEFT JOIN closes USING (ticker, trade_date)
    QUALIFY count(close_price) OVER (PARTITION BY ticker) >= {min_obs})"""


LOADED_HISTORY = loaded("2000-01-01", "2025-10-21", 100)


def known_scores_sql(ticker_dates_table: str) -> str:
    """Build the `known` CTE: each model's latest published score as of each ticker and date."""
    return f"""
known AS (
    SELECT model_name, ticker, trade_date, score_id, score_date, score
    FROM {ticker_dates_table} JOIN model_scores USING (ticker)
    WHERE isfinite(score) AND score_date <= trade_date AND published_at::DATE <= trade_date
    QUALIFY row_number() OVER (
        PARTITION BY model_name, ticker, trade_date ORDER BY score_date DESC, score_id DESC) = 1)"""


def average_rank_sql(value_expr: str) -> str:
    """Build an expression that ranks a value within each date, giving ties their average rank."""
    return f"""(rank() OVER (PARTITION BY trade_date ORDER BY {value_expr})
        + (count(*) OVER (PARTITION BY trade_date, {value_expr}) - 1) / 2)"""


def parse_strict_date_sql(text_expr: str) -> str:
    """Build an expression that parses a strict yyyy-MM-dd date, returning null if invalid."""
    format_check = rf"regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\d') AND {text_expr} >= '0001'"
    return f"if({format_check}, try_cast({text_expr} AS DATE), NULL)"
