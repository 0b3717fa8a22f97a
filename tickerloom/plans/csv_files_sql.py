"""DuckDB SQL equivalents of the `csv_files` jobs."""

from tickerloom.plans.inputs_sql import PANEL_CTES, metrics_sql, parse_strict_date_sql

_CELLS_CTES = rf"""
texts AS (
    SELECT file_id, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM price_files),
split AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS line_no,
           string_split(unnest(lines), ',') AS parts, len(string_split(lines[1], ',')) AS width
    FROM texts),
headers AS (
    SELECT file_id, ticker, max(place) AS place
    FROM (SELECT file_id, unnest(parts) AS ticker, generate_subscripts(parts, 1) AS place
          FROM split WHERE line_no = 0)
    WHERE place > 1 GROUP BY ALL),
good AS (
    SELECT *, {parse_strict_date_sql("parts[1]")} AS trade_date FROM split
    WHERE line_no > 0 AND len(parts) <= width AND trade_date IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, trade_date)),
cells AS (
    SELECT file_id, ticker, trade_date,
           if(regexp_full_match(parts[place], '[0-9.eE+-]+')
                  AND isfinite(try_cast(parts[place] AS DOUBLE)),
              try_cast(parts[place] AS DOUBLE), NULL) AS close_price,
           (place - 1)::INT AS column_no, line_no::INT AS line_no
    FROM good JOIN headers USING (file_id))"""

READ_PRICE_CSV = (
    f"WITH {_CELLS_CTES} SELECT file_id, ticker, trade_date, close_price FROM cells"
)

WIDE_TO_LONG = f"WITH {_CELLS_CTES} SELECT * FROM cells"

WRITE_PRICE_CSV = f"""WITH {PANEL_CTES},
listed AS (
    SELECT filled.*, coalesce(sector, 'unknown') AS sector
    FROM filled LEFT JOIN listings USING (ticker))
SELECT sector, ticker, trade_date,
       (dense_rank() OVER (PARTITION BY sector ORDER BY ticker))::INT AS column_no,
       date_no::INT AS line_no, close_price
FROM listed"""

CSV_CACHE_MERGE = f"""WITH {_CELLS_CTES}
SELECT ticker, trade_date, arg_max(c.close_price, c.file_id) AS close_price,
       max(c.file_id) AS file_id, count(*) AS n_files,
       min(c.close_price) AS min_price, max(c.close_price) AS max_price
FROM cells c WHERE c.close_price IS NOT NULL GROUP BY ALL"""

BENCHMARK_FROM_CSV = f"""WITH {_CELLS_CTES},
filled AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER w AS price
    FROM cells WINDOW w AS (PARTITION BY file_id, ticker ORDER BY trade_date)),
returns AS (
    SELECT *, price / nullif(lag(price) OVER w, 0) - 1 AS ret_1d,
           lead(price) OVER w / nullif(price, 0) - 1 AS fwd_ret_1d
    FROM filled WINDOW w AS (PARTITION BY file_id, ticker ORDER BY trade_date)),
daily AS (
    SELECT file_id, trade_date, avg(fwd_ret_1d) AS ret FROM returns
    WHERE ret_1d IS NOT NULL AND fwd_ret_1d IS NOT NULL GROUP BY ALL),
{metrics_sql("file_id")}
SELECT file_id, n_days, final_growth, cagr_pct, sharpe FROM metrics"""
