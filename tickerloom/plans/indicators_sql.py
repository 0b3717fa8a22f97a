"""DuckDB SQL equivalents of the `indicators` jobs."""

from tickerloom.plans.inputs_sql import (
    CLOSES_CTES,
    PANEL_CTES,
    moves,
    panel_sql,
    rsi_sql,
)

RSI_PANEL = f"WITH {PANEL_CTES} SELECT * FROM {rsi_sql()}"

_CUTOFF_DATE_EXPR = "(SELECT max(trade_date) FROM price_history)"

RSI_PANEL_REFRESH = f"""WITH {CLOSES_CTES},
extended AS (
    SELECT * FROM price_history
    UNION ALL SELECT ticker, trade_date, close_price FROM closes WHERE trade_date > {_CUTOFF_DATE_EXPR}),
{panel_sql("extended")}
SELECT * FROM {rsi_sql()} WHERE trade_date >= {_CUTOFF_DATE_EXPR}"""

RSI = f"SELECT ticker, trade_date, rsi FROM ({RSI_PANEL}) WHERE rsi IS NOT NULL"

ASOF_GAIN_LOSS = f"""WITH {PANEL_CTES},
gains AS (SELECT *, trade_date AS moved FROM {moves(">")} WHERE move IS NOT NULL),
losses AS (SELECT *, trade_date AS moved FROM {moves("<")} WHERE move IS NOT NULL)
SELECT ticker, trade_date, panel.ret_1d, gains.move AS avg_gain, gains.moved AS gain_date,
       losses.move AS avg_loss, losses.moved AS loss_date
FROM panel
ASOF LEFT JOIN gains USING (ticker, trade_date)
ASOF LEFT JOIN losses USING (ticker, trade_date)"""

GAIN_LOSS_SPLIT = f"""WITH {PANEL_CTES}
SELECT ticker, trade_date, nullif(greatest(ret_1d, 0), 0) AS gain,
       nullif(least(ret_1d, 0), 0) AS loss
FROM panel"""

ROLLING_GAIN = f"WITH {PANEL_CTES} SELECT * RENAME (move AS avg_gain) FROM {moves('>')}"

ROLLING_LOSS = f"WITH {PANEL_CTES} SELECT * RENAME (move AS avg_loss) FROM {moves('<')}"
