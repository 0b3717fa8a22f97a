"""Analyze how well signals predict next-day returns. Results are tables rather than charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.functions.signals import OVERSOLD_BELOW, RSI_EDGES, bucket, is_oversold
from tickerloom.models.premia import estimate_feature_premia
from tickerloom.operators import cross_section, distribution
from tickerloom.operators.bars import get_close_quotes
from tickerloom.operators.calendar import (
    TICKER_DATE_KEY,
    align_to_calendar,
    count_tickers,
)
from tickerloom.operators.distribution import BINS
from tickerloom.operators.hindsight import compute_known_and_final_rsi
from tickerloom.operators.joins import with_sector
from tickerloom.operators.performance import growth
from tickerloom.operators.returns import stack_periods, with_returns
from tickerloom.operators.rsi import RSI_WINDOW, with_rsi
from tickerloom.operators.strategy import entries
from tickerloom.plans.inputs import (
    build_report_panel,
    load_stored_prices,
    load_rsi_panel,
)
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import read_table

_RSI_RETURN_COLUMNS = ["rsi", "fwd_ret_1d"]
_BIN_SOURCE_COLUMNS = {"rsi_bin": "rsi", "ret_bin": "fwd_ret_1d"}
_RETURN_COLUMNS = ["fwd_ret_1d", "ret_1d"]
_SUMMARY_COLUMNS = [*_RETURN_COLUMNS, "rsi", "bucket"]


def _filter_oversold(panel: DataFrame) -> DataFrame:
    return (
        panel.filter(is_oversold())
        .withColumn("bucket", bucket())
        .select(*_SUMMARY_COLUMNS)
    )


def signal_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: DataFrame | None = None,
    periods: Sequence[int] = (1,),
    window: int = RSI_WINDOW,
) -> DataFrame:
    """Analyze RSI against next-day returns and return the mean return per RSI bucket.

    The panel is computed once. Writes `rsi_histogram`, `rsi_return_density`, `correlation_matrix`,
    `oversold_summary` and `bucket_returns`.

    If provided, `prices` (e.g. a loader's output) is used instead of the stored prices. Only rows
    with a return for every period in `periods` are included.
    """
    panel = with_rsi(build_report_panel(spark, data_dir, prices, periods), window)
    panel = materialize(panel.select(*_RETURN_COLUMNS, "rsi"))
    table_builders = {
        "bucket_returns": lambda: distribution.bucket_means(panel, bucket()),
        "rsi_histogram": lambda: distribution.histogram(panel, "rsi"),
        "rsi_return_density": lambda: distribution.joint_histogram(
            panel, _BIN_SOURCE_COLUMNS
        ),
        "correlation_matrix": lambda: distribution.correlations(
            panel, _RSI_RETURN_COLUMNS
        ),
        "oversold_summary": lambda: distribution.describe(
            _filter_oversold(panel), _SUMMARY_COLUMNS
        ),
    }
    bucket_returns, *_ = OutputDirectory(spark, output_dir).save_all(table_builders)
    return bucket_returns


def rsi_buckets(
    spark: SparkSession, data_dir: str, *, edges: Sequence[float] = RSI_EDGES
) -> DataFrame:
    """Label each panel row as oversold (0), neutral (1) or overbought (2); null if RSI is null."""
    bucket_col = bucket("rsi", edges).alias("bucket")
    return load_rsi_panel(spark, data_dir).select(*TICKER_DATE_KEY, "rsi", bucket_col)


def bucket_forward_returns(
    spark: SparkSession, data_dir: str, *, edges: Sequence[float] = RSI_EDGES
) -> DataFrame:
    """Compute the mean next-day return for each RSI bucket defined by `edges`."""
    return distribution.bucket_means(
        load_rsi_panel(spark, data_dir), bucket("rsi", edges)
    )


def rsi_histogram(spark: SparkSession, data_dir: str, *, bins: int = BINS) -> DataFrame:
    """Compute a histogram of RSI values with equal-width bins."""
    rsi_values = materialize(load_rsi_panel(spark, data_dir).select("rsi"))
    return distribution.histogram(rsi_values, "rsi", bins)


def rsi_return_density(
    spark: SparkSession, data_dir: str, *, bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram of RSI and next-day return, a scalable scatter plot alternative."""
    rsi_returns = materialize(
        load_rsi_panel(spark, data_dir).select(*_RSI_RETURN_COLUMNS)
    )
    return distribution.joint_histogram(rsi_returns, _BIN_SOURCE_COLUMNS, bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of RSI and next-day return over the whole panel."""
    return distribution.correlations(
        load_rsi_panel(spark, data_dir), _RSI_RETURN_COLUMNS
    )


def oversold_screen(
    spark: SparkSession, data_dir: str, *, threshold: float = OVERSOLD_BELOW
) -> DataFrame:
    """Return the panel rows with an RSI strictly below the threshold."""
    return load_rsi_panel(spark, data_dir).filter(is_oversold("rsi", threshold))


def oversold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the oversold rows: count, mean, stddev, min, max and exact quartiles."""
    oversold = materialize(_filter_oversold(load_rsi_panel(spark, data_dir)))
    return distribution.describe(oversold, _SUMMARY_COLUMNS)


def top_oversold_daily(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Build a daily buy list of the most oversold tickers, with company and sector."""
    picks = cross_section.select_bottom_n_per_date(
        oversold_screen(spark, data_dir), "rsi", count
    )
    enriched = picks.join(read_table(spark, data_dir, "listings"), "ticker", "left")
    return enriched.select(
        "trade_date", "pick_no", "ticker", "rsi", "company", "sector"
    )


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticker counts per RSI bucket and cumulative growth for each sector and date."""
    panel = with_sector(
        load_rsi_panel(spark, data_dir), read_table(spark, data_dir, "listings")
    )
    count_columns = ["n_oversold", "n_neutral", "n_overbought"]
    daily_stats = panel.groupBy("sector", "trade_date").agg(
        F.count("*").alias("n_tickers"),
        *(
            F.count_if(bucket() == index).alias(name)
            for index, name in enumerate(count_columns)
        ),
        F.avg("fwd_ret_1d").alias("ret"),
    )
    return daily_stats.withColumn("growth", growth(by=["sector"])).drop("ret")


def information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cross-sectional rank correlation between RSI and next-day returns."""
    n_tickers = count_tickers(load_stored_prices(spark, data_dir))
    return cross_section.rank_correlation(
        load_rsi_panel(spark, data_dir), *_RSI_RETURN_COLUMNS, n_tickers
    )


def momentum_quintile_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Sequence[int] = (1, 5, 21, 63, 252),
) -> DataFrame:
    """Assign tickers to daily momentum quintiles and summarize each quintile's next-day returns."""
    prices = load_stored_prices(spark, data_dir)
    panel = with_returns(align_to_calendar(prices), sorted({1, *lookbacks})).dropna(
        subset=_RETURN_COLUMNS
    )
    n_tickers = count_tickers(prices)
    panel = cross_section.repartition_by_date(panel, n_tickers)
    momentum = stack_periods(
        panel, "ret", lookbacks, "lookback", keep=[*TICKER_DATE_KEY, "fwd_ret_1d"]
    )
    daily_returns = (
        cross_section.with_quantile(momentum, "ret", 5, n_tickers, by=["lookback"])
        .groupBy("lookback", F.col("quantile").alias("quintile"), "trade_date")
        .agg(F.avg("fwd_ret_1d").alias("ret"))
    )
    return daily_returns.groupBy("lookback", "quintile").agg(
        F.count("*").alias("n_days"),
        stats.annual_return("ret").alias("ann_return"),
        stats.sharpe("ret").alias("sharpe"),
    )


def signal_decay(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = (1, 2, 5, 10, 21, 63),
) -> DataFrame:
    """Summarize forward returns at each horizon after a ticker becomes oversold."""
    panel = with_returns(
        align_to_calendar(load_stored_prices(spark, data_dir)),
        [1],
        sorted({1, *horizons}),
    )
    events = entries(with_rsi(panel.dropna(subset=_RETURN_COLUMNS)), is_oversold())
    return (
        stack_periods(events, "fwd_ret", horizons, "horizon")
        .groupBy("horizon")
        .agg(
            F.count("*").alias("n_events"),
            F.avg("fwd_ret").alias("mean_ret"),
            F.expr("count_if(fwd_ret > 0) / count(*) AS hit_rate"),
        )
    )


def signal_premia(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[int] = (1, 21, 252),
    min_rows: int = 10,
) -> DataFrame:
    """Test whether RSI predicts next-day returns after controlling for momentum.

    Returns each feature's mean coefficient and t-statistic from daily cross-sectional regressions.
    """
    momentum = with_returns(
        align_to_calendar(load_stored_prices(spark, data_dir)), sorted({1, *periods})
    )
    panel = with_rsi(momentum.dropna(subset=_RETURN_COLUMNS))
    return estimate_feature_premia(
        panel, [*(f"ret_{n}d" for n in periods), "rsi"], min_rows
    )


def signal_lookahead_audit(
    spark: SparkSession, data_dir: str, *, window: int = RSI_WINDOW
) -> DataFrame:
    """Check for look-ahead bias by comparing point-in-time RSI with RSI from corrected prices.

    A day is `flipped` if later corrections added or removed its buy signal.
    """
    comparison = compute_known_and_final_rsi(
        get_close_quotes(read_table(spark, data_dir, "bars")), window
    )
    return comparison.withColumn(
        "flipped", is_oversold("known_rsi") != is_oversold("final_rsi")
    )
