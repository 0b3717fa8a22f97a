"""Build return features from the stored prices and join external model scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.numeric import is_finite
from tickerloom.operators import callbacks, returns, scores
from tickerloom.operators.calendar import (
    TICKER_DATE_KEY,
    align_to_calendar,
    count_tickers,
)
from tickerloom.operators.callbacks import SeriesFunction
from tickerloom.operators.cross_section import standardize_and_rank
from tickerloom.operators.reshape import join_features
from tickerloom.plans.inputs import load_daily_panel, load_stored_prices
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import read_table

# One day, week, month, quarter, half year and year, in trading days.
MOMENTUM_PERIODS = (1, 5, 21, 63, 126, 252)


def returns_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Sequence[int] = (1, 2),
) -> DataFrame:
    """Write next-day returns and momentum over `periods` to `returns_panel`.

    Only complete rows are kept. Duplicate or non-positive periods raise `ValueError`.
    """
    panel = returns.build_momentum_panel(load_stored_prices(spark, data_dir), periods)
    return OutputDirectory(spark, output_dir).save("returns_panel", panel)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard panel: rows that have both a daily and a next-day return."""
    return load_daily_panel(spark, data_dir)


def returns_panel_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel without forward-filling, so trading halts add no spurious zero returns."""
    return returns.build_momentum_panel(
        load_stored_prices(spark, data_dir), [1], fill=False
    )


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the next-day return for every ticker and date, without dropping rows."""
    return returns.build_momentum_panel(load_stored_prices(spark, data_dir), [])


def momentum_returns(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = MOMENTUM_PERIODS
) -> DataFrame:
    """Compute trailing returns over `periods`, starting at each ticker's first price."""
    filled_prices = (
        align_to_calendar(load_stored_prices(spark, data_dir))
        .select(*TICKER_DATE_KEY, "filled_price")
        .dropna()
    )
    return returns.with_returns(filled_prices, periods, horizons=()).drop(
        "filled_price"
    )


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to month ends, with each ticker's monthly and year-to-date return."""
    return returns.month_end_returns(load_stored_prices(spark, data_dir))


def panel_preview(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first `count` rows of the panel, ordered by ticker and date."""
    preview = load_daily_panel(spark, data_dir).orderBy(*TICKER_DATE_KEY).limit(count)
    return preview.select(
        F.row_number().over(Window.orderBy(*TICKER_DATE_KEY)).alias("row_no"), "*"
    )


def feature_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine daily returns and external model scores with a full outer join."""
    daily_returns = momentum_returns(spark, data_dir, periods=[1]).dropna()
    return join_features(
        daily_returns, scores.pivot_scores(read_table(spark, data_dir, "model_scores"))
    )


def model_scores_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each model's latest score to every priced ticker and date, without look-ahead."""
    price_keys = (
        load_stored_prices(spark, data_dir)
        .where(is_finite("close_price"))
        .select(*TICKER_DATE_KEY)
    )
    return scores.join_scores_as_of(
        price_keys, read_table(spark, data_dir, "model_scores")
    )


def per_ticker_transform(
    spark: SparkSession,
    data_dir: str,
    *,
    functions: Mapping[str, SeriesFunction] | None = None,
) -> DataFrame:
    """Apply pandas functions to each ticker's return series; defaults to Wilder's smoothed RSI.

    Each function adds a column named after its key. Dates missing from its result are null.
    """
    panel = load_daily_panel(spark, data_dir).drop("fwd_ret_1d")
    functions = functions or {"smoothed_rsi": callbacks.smoothed_rsi}
    return callbacks.transform_by_ticker(panel, "ret_1d", functions)


def per_date_transform(
    spark: SparkSession,
    data_dir: str,
    *,
    functions: Mapping[str, SeriesFunction] | None = None,
) -> DataFrame:
    """Transform each date's cross-section of returns; defaults to `z_score` and `pct_rank`.

    The default runs in the JVM and splits large cross-sections. Pandas `functions` override it:
    each maps one date's values to a result of the same length, added as a column named after its key.
    """
    panel = load_daily_panel(spark, data_dir).drop("fwd_ret_1d")
    if functions:
        return callbacks.transform_by_date(panel, "ret_1d", functions)
    return standardize_and_rank(
        panel, "ret_1d", count_tickers(load_stored_prices(spark, data_dir))
    )
