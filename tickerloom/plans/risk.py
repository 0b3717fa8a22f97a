"""Jobs that measure per-ticker risk and co-movement between tickers.

The co-movement jobs use the panel's last 252 dates. A ticker is eligible for them if it has a
row on each of these dates and its returns are not constant.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.statistics import TRADING_DAYS
from tickerloom.models.factor import compute_first_principal_component
from tickerloom.models.risk_parity import equal_risk_weights
from tickerloom.operators import risk, similarity
from tickerloom.operators.components import connected_components
from tickerloom.operators.performance import with_growth
from tickerloom.operators.requests import get_watchlist_members
from tickerloom.plans.inputs import (
    load_standard_series,
    load_daily_panel,
    load_stored_prices,
)
from tickerloom.sources.tables import read_table


def _load_return_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.build_return_vectors(load_stored_prices(spark, data_dir))


def _load_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings").select("ticker", "sector").dropna()


def price_spikes(
    spark: SparkSession, data_dir: str, *, factor: float = 1.5
) -> DataFrame:
    """Detect price spikes that revert immediately and are therefore likely data errors.

    Each adds a large gain and loss to its ticker's RSI, and a spurious profit to the benchmark.
    """
    return risk.detect_price_spikes(load_stored_prices(spark, data_dir), factor)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's drawdown episodes, with their depth and recovery date."""
    return risk.compute_drawdowns(load_stored_prices(spark, data_dir))


def strategy_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drawdown episodes in the growth curves of the benchmark and the oversold strategy."""
    return risk.compute_growth_drawdowns(
        with_growth(load_standard_series(spark, data_dir))
    )


def rolling_risk(
    spark: SparkSession, data_dir: str, *, window: int = TRADING_DAYS
) -> DataFrame:
    """Compute each ticker's rolling volatility and beta to the equal-weighted market."""
    return risk.rolling_volatility_and_beta(load_daily_panel(spark, data_dir), window)


def correlated_peers(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Find each eligible ticker's top `count` sector peers by return correlation."""
    vectors_with_sector = _load_return_vectors(spark, data_dir).join(
        _load_sectors(spark, data_dir), "ticker"
    )
    return similarity.find_nearest_peers(vectors_with_sector, ["sector"], count)


def approx_similar_tickers(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find strongly correlated pairs across the whole market, such as share classes.

    There are no false positives. The false negative rate at the threshold is about 0.1%.
    """
    return similarity.find_similar_pairs(
        _load_return_vectors(spark, data_dir), threshold
    )


def correlation_clusters(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Cluster tickers into connected components of strongly correlated pairs within each sector.

    A large cluster indicates concentration risk that equal weighting hides.
    """
    vectors = _load_return_vectors(spark, data_dir)
    vectors_with_sector = vectors.join(_load_sectors(spark, data_dir), "ticker")
    edges = similarity.find_spanning_edges(vectors_with_sector, ["sector"], threshold)
    clusters = connected_components(vectors.selectExpr("ticker AS node"), edges)
    return clusters.toDF("ticker", "cluster_root", "cluster_size")


def principal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component of returns as a data-driven benchmark."""
    return compute_first_principal_component(_load_return_vectors(spark, data_dir))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal risk contribution weights for each watchlist's eligible members."""
    members = get_watchlist_members(read_table(spark, data_dir, "watchlists"))
    return equal_risk_weights(members, _load_return_vectors(spark, data_dir))
