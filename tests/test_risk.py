"""Test rolling risk, correlation and risk parity against dense NumPy reference computations."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import NAN, day, make_df, price_rows, run_sql, collect_sorted
from tickerloom.models.risk_parity import equal_risk_weights
from tickerloom.operators import similarity
from tickerloom.operators.components import connected_components
from tickerloom.operators.risk import compute_drawdowns, rolling_volatility_and_beta
from tickerloom.plans import risk
from tickerloom.settings import BLOCK_SERIES


@pytest.fixture(scope="module")
def last_year(panel) -> pd.DataFrame:
    """Return the last 252 daily returns, with one column per eligible ticker."""
    wide_pdf = panel.pivot(index="trade_date", columns="ticker", values="ret_1d").tail(
        252
    )
    return wide_pdf.loc[:, wide_pdf.notna().all() & (wide_pdf.nunique() > 1)]


def vector_table(spark, returns: pd.DataFrame):
    unit_vectors = (returns - returns.mean()) / np.linalg.norm(
        returns - returns.mean(), axis=0
    )
    columns = {
        "ticker": list(returns),
        "volatility": returns.std(),
        "vector": list(unit_vectors.values.T),
    }
    return spark.createDataFrame(pa.table(columns))


def exact_correlated_pairs(returns: pd.DataFrame, threshold: float) -> dict:
    return {
        (a, b): r
        for (a, b), r in returns.corr().stack().items()
        if a < b and r >= threshold
    }


def assert_high_recall(pairs, expected):
    actual = {(a, b): correlation for a, b, correlation in pairs}
    assert len(actual) == len(pairs) >= len(expected) - len(expected) // 10
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def assert_equal_risk(weights: pd.DataFrame, returns: pd.DataFrame):
    for _, members in weights.groupby("watchlist_id"):
        sample_cov = returns[members.ticker].cov().values
        w = members.weight.values
        shrunk_cov = 0.9 * sample_cov + 0.1 * np.diag(np.diag(sample_cov))
        variance = w @ shrunk_cov @ w
        assert w.min() > 0 and w.sum() == pytest.approx(1)
        np.testing.assert_allclose(w * (shrunk_cov @ w), variance / len(w), rtol=1e-9)
        np.testing.assert_allclose(
            members.portfolio_vol, math.sqrt(252 * variance), rtol=1e-9
        )


def test_drawdown_ends_when_price_recovers_to_peak(spark):
    prices = price_rows(A=[10, 8, NAN, 0, 8, 10, 10, 9, 12, 11])
    assert collect_sorted(
        compute_drawdowns(make_df(spark, "price_history", prices))
    ) == [
        ("A", day(1), day(2), day(6), pytest.approx(-0.2), 2),
        ("A", day(7), day(8), day(9), pytest.approx(-0.1), 1),
        ("A", day(9), day(10), None, pytest.approx(-1 / 12), 1),
    ]


def test_rolling_risk_is_unaffected_by_outlier_outside_window(spark):
    returns = [
        0.01,
        1e12,
        0.02,
        -0.01,
        0.03,
        0.01,
        0,
        0,
        0,
        0,
        0,
        0,
        0.1,
        0.1,
        0.1,
        0.1,
        0.1,
    ]
    df = make_df(
        spark, "ticker string, trade_date date, ret_1d double", price_rows(A=returns)
    )
    actual = collect_sorted(rolling_volatility_and_beta(df, window=4))
    windows = np.lib.stride_tricks.sliding_window_view(returns, 4)
    for (*_, volatility, beta), window in zip(actual, windows, strict=True):
        abs_tolerance = 1e-15 if window.any() else 0
        assert volatility == pytest.approx(
            math.sqrt(252) * window.std(ddof=1), 1e-12, abs_tolerance
        )
        assert beta == (pytest.approx(1) if np.ptp(window) else None)


def test_return_window_skips_dates_missing_from_panel(spark):
    prices = price_rows(
        A=[1, 2, 3, 5, 4, 0, 6, 7, 9], B=[..., ..., ..., 5, 4, 0, 6, 7, 9]
    )
    (row,) = similarity.build_return_vectors(
        make_df(spark, "price_history", prices), n_dates=3
    ).collect()
    assert row.ticker == "A"
    assert row.volatility == pytest.approx(np.std([5 / 3, 4 / 5, 7 / 6], ddof=1))


def test_similar_tickers(spark, data_dir, last_year):
    pairs = risk.approx_similar_tickers(spark, data_dir).collect()
    assert_high_recall(pairs, exact_correlated_pairs(last_year, 0.8))


def test_lsh_finds_near_threshold_pairs_among_many_tickers(spark, configure):
    configure(BLOCK_SERIES.key, 150)
    base_returns, noise = np.random.default_rng(1).standard_normal((2, 100, 600))
    returns = pd.DataFrame(
        np.hstack([base_returns, base_returns + 0.7 * noise])
    ).add_prefix("T")
    expected = exact_correlated_pairs(returns, 0.8)
    assert (
        len(expected) > 300
        and similarity.choose_lsh_parameters(1200 / 150, 0.8, 1e-3)[1] > 1
    )
    pairs = similarity.find_similar_pairs(vector_table(spark, returns), 0.8).collect()
    assert_high_recall(pairs, expected)
    assert len(pairs) >= 0.99 * len(expected)


def test_duplicate_vectors_yield_sparse_edges_and_break_peer_ties_by_ticker(
    spark, configure
):
    configure(BLOCK_SERIES.key, 100)
    returns = pd.DataFrame({f"T{n:03}": np.arange(9.0) * (n + 1) for n in range(300)})
    vectors_df = vector_table(spark, returns).selectExpr("*", "'one' AS sector")
    assert (
        299
        <= similarity.find_spanning_edges(vectors_df, ["sector"], 0.7).count()
        < 3 * 300
    )
    peers_df = similarity.find_nearest_peers(vectors_df, ["sector"], 2).where(
        "ticker IN ('T001', 'T250')"
    )
    assert [row[2] for row in collect_sorted(peers_df)] == [
        "T000",
        "T002",
        "T000",
        "T001",
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = np.random.default_rng(2).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((399, n) for n in range(300, 400)),
        (7, 7),
        (301, 399),
    ]
    nodes_df = make_df(
        spark, "node int", [(n,) for n in [*chain, *range(300, 400), 999]]
    )
    components_df = connected_components(
        nodes_df, make_df(spark, "node int, neighbour int", edges)
    )
    sizes = collect_sorted(components_df.groupBy("root", "size").count())
    assert sizes == [(0, 200, 200), (300, 100, 100), (999, 1, 1)]


def test_principal_factor(spark, data_dir, last_year):
    eigenvalues, eigenvectors = np.linalg.eigh(last_year.corr())
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    explained_variance_ratio = eigenvalues[-1] / len(eigenvalues)
    expected = [
        pytest.approx((*pair, explained_variance_ratio))
        for pair in sorted(zip(last_year, loadings))
    ]
    assert collect_sorted(risk.principal_factor(spark, data_dir)) == expected


def test_risk_parity(spark, data_dir, last_year):
    entries = run_sql("SELECT DISTINCT * FROM watchlists", data_dir).to_pandas()
    weights = risk.risk_parity_weights(spark, data_dir).toPandas()
    expected = entries[entries.ticker.isin(last_year.columns)]
    assert sorted(weights[expected.columns].values.tolist()) == sorted(
        expected.values.tolist()
    )
    assert_equal_risk(weights, last_year)


@pytest.mark.parametrize("block_size", [1000, 25], ids=["in one task", "across tasks"])
def test_risk_parity_with_hedges_and_more_tickers_than_dates(
    spark, configure, block_size
):
    configure(BLOCK_SERIES.key, block_size)
    rng = np.random.default_rng(4)
    market_component = rng.standard_normal((20, 1)) * rng.uniform(-1, 4, 80)
    returns = pd.DataFrame(
        (market_component + rng.standard_normal((20, 80))) * rng.lognormal(size=80)
    )
    returns = returns.add_prefix("T")
    entries = [
        *((1, ticker) for ticker in returns),
        (2, "T0"),
        (3, "T0"),
        (3, "T1"),
        (4, "NONE"),
    ]
    weights_df = equal_risk_weights(
        make_df(spark, "watchlists", entries), vector_table(spark, returns)
    )
    weights = weights_df.toPandas()
    assert weights.groupby("watchlist_id").size().to_dict() == {1: 80, 2: 1, 3: 2}
    assert_equal_risk(weights, returns)
