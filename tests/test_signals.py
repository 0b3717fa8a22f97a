"""Tests for RSI, trading rules, buckets and signal studies on a small, hand-checkable panel."""

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_same_rows,
    day,
    make_df,
    price_rows,
    collect_sorted,
    values,
    write_tables,
)
from tickerloom.functions.signals import bucket, buy_oversold, in_band, is_oversold
from tickerloom.operators import callbacks, distribution, performance, rsi, strategy
from tickerloom.operators.cross_section import standardize_and_rank
from tickerloom.plans.features import per_date_transform

PANEL_SCHEMA = "ticker string, trade_date date, fwd_ret_1d double, ret_1d double"

RETURNS = [0.02, -0.01, 0.04, 0, -0.03, -0.13, 0.01, 0.30, -0.01, -0.01, 0.05]
EXPECTED_RSI_PERIOD_2 = [None] * 4 + [
    60,
    27.272727,
    23.809524,
    65.957447,
    68.888889,
    93.939394,
]


@pytest.fixture(scope="module")
def daily(spark):
    """Daily panel with ticker AAA following `RETURNS` and ticker UP, which has only gains."""
    rows = [("AAA", day(n + 1), RETURNS[n + 1], RETURNS[n]) for n in range(10)]
    return make_df(
        spark, PANEL_SCHEMA, rows + [("UP", day(n + 1), 0.01, 0.01) for n in range(10)]
    )


@pytest.fixture(scope="module")
def rated(daily):
    return rsi.with_rsi(daily, window=2)


def make_numeric_df(spark, numbers):
    return make_df(spark, "id int, x double", enumerate(numbers))


def evaluate(spark, expression, numbers):
    return values(
        make_numeric_df(spark, numbers).withColumn("y", expression), "y", "id"
    )


def test_rsi_window_counts_gains_and_losses_not_days(rated):
    assert values(rated, "rsi") == pytest.approx(EXPECTED_RSI_PERIOD_2 + [None] * 10)


def test_gains_and_losses_are_forward_filled_independently(daily):
    gain_loss_df = rsi.with_gain_loss(daily, window=2).where("ticker = 'AAA'")
    gains = [None, None, 0.03, 0.03, 0.03, 0.03, 0.025, 0.155, 0.155, 0.155]
    losses = [None] * 4 + [-0.02, -0.08, -0.08, -0.08, -0.07, -0.01]
    assert values(gain_loss_df, "avg_gain") == pytest.approx(gains)
    assert values(gain_loss_df, "avg_loss") == pytest.approx(losses)
    assert values(gain_loss_df, "loss_date")[3:8] == [
        None,
        day(5),
        day(6),
        day(6),
        day(6),
    ]


def test_rsi_is_unaffected_by_outlier_outside_window(spark):
    rows = price_rows(A=[1e15, 0.375, -0.875, 0.375, -0.875])
    rsi_df = rsi.with_rsi(
        make_df(spark, "ticker string, trade_date date, ret_1d double", rows), 2
    )
    assert values(rsi_df, "rsi")[-1] == 30


def test_rsi_has_no_lookahead_and_supports_incremental_updates(daily, rated):
    is_history = F.col("trade_date") <= day(7)
    assert_same_rows(rsi.with_rsi(daily.where(is_history), 2), rated.where(is_history))
    new_rsi_df = rsi.compute_incremental_rsi(
        daily.where(is_history), daily.where(~is_history), 2
    )
    assert_same_rows(new_rsi_df, rated.where(~is_history))


def test_rsi_of_30_is_in_oversold_bucket_but_does_not_trigger_buy(spark):
    numbers = [-1, 0, 29.99, 30, 30.01, 70, 70.01, 100, 101, NAN, None]
    assert evaluate(spark, bucket("x"), numbers) == [
        None,
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        None,
        None,
        None,
    ]
    assert evaluate(spark, buy_oversold("x"), numbers) == [1, 1, 1] + [0] * 8


def test_band_includes_lower_bound_and_excludes_upper_bound(spark):
    x, numbers = F.col("x"), [1, 2, 3]
    assert evaluate(spark, in_band(x, F.lit(2), F.lit(3)), numbers) == [
        False,
        True,
        False,
    ]
    assert evaluate(spark, in_band(x, F.lit(NAN), F.lit(None)), numbers) == [
        True,
        True,
        True,
    ]


def test_flat_positions_dilute_strategy_returns(rated):
    series = strategy.returns_with_benchmark(strategy.with_positions(rated)).where(
        "series = 'rsi'"
    )
    assert values(series, "ret") == pytest.approx([0] * 5 + [0.005, 0.15, 0, 0, 0])
    assert performance.metrics(series).first().final_growth == pytest.approx(1.15575)


def test_always_long_matches_benchmark(rated):
    df = strategy.with_positions(rated, lambda _rsi: F.lit(1))
    benchmark, actual = collect_sorted(
        performance.metrics(strategy.returns_with_benchmark(df))
    )
    assert actual[1:] == pytest.approx(benchmark[1:])


def test_extract_trades(rated):
    assert collect_sorted(strategy.extract_trades(rated, is_oversold())) == [
        ("AAA", day(6), day(8), pytest.approx(27.272727), 2, pytest.approx(1.01 * 1.3))
    ]


def test_missing_row_closes_and_reopens_position(spark):
    rows = [
        (*key, 0.1, value)
        for *key, value in price_rows(A=[10, ..., 10, 10], B=[50, 50, 50])
    ]
    panel = make_df(
        spark, "ticker string, trade_date date, fwd_ret_1d double, rsi double", rows
    )
    costs = strategy.net_of_costs(panel, is_oversold(), cost_rate=0.01)
    assert values(costs, "turnover") == [0.5, 0.5, 0.5, 0.5]
    assert values(costs, "net_ret") == pytest.approx([0.045, -0.005, 0.045, 0.095])


def test_bucket_means(rated):
    means = values(distribution.bucket_means(rated, bucket()), "mean_fwd_ret", "bucket")
    assert means == pytest.approx([0.155, -0.05, 0.05])


def test_histogram_includes_maximum_in_last_bin(spark):
    counts = distribution.histogram(
        make_numeric_df(spark, [1, 2, 3, 4, None]), "x", bins=3
    )
    assert collect_sorted(counts) == [(0, 1, 2, 1), (1, 2, 3, 1), (2, 3, 4, 2)]


def test_histogram_expands_range_for_constant_column(spark):
    counts = distribution.histogram(make_numeric_df(spark, [7, 7]), "x", bins=2)
    assert collect_sorted(counts) == [(0, 6.5, 7, 0), (1, 7, 7.5, 2)]


def test_histogram_bins_include_lower_edge(spark):
    edges = [0.1 + n * ((0.7 - 0.1) / 50) for n in range(50)]
    counts = distribution.histogram(make_numeric_df(spark, [*edges, 0.7]), "x")
    assert values(counts, "n_rows", "bin") == [1] * 49 + [2]


def test_correlation_with_constant_column_is_null(spark):
    matrix = distribution.correlations(
        make_numeric_df(spark, [0.1, 0.1, 0.1, None]), ["id", "x"]
    )
    assert [row[2:] for row in collect_sorted(matrix)] == [
        (4, 1),
        (3, None),
        (3, None),
        (3, None),
    ]


def test_quartiles_are_interpolated(spark, either_plan):
    (row,) = collect_sorted(
        distribution.describe(make_numeric_df(spark, [4, 2, None, 1, 3]), ["x"])
    )
    assert row == pytest.approx(("x", 4, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4))


def test_shorter_callback_result_is_aligned_by_date(daily):
    functions = {
        "losses_so_far": lambda returns: returns[returns < 0].cumsum().iloc[::-1]
    }
    actual = values(
        callbacks.transform_by_ticker(daily, "ret_1d", functions), "losses_so_far"
    )
    expected = [None, -0.01, None, None, -0.04, -0.17, None, None, -0.18, -0.19]
    assert actual == pytest.approx(expected + [None] * 10)


def test_smoothed_rsi_requires_full_window():
    assert callbacks.smoothed_rsi(pd.Series([0.1, -0.1]), window=3).empty
    smoothed = callbacks.smoothed_rsi(pd.Series([0.3, -0.1, 0.4]), window=2)
    assert smoothed.tolist() == pytest.approx([75, 275 / 3])


def test_per_date_callbacks_match_builtin_transforms(daily):
    functions = {
        "z_score": lambda returns: (returns - returns.mean()) / returns.std(),
        "pct_rank": lambda returns: returns.rank(pct=True).to_numpy(),
    }
    actual = callbacks.transform_by_date(daily, "ret_1d", functions)
    assert_same_rows(actual, standardize_and_rank(daily, "ret_1d", largest=2))


def test_per_date_transform_handles_large_groups_and_checks_length(
    spark, tmp_path, tiny_limits
):
    prices = price_rows(**{ticker: [1, n + 2, 9] for n, ticker in enumerate("ABCDE")})
    data_dir = write_tables(tmp_path, price_history=prices)
    functions = {
        "unlabelled": lambda returns: pd.Series(2 * returns.to_numpy()),
        "reordered": lambda returns: 2 * returns.iloc[::-1],
        "listed": lambda returns: [2 * value for value in returns],
    }
    actual = per_date_transform(spark, data_dir, functions=functions)
    assert collect_sorted(actual, "ret_1d", *functions) == [
        (n, 2 * n, 2 * n, 2 * n) for n in range(1, 6)
    ]
    with pytest.raises(PythonException, match="4 values for 5"):
        per_date_transform(
            spark, data_dir, functions={"short": lambda x: x.iloc[1:]}
        ).collect()


@pytest.mark.parametrize("make_rule", [callbacks.python_rule, callbacks.series_rule])
def test_python_rule_matches_builtin_rule(rated, make_rule):
    rule = make_rule(lambda value: value < 30)
    assert_same_rows(
        strategy.with_positions(rated, rule), strategy.with_positions(rated)
    )
