"""Test calendar alignment, returns and performance on datasets small enough to verify by hand."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    day,
    make_df,
    price_rows,
    collect_sorted,
    values,
)
from tickerloom.operators import calendar, performance, returns
from tickerloom.operators.reshape import to_long, to_wide

DATES = [dt.date(2023, 12, n) for n in (27, 28, 29)] + [
    dt.date(2024, 1, n) for n in (2, 3, 4)
]

# Covers an unchanged close, a mid-series gap, a late listing, a delisting and a year boundary.
CLOSES = {
    "AAA": [100, 110, 99, 99, 118.8, 95.04],
    "BBB": [50, None, 60, 45, 54, 54],
    "CCC": [..., ..., 20, 25, NAN, ...],
}

HISTORIES = st.dictionaries(
    st.sampled_from("ABC"),
    st.lists(
        st.sampled_from([..., None, NAN, INF, 0, -2, 1, 2, 3, 5]),
        min_size=4,
        max_size=9,
    ),
    min_size=2,
)


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        (ticker, DATES[date.day - 1], close)
        for ticker, date, close in price_rows(**CLOSES)
    ]
    return make_df(spark, "price_history", rows)


def test_prices_are_forward_filled_but_not_backfilled(prices):
    aligned_df = calendar.align_to_calendar(prices).where("ticker = 'CCC'")
    assert values(aligned_df, "close_price") == [None, None, 20, 25, None, None]
    assert values(aligned_df, "filled_price") == [None, None, 20, 25, 25, 25]
    assert values(aligned_df, "stale_dates") == [None, None, 0, 0, 1, 2]


def test_gaps_start_after_first_price(prices):
    assert collect_sorted(calendar.gaps(prices)) == [
        ("BBB", DATES[1], DATES[1], 1, 50, 60),
        ("CCC", DATES[4], DATES[5], 2, 25, None),
    ]


def test_gap_yields_zero_return_then_accumulated_return(prices):
    panel_df = returns.build_daily_panel(prices)
    expected_daily = [0.1, -0.1, 0, 0.2, 0, 0.2, -0.25, 0.2, 0.25, 0]
    expected_forward = [-0.1, 0, 0.2, -0.2, 0.2, -0.25, 0.2, 0, 0, 0]
    assert values(panel_df, "ret_1d") == pytest.approx(expected_daily)
    assert values(panel_df, "fwd_ret_1d") == pytest.approx(expected_forward)


@pytest.mark.parametrize(
    ("periods", "fill", "counts"),
    [
        ([1], True, [4, 4, 2]),
        ([1, 2], True, [3, 3, 1]),
        ([], True, [6, 6, 6]),
        ([1], False, [4, 2]),
    ],
)
def test_momentum_panel_row_counts_per_ticker(prices, periods, fill, counts):
    panel_df = returns.build_momentum_panel(prices, periods, fill)
    assert values(panel_df.groupBy("ticker").count(), "count") == counts


@pytest.mark.parametrize("periods", [[1, 1], [0], [-2], [1.5], [True]])
def test_rejects_invalid_periods(prices, periods):
    with pytest.raises(ValueError, match="periods must"):
        returns.build_momentum_panel(prices, periods)


def test_density_filter_counts_only_finite_prices(spark):
    rows = price_rows(A=[1] * 99 + [NAN, INF, None], B=[0] * 100, C=[-1] * 101)
    dense_df = calendar.filter_dense_tickers(make_df(spark, "price_history", rows))
    assert collect_sorted(dense_df.select("ticker").distinct()) == [("B",), ("C",)]


def test_calendar_raises_when_date_limit_is_exceeded(spark):
    dates_df = spark.range(calendar.MAX_CALENDAR_DATES + 1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("trade_date")
    )
    with pytest.raises(Exception, match="the calendar has more than"):
        calendar.build_trading_calendar(dates_df).collect()


def test_benchmark_report(prices):
    daily_df = performance.benchmark_returns(returns.build_daily_panel(prices))
    curve_df = performance.with_growth(daily_df)
    assert values(curve_df, "growth") == pytest.approx(
        [1.05, 0.91875, 1.04125, 0.971833]
    )
    assert values(curve_df, "ytd_pct") == pytest.approx(
        [5, -8.125, 13.333333, 5.777778]
    )
    yearly_returns = values(performance.yearly_returns(daily_df), "return_pct", "year")
    assert yearly_returns == pytest.approx([-8.125, 5.777778])
    assert collect_sorted(performance.metrics(daily_df), "cagr_pct", "sharpe") == [
        (3342.31, -0.29)
    ]
    assert collect_sorted(performance.metrics(daily_df, base="unit"), "cagr_pct") == [
        (-83.47,)
    ]


def test_undefined_metrics_are_null(spark):
    rows = price_rows(
        constant=[0.0, 0.0, 0.0],
        negative_ratio=[0.1, 0.1, -3.0],
        one_date=[0.1],
        ruined_early=[0.1, -1.0, 0.1],
        ruined_late=[0.1, 0.1, -1.0],
    )
    daily_df = make_df(spark, "series string, trade_date date, ret double", rows)
    metrics_df = performance.metrics(daily_df)
    assert values(metrics_df, "cagr_pct", "series") == [0, None, None, None, -100]
    assert values(metrics_df.where("sharpe IS NULL"), "series", "series") == [
        "constant",
        "one_date",
    ]


def test_pivot_round_trip_preserves_gaps_and_special_characters(spark):
    closes = {"A.B": [1.5, None, 3], "a.b": [..., 2, NAN], "C`D": [4, 5, 6]}
    long_df = make_df(spark, "price_history", price_rows(**closes))
    wide_df = to_wide(long_df, list(closes))
    assert wide_df.columns == ["trade_date", *closes]
    assert_same_rows(
        to_long(wide_df), calendar.align_to_calendar(long_df).select(*long_df.columns)
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(HISTORIES, st.integers(1, 4))
def test_daily_panel_implementations_match_pandas(spark, histories, start_day):
    rows = price_rows(**histories, ANCHOR=[None] * 4)
    long_pdf = pd.DataFrame(rows, columns=["ticker", "trade_date", "close"]).astype(
        {"close": float}
    )
    wide_pdf = long_pdf.pivot(index="trade_date", columns="ticker", values="close")
    filled_pdf = wide_pdf.replace(INF, NAN).ffill()
    daily_pdf = filled_pdf / filled_pdf.shift().replace(0, NAN) - 1
    panel_pdf = pd.DataFrame(
        {"forward": daily_pdf.shift(-1).unstack(), "daily": daily_pdf.unstack()}
    ).dropna()
    expected = sorted(panel_pdf.reset_index().itertuples(index=False, name=None))

    prices_df = make_df(spark, "price_history", rows)
    assert collect_sorted(returns.build_daily_panel(prices_df)) == expected
    assert collect_sorted(returns.build_momentum_panel(prices_df, [1])) == expected
    recent_df = returns.build_daily_panel(
        calendar.prices_since(prices_df, day(start_day))
    )
    assert collect_sorted(recent_df) == [
        row for row in expected if row[1] > day(start_day)
    ]
