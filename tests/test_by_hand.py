"""Tests for jobs on small tables, using hand-computed results instead of reference SQL."""

import datetime as dt

import numpy as np
import pytest

from tests.support import (
    NAN,
    day,
    make_df,
    timestamp_on_day,
    price_rows,
    collect_sorted,
    write_tables,
)
from tickerloom.catalog import all_jobs
from tickerloom.models.premia import estimate_feature_premia
from tickerloom.operators.risk import compute_growth_drawdowns

# Fourteen gains of 1% and fourteen losses of 10% give an initial RSI of 100 / 11.
WARM_UP = [0.01, -0.1] * 14


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_sorted(
        all_jobs()[name](spark, write_tables(tmp_path, **tables))
    )


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


def path(returns: list[float], first_day: int = 1) -> list[tuple]:
    closes = np.cumprod([100, *(1 + np.array(returns))])
    return [
        ("A", day(day_number), close)
        for day_number, close in enumerate(closes, first_day)
    ]


def closes(download_id: int, prices: list[tuple]) -> list[tuple]:
    return [
        (download_id, *key, "Close", close, timestamp_on_day(download_id))
        for *key, close in prices
    ]


def test_price_spikes_require_reversal(run):
    prices = price_rows(
        A=[10, 100, 11], B=[10, 100, 60], C=[10, NAN, 0, 12], D=[10, 15, 10]
    )
    expected = [("A", day(2), 100, 10, 11), ("C", day(3), 0, 10, 12)]
    assert run("price_spikes", price_history=prices) == expected


def test_growth_drawdowns_include_initial_decline_and_total_loss(spark, run):
    rows = price_rows(lost=[1.1, 1.21, 0], opening=[0.5, 0.55, 0.6], short=[-0.5, 1])
    curves = make_df(spark, "series string, trade_date date, growth double", rows)
    assert collect_sorted(compute_growth_drawdowns(curves)) == [
        ("lost", day(2), day(3), None, -1, 1),
        ("opening", day(0), day(1), None, -0.5, 3),
        ("short", day(0), day(1), day(2), -1.5, 1),
    ]
    assert run(
        "strategy_drawdowns", price_history=price_rows(A=[10, 10, 5, 12, 0])
    ) == [
        ("benchmark", day(1), day(2), day(3), -0.5, 1),
        ("benchmark", day(3), day(4), None, -1, 1),
    ]


def test_reverted_close_creates_new_version(run):
    downloads = enumerate([5, 5, 6, NAN, 5], 1)
    bars = [
        bar for n, close in downloads for bar in closes(n, price_rows(A=[close], B=[1]))
    ]
    assert run("close_revisions", bars=bars * 2) == [
        ("A", day(1), 1, 5, 2, timestamp_on_day(1), timestamp_on_day(3)),
        ("A", day(1), 2, 6, 1, timestamp_on_day(3), timestamp_on_day(5)),
        ("A", day(1), 3, 5, 1, timestamp_on_day(5), None),
    ]


def test_bar_validation_reports_first_failed_rule(run):
    saturday = day(6)
    cases = [
        (day(1), {"Close": 2, "High": 2, "Low": NAN, "Volume": 0}, None),
        (saturday, {"close": 2, "Open": -1}, "missing_close"),
        (day(1), {"Close": 2, "Open": 0, "Volume": -1}, "non_positive_price"),
        (day(1), {"Close": 2, "High": 1, "Volume": -1}, "negative_volume"),
        (day(1), {"Close": 2, "High": 1, "Low": 3}, "high_below_low"),
        (saturday, {"Close": 2, "Low": 3}, "close_outside_range"),
        (saturday, {"Close": 2}, "weekend"),
    ]
    bars, expected = [], []
    for n, (date, fields, reason) in enumerate(cases):
        bars += [
            (n, "A", date, field, value, timestamp_on_day(9))
            for field, value in fields.items()
        ] * 2
        expected += [(n, "A", date, reason, fields.get("Close"))] if reason else []
    assert run("bar_validation", bars=bars) == expected


def test_reconciliation_counts_and_median(run):
    stored = price_rows(A=[10, 20, 0, 40, 50], B=[1, NAN])
    bars = closes(1, price_rows(A=[99])) + closes(
        2, price_rows(A=[10, 40, 7, NAN, ..., 60])
    )
    expected = [("A", 2, 1, 1, 2, 1.5), ("B", 1, 0, 0, 0, None)]
    assert run("store_reconciliation", price_history=stored, bars=bars) == expected


def test_monthly_returns_forward_fill_missing_months(run):
    prices = [
        ("A", day(n), close) for n, close in [(0, 100), (5, 90), (20, 110), (70, 55)]
    ]
    assert run("monthly_returns", price_history=prices) == approx_rows(
        ("A", dt.date(2023, 12, 1), 1, 100, None, None),
        ("A", dt.date(2024, 1, 1), 2, 110, 0.1, 0.1),
        ("A", dt.date(2024, 2, 1), 0, 110, 0.0, 0.1),
        ("A", dt.date(2024, 3, 1), 1, 55, -0.5, -0.45),
    )


def test_five_tickers_map_to_distinct_quintiles(run):
    closes_by_ticker = {
        ticker: [100, 100 + n, (100 + n) * (1 - n / 100)]
        for n, ticker in enumerate("EDCBA")
    }
    expected = [(1, n + 1, 1, -2.52 * n, None) for n in range(5)]
    actual = run(
        "momentum_quintile_returns", price_history=price_rows(**closes_by_ticker)
    )
    assert actual == approx_rows(*expected)


def test_signal_decay_after_single_oversold_day(run):
    actual = run("signal_decay", price_history=path([*WARM_UP, 0.5, -0.5]))
    assert actual == approx_rows((1, 1, 0.5, 1), (2, 1, -0.25, 0))


def test_walk_forward_uses_best_threshold_from_previous_year(run):
    # The 50% gain raises the RSI to 31, so only thresholds 35 and 40 capture the year's final 2%.
    prices = path([*WARM_UP, 0.5, 0.02, -0.2], first_day=-29)
    assert run("walk_forward_threshold", price_history=prices) == approx_rows(
        (2024, 35, 53.0, -20.0)
    )


def test_current_constituents_introduce_survivorship_bias(run):
    def make_page(day_number: int, tickers: str) -> tuple:
        # Build a synthetic constituents page.
        rows = "".join(f"<tr><td>{cell}</td></tr>" for cell in ["Symbol", *tickers])
        return (
            day_number,
            "IX",
            "url",
            timestamp_on_day(day_number, 12),
            200,
            f"<table>{rows}</table>",
        )

    prices = price_rows(A=[10, 10, 11, 22], B=[10, 10, 5, 5])
    pages = [make_page(1, "AB"), make_page(2, "A")]
    assert run(
        "point_in_time_benchmark", price_history=prices, constituent_pages=pages
    ) == approx_rows(
        ("IX", "as_listed", 2024, 2, 60.0), ("IX", "current", 2024, 2, 120.0)
    )


def test_late_correction_invalidates_buy_signal(run):
    # Halving the first close turns the first gain into 102%: gains add up to 1.15, losses to 1.4.
    bars = closes(30, path(WARM_UP)[:9]) + closes(31, path(WARM_UP))
    bars += closes(32, price_rows(A=[50]))
    corrected_rsi = 100 * 1.15 / 2.55
    assert run("signal_lookahead_audit", bars=bars) == approx_rows(
        ("A", day(30), day(9), None, None, False),
        ("A", day(31), day(29), 100 / 11, corrected_rsi, True),
        ("A", day(32), day(29), corrected_rsi, corrected_rsi, False),
    )


def test_premia_average_known_coefficients_and_skip_dates_without_valid_fit(spark):
    grid = [(x, y) for x in (0, 1, 3) for y in (1, 2)]
    rows = [(day(n), x, y, n + 2 * n * x - y / n) for n in (1, 2) for x, y in grid]
    rows += [(day(3), x, 2 * x + 0.1, y) for x, y in grid] + [
        (day(4), x, 0.1, y) for x, y in grid
    ]
    rows += [(day(5), x, y, x * y) for x, y in grid[:5]] + [(day(5), None, 1, 1)]
    panel = make_df(
        spark, "trade_date date, x double, y double, fwd_ret_1d double", rows
    )
    assert collect_sorted(
        estimate_feature_premia(panel, ["x", "y"], min_rows=6)
    ) == approx_rows(
        ("intercept", 2, 1.5, 3.0), ("x", 2, 3.0, 3.0), ("y", 2, -0.75, -3.0)
    )
