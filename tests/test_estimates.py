"""Tests that sketch, sampling and bootstrap estimates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, make_df, run_sql, collect_sorted
from tickerloom.models.bootstrap import bootstrap_sharpe_intervals
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.distribution import (
    estimate_tickers_by_period,
    stratified_sample,
)
from tickerloom.plans import estimates


def assert_near_percentile(row, values):
    """Assert that the percentile estimate has a rank error of at most 0.1%."""
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((row.percent / 100 - 0.001) * n), 1)
    max_rank = min(math.ceil((row.percent / 100 + 0.001) * n) + 1, n)
    assert row.n_rows == n
    assert (
        sorted_values[min_rank - 1] - 1e-12
        <= row.estimate
        <= sorted_values[max_rank - 1] + 1e-12
    )


def test_oversold_quartiles(spark, data_dir, panel):
    rows = estimates.approx_oversold_quartiles(spark, data_dir).collect()
    assert len({(row.column_name, row.percent) for row in rows}) == len(rows) == 9
    for row in rows:
        assert_near_percentile(row, panel.loc[panel.rsi < 30, row.column_name])


def test_return_tails_with_totals(spark, data_dir, panel):
    sectors = (
        run_sql("SELECT * FROM listings", data_dir)
        .to_pandas()
        .set_index("ticker")
        .sector
    )
    sector = panel.ticker.map(sectors).fillna("unknown")
    year = panel.trade_date.dt.year
    grouping_sets = [
        panel.assign(sector=s, year=y) for s in (sector, "(all)") for y in (year, 0)
    ]
    groups = dict(list(pd.concat(grouping_sets).groupby(["sector", "year"]).ret_1d))
    rows = estimates.approx_return_tails(spark, data_dir).collect()
    expected_keys = [
        (*group, percent) for group in groups for percent in (1, 5, 95, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    for row in rows:
        assert_near_percentile(row, groups[row.sector, row.year])


def test_ticker_coverage(spark, data_dir):
    statement = """
        SELECT label, count(*), count(DISTINCT ticker) FROM (
            SELECT ticker, unnest([trade_date::VARCHAR, strftime(trade_date, '%Y-%m'),
                                   strftime(trade_date, '%Y'), 'all']) AS label
            FROM bars WHERE field = 'Close' AND isfinite(field_value))
        GROUP BY ALL ORDER BY ALL"""
    exact = run_sql(statement, data_dir).to_pandas().values
    estimated = collect_sorted(estimates.approx_ticker_coverage(spark, data_dir))
    for (label, n_rows, n_tickers), actual in zip(exact, estimated, strict=True):
        assert actual == (label, n_rows, pytest.approx(n_tickers, rel=0.03, abs=2))


def test_ticker_coverage_at_high_cardinality(spark):
    df = spark.range(400_000).select(
        F.expr("string(id % 100000) AS ticker"), F.lit(day(1)).alias("trade_date")
    )
    for row in estimate_tickers_by_period(df).collect():
        assert (row.n_rows, row.approx_tickers) == (
            400_000,
            pytest.approx(100_000, rel=0.03),
        )


def test_scatter_sample_matches_bucket_distributions(spark, data_dir, panel):
    sample = (
        estimates.scatter_sample(spark, data_dir)
        .toArrow()
        .to_pandas(date_as_object=False)
    )
    buckets = panel.groupby(
        pd.cut(panel.rsi, [0, 30, 70, 100], labels=False, include_lowest=True)
    )
    assert set(sample.bucket) == set(buckets.size().index)
    for bucket_id, population in buckets:
        bucket_sample = sample[sample.bucket == bucket_id]
        matched = bucket_sample.merge(
            population,
            on=TICKER_DATE_KEY,
            suffixes=("_drawn", ""),
            validate="one_to_one",
        )
        assert len(matched) == len(bucket_sample) == min(len(population), 1000)
        np.testing.assert_allclose(matched.rsi_drawn, matched.rsi)
        np.testing.assert_allclose(
            bucket_sample.sample_weight, len(population) / len(bucket_sample)
        )
        for column in ("rsi", "fwd_ret_1d", "trade_date"):
            population_cdf, sample_cdf = (
                np.searchsorted(np.sort(pdf[column]), population[column], "right")
                / len(pdf)
                for pdf in (population, matched)
            )
            assert np.abs(population_cdf - sample_cdf).max() <= 0.08


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000).withColumn("kind", F.expr("IF(id < 7, 0, 1)"))
    sample = stratified_sample(df, "kind", ["id"], 50)
    assert_same_rows(sample, stratified_sample(df.repartition(3), "kind", ["id"], 50))
    assert collect_sorted(sample) != collect_sorted(
        stratified_sample(df, "kind", ["id"], 50, seed=1)
    )
    assert collect_sorted(sample.groupBy("kind").count()) == [(0, 7), (1, 50)]


def test_bootstrap_intervals_match_reference_with_more_resamples(
    spark, data_dir, panel
):
    returns_by_series = {
        "benchmark": panel.fwd_ret_1d,
        "rsi": panel.fwd_ret_1d.where(panel.rsi < 30, 0),
    }
    rows = estimates.sharpe_bootstrap(spark, data_dir).collect()
    assert sorted(row.series for row in rows) == sorted(returns_by_series)
    for row in rows:
        daily_returns = returns_by_series[row.series].groupby(panel.trade_date).mean()
        resamples = np.random.default_rng(0).choice(
            daily_returns, (30_000, len(daily_returns))
        )
        sharpe_ratios = (
            math.sqrt(252) * resamples.mean(axis=1) / resamples.std(axis=1, ddof=1)
        )
        assert row.sharpe == pytest.approx(
            math.sqrt(252) * daily_returns.mean() / daily_returns.std()
        )
        assert 0.015 < np.mean(sharpe_ratios < row.lower_limit) < 0.035
        assert 0.965 < np.mean(sharpe_ratios < row.upper_limit) < 0.985


def test_bootstrap_ignores_undefined_resamples(spark):
    series = {"constant": [0.1] * 7, "single": [0.1], "pair": [0.1, 0.3]}
    rows = [
        (name, day(n), ret)
        for name, rets in series.items()
        for n, ret in enumerate(rets)
    ]
    intervals = bootstrap_sharpe_intervals(
        make_df(spark, "series string, trade_date date, ret double", rows)
    )
    expected_sharpe = pytest.approx(math.sqrt(252 * 2))
    assert collect_sorted(intervals) == [
        ("constant", None, None, None),
        ("pair", expected_sharpe, expected_sharpe, expected_sharpe),
        ("single", None, None, None),
    ]
