"""Test that models match NumPy reference fits and recover known signals in synthetic prices."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    NAN,
    assert_same_rows,
    day,
    make_df,
    timestamp_on_day,
    price_rows,
    run_sql,
    collect_sorted,
    write_tables,
)
from tickerloom.models.direction import fit_logistic_regression
from tickerloom.models.regression import fit_per_ticker
from tickerloom.models.styles import with_clusters
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.plans import forecasts, study
from tickerloom.plans.inputs_sql import TICKER_WINDOW, RSI_PANEL_CTES
from tickerloom.sources.store import OutputDirectory, VersionedDirectory

RSI_PANEL_SCHEMA = "ticker string, fwd_ret_1d double, ret_1d double, rsi double"


def design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf.ret_1d, pdf.rsi])


def least_squares(pdf):
    """Return the OLS coefficients, or None if the design matrix is rank deficient."""
    solution, _, rank, _ = np.linalg.lstsq(design_matrix(pdf), pdf.fwd_ret_1d)
    return solution if rank == 3 else None


def test_ticker_regressions(spark, data_dir, panel):
    ticker_panels = {
        ticker: pdf
        for ticker, pdf in panel.dropna().groupby("ticker")
        if len(pdf) >= 100
    }
    fitted = forecasts.ticker_return_regressions(spark, data_dir).collect()
    assert sorted(row.ticker for row in fitted) == sorted(ticker_panels)
    for row in fitted:
        pdf, expected = ticker_panels[row.ticker], [None] * 4
        if (coefficients := least_squares(pdf)) is not None:
            residuals = pdf.fwd_ret_1d - design_matrix(pdf) @ coefficients
            expected = [*coefficients, 1 - residuals.var() / pdf.fwd_ret_1d.var()]
        assert row[1:] == pytest.approx((len(pdf), *expected), rel=1e-8, abs=1e-12)


def test_regression_handles_rank_deficiency_and_zero_variance(spark):
    returns = [0.01, -0.02, 0.03, 0.07, -0.05]
    rows = [
        *(("collinear", x * x, x, 50 + 100 * x) for x in returns),
        *(("constant feature", x * x, x, 33.3) for x in returns),
        *(("constant target", 0.1, x, 1000 * x * x) for x in returns),
        ("constant target", 9.0, 9.0, None),
        *(("rounding noise", x * x, x, math.nextafter(50, 50 + x)) for x in returns),
    ]
    assert collect_sorted(
        fit_per_ticker(make_df(spark, RSI_PANEL_SCHEMA, rows), min_rows=5)
    ) == [
        ("collinear", 5, None, None, None, None),
        ("constant feature", 5, None, None, None, None),
        pytest.approx(("constant target", 5, 0.1, 0, 0, None)),
        ("rounding noise", 5, None, None, None, None),
    ]


def test_walk_forward_models_train_only_on_prior_years(spark, data_dir, panel):
    expected = []
    for year, test_pdf in panel.groupby(panel.trade_date.dt.year):
        train_pdf = panel[panel.trade_date.dt.year < year].dropna()
        if (coefficients := least_squares(train_pdf)) is not None:
            position_returns = test_pdf.fwd_ret_1d.where(
                design_matrix(test_pdf) @ coefficients > 0, 0
            )
            growth = (1 + position_returns.groupby(test_pdf.trade_date).mean()).prod()
            expected_row = (year, len(train_pdf), *coefficients, 100 * (growth - 1))
            expected.append(pytest.approx(expected_row, rel=1e-8, abs=1e-12))
    assert expected
    assert (
        collect_sorted(forecasts.walk_forward_model_strategy(spark, data_dir))
        == expected
    )


def test_direction_classifier_matches_maximum_likelihood_fit(spark, data_dir, panel):
    pdf = panel.dropna().sort_values(TICKER_DATE_KEY)
    train_pdf = pdf[pdf.trade_date < "2025-01-01"]
    test_pdf = pdf[pdf.trade_date >= "2025-01-01"]
    x = design_matrix(train_pdf)
    coefficients = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        residuals = (train_pdf.fwd_ret_1d > 0) - p
        coefficients += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ residuals)
    actual = (
        forecasts.direction_classifier(spark, data_dir)
        .orderBy(*TICKER_DATE_KEY)
        .toArrow()
    )
    assert actual["went_up"].to_pylist() == list(test_pdf.fwd_ret_1d > 0)
    expected = 1 / (1 + np.exp(-design_matrix(test_pdf) @ coefficients))
    np.testing.assert_allclose(actual["prob_up"], expected, rtol=1e-8)


@pytest.mark.parametrize(
    "labels", [(1, 1, 1, 1), (0, 0, 1, 1)], ids=["one class", "separable"]
)
def test_direction_classifier_handles_single_class_and_separable_data(spark, labels):
    df = make_df(
        spark, "up int, x double, constant double", zip(labels, range(4), [5] * 4)
    )
    probability = fit_logistic_regression(df, "up", ["x", "constant"]).alias("p")
    assert [p for _, p in collect_sorted(df.select("x", probability))] == pytest.approx(
        labels, abs=0.01
    )


def within_cluster_sum_of_squares(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def test_style_clusters_converge_and_are_deterministic(spark, data_dir, panel):
    styles_df = forecasts.ticker_style_clusters(spark, data_dir)
    actual = styles_df.toPandas().set_index("ticker").sort_index()
    returns = (
        panel.groupby("ticker")
        .filter(lambda group: len(group) >= 100)
        .groupby("ticker")
        .ret_1d
    )
    points = np.column_stack([252 * returns.mean(), math.sqrt(252) * returns.std()])
    np.testing.assert_allclose(actual[["ann_return", "ann_vol"]], points, atol=1e-12)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(actual.style_id) == set(range(5))
    centroids = np.array(
        [points[actual.style_id == style].mean(axis=0) for style in range(5)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroid == actual.style_id) >= 0.99
    repartitioned_df = styles_df.drop("style_id").repartition(5)
    assert_same_rows(
        with_clusters(repartitioned_df, ["ann_return", "ann_vol"], "style_id", 5),
        styles_df,
    )


def test_style_clusters_are_close_to_brute_force_optimum(spark):
    points = np.random.default_rng(3).standard_cauchy((8, 2))
    df = make_df(spark, "id int, x double, y double", zip(range(8), *points.T))
    labels = np.array(
        collect_sorted(with_clusters(df, ["x", "y"], "label", 3), "id", "label")
    )[:, 1]
    points /= points.std(axis=0)
    assignments = itertools.product(range(3), repeat=8)
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array(assignment))
        for assignment in assignments
    )
    assert within_cluster_sum_of_squares(points, labels) <= 1.05 * min_wcss


@pytest.mark.parametrize(
    ("xs", "n_groups"),
    [
        ([1.0], 1),
        ([2.0] * 9, 1),
        ([1.0, 1.0, 2.0, 3.0] * 3, 3),
        ([1, 2, 3, 4, 5, 6, 1e9], 5),
    ],
    ids=[
        "one row",
        "one point",
        "three points",
        "outlier squeezes the rest into one cell",
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, xs, n_groups):
    df = make_df(spark, "x double, y double", [(x, 7.0) for x in xs])
    labels_df = with_clusters(df, ["x", "y"], "label", 5).select("label").distinct()
    assert collect_sorted(labels_df) == [(label,) for label in range(n_groups)]


def prices_from_returns(returns):
    """Build price rows where ticker `T{i}` has the return `returns[i, t]` on day t + 2."""
    closes = 100 * np.cumprod(
        np.column_stack([np.ones(len(returns)), 1 + returns]), axis=1
    )
    edge_cases = {"HALTED": [5.0, 6.0, None, NAN, ..., 0.0, 7.0], "UNPRICED": [None]}
    return price_rows(
        **{f"T{i}": history for i, history in enumerate(closes)}, **edge_cases
    )


def test_boosted_trees_learn_only_from_point_in_time_scores(spark, tmp_path):
    rng = np.random.default_rng(5)
    drift, tone = rng.uniform(0, 100, (2, 20, 200))
    returns = np.sign(drift - 50) * 0.02 + np.sign(tone - 50) * 0.01
    ids = itertools.count()
    scores = [
        (
            next(ids),
            model,
            f"T{i}",
            day(t + 1),
            score,
            timestamp_on_day(t + 1 + delay, 20),
        )
        for model, values, delay in (("drift", drift, 0), ("tone", tone, 1))
        for (i, t), score in np.ndenumerate(values)
    ]
    prices = prices_from_returns(returns)
    data_dir = write_tables(tmp_path / "in", price_history=prices, model_scores=scores)
    output = OutputDirectory(spark, str(tmp_path / "out"))
    actual = forecasts.boosted_return_model(
        spark, data_dir, output.path, depths=[1, 2]
    ).toPandas()
    signal_pdf = actual[actual.ticker.str.startswith("T")]

    # The holdout residual is the component that only the late-arriving scores could explain.
    assert 0.009 < (signal_pdf.fwd_ret_1d - signal_pdf.predicted_ret).std() < 0.011
    assert (actual.trade_date.min(), actual.trade_date.max()) == (day(186), day(200))
    assert output.table("tuning_trials").read().count() == 20
    saved_model = PipelineModel.load(
        VersionedDirectory(spark, output.path_of("return_model")).folders[0]
    )
    importances = saved_model.stages[1].featureImportances.toArray()
    assert saved_model.stages[0].getInputCols()[importances.argmax()] == "drift"


def test_validation_and_baseline_rmse_use_unclipped_returns(spark, tmp_path):
    prices = price_rows(A=[2.0**n for n in range(30)])
    data_dir = write_tables(tmp_path / "in", price_history=prices)
    output = OutputDirectory(spark, str(tmp_path / "out"))
    for target_limit, expected_rmse in [(None, 0), (0.2, 0.8)]:
        options = {"depths": [1], "max_trees": 1, "target_limit": target_limit}
        forecasts.boosted_return_model(spark, data_dir, output.path, **options)
        trial = output.table("tuning_trials").read().first()
        assert (trial.validation_rmse, trial.baseline_rmse) == pytest.approx(
            (expected_rmse, 1)
        )


def test_regime_model_recovers_simulated_regimes(spark, tmp_path):
    rng = np.random.default_rng(8)
    true_states = np.array(
        [rng.permutation([0, 1, 2] * 3).repeat(60) for _ in range(15)]
    )
    means, stddevs = np.array([[-0.015, 0, 0.015], [0.02, 0.005, 0.02]])
    returns = rng.normal(means[true_states], stddevs[true_states])
    data_dir = write_tables(tmp_path / "in", price_history=prices_from_returns(returns))
    output = OutputDirectory(spark, str(tmp_path / "out"))
    predictions = forecasts.return_regimes(spark, data_dir, output.path).collect()

    true_regimes = np.array(["falling", "calm", "rising"])[true_states]
    matches = [
        row.regime == true_regimes[int(row.ticker[1:]), (row.trade_date - day(2)).days]
        for row in predictions
        if row.ticker.startswith("T")
    ]
    assert len(matches) == 15 * 539 and np.mean(matches) > 0.9
    assert all(1 / 3 <= row.probability <= 1 for row in predictions)
    regime_stats = output.table("signal_by_regime").read().collect()
    assert sum(row.n_rows for row in regime_stats) == len(predictions)
    model_rows = output.table("regime_model").read().orderBy("mean_move").collect()
    assert all(row.transition[state] > 0.97 for state, row in enumerate(model_rows))


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (forecasts.boosted_return_model, {"depths": [2], "max_trees": 2}),
        (forecasts.return_regimes, {}),
    ],
)
def test_models_return_finite_values_on_edge_case_data(
    spark, awkward_dir, job, options
):
    actual = job(spark, awkward_dir, **options).toPandas()
    assert len(actual) > 0 and not actual.duplicated(TICKER_DATE_KEY).any()
    assert np.isfinite(actual.select_dtypes(float)).all(axis=None)


def test_signal_premia_match_daily_cross_sectional_regressions(spark, sample_dir):
    momentum_exprs = (
        f"price / nullif(lag(price, {n}) OVER {TICKER_WINDOW}, 0) - 1 r{n}"
        for n in (21, 252)
    )
    query = f"""WITH {RSI_PANEL_CTES} FROM rsi_panel
        JOIN (SELECT ticker, trade_date, 1 AS one, {", ".join(momentum_exprs)} FROM filled)
        USING (ticker, trade_date)"""
    cross_sections = (
        run_sql(query, sample_dir).to_pandas().dropna().groupby("trade_date")
    )
    terms = ["one", "ret_1d", "r21", "r252", "rsi"]
    fits = [
        np.linalg.lstsq(pdf[terms], pdf.fwd_ret_1d)
        for _, pdf in cross_sections
        if len(pdf) >= 10
    ]
    daily_coefficients = np.array(
        [coefficients for coefficients, _, rank, _ in fits if rank == 5]
    )
    actual = study.signal_premia(spark, sample_dir).toPandas()
    assert set(actual.n_days) == {len(daily_coefficients)}
    assert actual.mean_coef.tolist() == pytest.approx(daily_coefficients.mean(axis=0))
    standard_errors = daily_coefficients.std(axis=0, ddof=1) / np.sqrt(
        len(daily_coefficients)
    )
    assert actual.t_stat.tolist() == pytest.approx(
        daily_coefficients.mean(axis=0) / standard_errors
    )
