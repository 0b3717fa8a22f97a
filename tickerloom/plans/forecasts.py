"""Models for return forecasting, ticker clustering and regime detection."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.functions.dates import DateLike, date_literal
from tickerloom.functions.signals import is_oversold
from tickerloom.models import boosting, direction, regimes, regression, styles
from tickerloom.operators.calendar import TICKER_DATE_KEY, MIN_OBSERVATIONS
from tickerloom.plans.inputs import load_daily_panel, load_stored_prices, load_rsi_panel
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import read_table


def ticker_return_regressions(
    spark: SparkSession, data_dir: str, *, min_rows: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Fit a per-ticker linear regression of the next-day return on the daily return and RSI."""
    return regression.fit_per_ticker(load_rsi_panel(spark, data_dir), min_rows)


def walk_forward_model_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long/flat strategy whose return model is refit yearly on all prior years."""
    panel = materialize(load_rsi_panel(spark, data_dir).drop("ticker"))
    return regression.backtest_predictions(
        panel, materialize(regression.fit_expanding_window(panel))
    )


def direction_classifier(
    spark: SparkSession, data_dir: str, *, score_from: DateLike = "2025-01-01"
) -> DataFrame:
    """Predict the probability of a next-day gain from `score_from` on, training on earlier rows."""
    feature_cols = ["ret_1d", "rsi"]
    panel = load_rsi_panel(spark, data_dir).dropna()
    dataset = materialize(
        panel.selectExpr(*TICKER_DATE_KEY, *feature_cols, "fwd_ret_1d > 0 AS went_up")
    )
    in_scoring_period = F.col("trade_date") >= date_literal(score_from)
    probability = direction.fit_logistic_regression(
        dataset.filter(~in_scoring_period), "went_up", feature_cols
    )
    return dataset.filter(in_scoring_period).select(
        *TICKER_DATE_KEY, "went_up", probability.alias("prob_up")
    )


def ticker_style_clusters(
    spark: SparkSession, data_dir: str, *, n_styles: int = 5
) -> DataFrame:
    """Cluster tickers with enough history into styles by annualized return and volatility."""
    ticker_stats = (
        load_daily_panel(spark, data_dir)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_rows"),
            stats.annual_return("ret_1d").alias("ann_return"),
            stats.annual_volatility("ret_1d").alias("ann_vol"),
        )
        .filter(F.col("n_rows") >= MIN_OBSERVATIONS)
        .drop("n_rows")
    )
    return styles.with_clusters(
        ticker_stats, ["ann_return", "ann_vol"], "style_id", n_styles
    )


def boosted_return_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depths: Sequence[int] = (2, 4),
    max_trees: int = 10,
    held_out: float = 0.08,
    target_limit: float | None = None,
) -> DataFrame:
    """Tune boosted trees on momentum, RSI and external scores, and predict next-day returns.

    The last `held_out` fraction of dates is the test set, and the same fraction before it is the
    validation set. The model is refit on all data before the test period with the best
    hyperparameters. Writes the Spark ML model to `return_model`, each trial's error to
    `tuning_trials`, and the test predictions to `predictions`. Returns the predictions, which are
    empty if there are fewer than three dates.

    Errors are measured on unclipped returns and reported with `baseline_rmse`, the error of always
    predicting zero. `target_limit` clips only the training targets.
    """
    output = OutputDirectory(spark, output_dir)
    scores = read_table(spark, data_dir, "model_scores")
    dataset = materialize(
        boosting.build_feature_table(load_stored_prices(spark, data_dir), scores)
    )
    split_starts = boosting.split_dates(dataset, held_out)
    if split_starts is None:
        return dataset.limit(0).selectExpr(
            *TICKER_DATE_KEY, "fwd_ret_1d", "0D AS predicted_ret"
        )

    is_holdout, is_test = (
        F.col("trade_date") >= date_literal(start) for start in split_starts
    )
    train_val_df = dataset.filter(~is_test)
    validation_df = train_val_df.filter(is_holdout)
    if target_limit is not None:
        train_val_df = boosting.clip_targets(train_val_df, target_limit)
    trials = boosting.tune_hyperparameters(
        train_val_df.filter(~is_holdout), validation_df, depths, max_trees
    )
    trials_df = spark.createDataFrame(
        pa.Table.from_pylist([trial._asdict() for trial in trials])
    )
    trials_df = trials_df.withColumn(
        "baseline_rmse", F.lit(boosting.baseline_rmse(validation_df))
    )
    output.save("tuning_trials", trials_df.coalesce(1))
    model_dir = output.save_files(
        "return_model", boosting.fit(train_val_df, trials[0]).save
    )
    scored_df = PipelineModel.load(model_dir).transform(dataset.filter(is_test))
    predictions = scored_df.selectExpr(
        *TICKER_DATE_KEY, "fwd_ret_1d", "prediction AS predicted_ret"
    )
    return output.save("predictions", predictions)


def return_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit calm, falling and rising regimes to all returns, and label each ticker and date.

    Writes the model to `regime_model` and the labelled panel to `regimes`. To show when the
    oversold signal works, `signal_by_regime` compares the next-day return of oversold and other
    rows within each regime.
    """
    output = OutputDirectory(spark, output_dir)
    histories = regimes.collect_ticker_histories(load_rsi_panel(spark, data_dir))
    model = regimes.fit_regimes(histories)
    output.save("regime_model", regimes.describe_model(spark, model))
    labels = output.save("regimes", regimes.label_regimes(histories, model))
    signal_stats = labels.groupBy("regime", is_oversold().alias("is_oversold")).agg(
        F.count("*").alias("n_rows"),
        F.avg("fwd_ret_1d").alias("mean_fwd_ret"),
        F.expr("count_if(fwd_ret_1d > 0) / count(*) AS hit_rate"),
    )
    output.save("signal_by_regime", signal_stats)
    return labels.select(*TICKER_DATE_KEY, "regime", "probability")
