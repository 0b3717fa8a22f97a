"""Gradient-boosted trees for predicting next-day returns, with out-of-time validation."""

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.models.trees import BoostedTrees, Node, fit_boosted_trees
from tickerloom.operators.calendar import (
    TICKER_DATE_KEY,
    align_to_calendar,
    build_trading_calendar,
)
from tickerloom.operators.returns import with_returns
from tickerloom.operators.rsi import with_rsi
from tickerloom.operators.scores import MODEL_NAMES, with_scores_as_of

MOMENTUM_PERIODS = (1, 5, 21, 63)

# Fill values for features that are not yet available: zero momentum and mid-scale indicators.
NEUTRAL_VALUES = {
    **{f"ret_{n}d": 0.0 for n in MOMENTUM_PERIODS},
    **{name: 50.0 for name in ("rsi", *MODEL_NAMES)},
}

LEARNING_RATE = 0.3


class Trial(NamedTuple):
    """A hyperparameter combination and its RMSE on the validation period."""

    validation_rmse: float
    depth: int
    n_trees: int


def build_feature_table(prices: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each panel row with its target and point-in-time features."""
    n_rows = prices.count()
    momentum = with_returns(align_to_calendar(prices, n_rows=n_rows), MOMENTUM_PERIODS)
    panel = with_rsi(momentum.dropna(subset=["fwd_ret_1d", "ret_1d"]))
    features = with_scores_as_of(
        panel, scores, {model: model for model in MODEL_NAMES}, n_rows
    )
    return features.select(*TICKER_DATE_KEY, "fwd_ret_1d", *NEUTRAL_VALUES).fillna(
        NEUTRAL_VALUES
    )


def split_dates(features: DataFrame, held_out: float) -> tuple[dt.date, dt.date] | None:
    """Return the start dates of the validation and test periods, each a `held_out` share of dates.

    Returns None if there are too few dates for a train/validation/test split.
    """
    if not 0 < held_out < 0.5:
        raise ValueError(f"held_out must be between 0 and 0.5, got {held_out}")
    dates = sorted(row.trade_date for row in build_trading_calendar(features).collect())
    n_held_out = max(1, int(held_out * len(dates)))
    return (dates[-2 * n_held_out], dates[-n_held_out]) if len(dates) >= 3 else None


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(NEUTRAL_VALUES), outputCol="features")


def clip_targets(train_df: DataFrame, limit: float) -> DataFrame:
    """Clip training targets to [-limit, limit] so that one bad price cannot dominate a tree."""
    if limit <= 0:
        raise ValueError(f"the limit must be positive, got {limit}")
    clipped = F.greatest(F.least("fwd_ret_1d", F.lit(limit)), F.lit(-limit))
    return train_df.withColumn("fwd_ret_1d", clipped)


def baseline_rmse(validation_df: DataFrame) -> float:
    """Return the RMSE of always predicting zero, which a useful model must beat."""
    return validation_df.agg(F.sqrt(F.avg(F.pow("fwd_ret_1d", 2)))).first()[0]


def _fit_trees(
    train_df: DataFrame, depths: Sequence[int], n_trees: int
) -> list[list[Node]]:
    return fit_boosted_trees(
        train_df, list(NEUTRAL_VALUES), "fwd_ret_1d", depths, n_trees, LEARNING_RATE
    )


def tune_hyperparameters(
    train_df: DataFrame, validation_df: DataFrame, depths: Sequence[int], max_trees: int
) -> list[Trial]:
    """Grid-search depth and tree count, returning trials best first. Each depth is fitted once."""
    features = [F.col(name) for name in NEUTRAL_VALUES]
    trials = []
    for depth, trees in zip(depths, _fit_trees(train_df, depths, max_trees)):
        tree_preds = {
            f"tree_{n}": tree.prediction(features) for n, tree in enumerate(trees)
        }
        residuals = (
            F.col("fwd_ret_1d") - pred for pred in accumulate(map(F.col, tree_preds))
        )
        mses = (
            validation_df.withColumns(tree_preds)
            .agg(*(F.avg(r * r) for r in residuals))
            .first()
        )
        trials += [Trial(mse**0.5, depth, n) for n, mse in enumerate(mses, start=1)]
    return sorted(trials)


def fit(train_df: DataFrame, trial: Trial) -> PipelineModel:
    """Fit a model with the trial's hyperparameters. It adds `prediction` to a feature table."""
    (trees,) = _fit_trees(train_df, [trial.depth], trial.n_trees)
    return PipelineModel(
        [_build_assembler(), BoostedTrees.of(trees, len(NEUTRAL_VALUES))]
    )
