"""Operators for external model scores, which are sparse, subject to revision and late-arriving."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numeric import is_finite
from tickerloom.operators import ordered
from tickerloom.operators.partitions import deal_out, estimate_task_count

# Purchased third-party models.
MODEL_NAMES = ("drift", "tone", "crowding")

SERIES_KEY = ["ticker", "model_name"]


def _latest_score() -> Column:
    # Select the latest date, breaking ties by the latest revision.
    return F.max(F.struct("score_date", "score_id", "score")).alias("newest")


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest finite score per ticker and model. Supports batch and streaming input."""
    latest = scores.filter(is_finite("score")).groupBy(*SERIES_KEY).agg(_latest_score())
    return latest.select(
        *SERIES_KEY, "newest.score_id", "newest.score_date", "newest.score"
    )


def pivot_scores(scores: DataFrame, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Pivot to one column per model, keeping the latest finite revision per ticker and date."""
    valid_scores = scores.filter(is_finite("score") & F.col("model_name").isin(*models))
    return valid_scores.groupBy("ticker", F.col("score_date").alias("trade_date")).agg(
        *(
            F.max_by(
                "score", F.when(F.col("model_name") == model, F.col("score_id"))
            ).alias(model)
            for model in models
        )
    )


def _get_score_updates(scores: DataFrame) -> DataFrame:
    """Return the latest score (`newest`) per ticker, model and effective date (`trade_date`)."""
    effective_date = F.greatest("score_date", F.col("published_at").cast("date")).alias(
        "trade_date"
    )
    return (
        scores.filter(is_finite("score"))
        .groupBy(*SERIES_KEY, effective_date)
        .agg(_latest_score())
    )


def join_scores_as_of(ticker_dates: DataFrame, scores: DataFrame) -> DataFrame:
    """Each (ticker, trade_date) row once per model that had a score for it by then.

    Adds `model_name`, `score_id`, `score_date` and `score`. A revision counts only from the day it
    was published. Scores are reduced to one per day first, so the calendar bounds every window.
    """
    updates = _get_score_updates(scores)
    coverage = updates.groupBy(*SERIES_KEY).agg(
        F.min("trade_date").alias("_covered_from")
    )
    probes = (
        ticker_dates.join(coverage, "ticker")
        .filter("trade_date >= _covered_from")
        .drop("_covered_from")
    )
    timeline = probes.withColumn("_is_day", F.lit(True)).unionByName(
        updates, allowMissingColumns=True
    )
    as_of_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "trade_date", F.asc_nulls_first("_is_day")
    )
    return (
        timeline.withColumn(
            "newest", F.max("newest").over(ordered.so_far(as_of_window))
        )
        .filter("_is_day")
        .select(
            "model_name",
            *ticker_dates.columns,
            "newest.score_id",
            "newest.score_date",
            "newest.score"
        )
    )


def with_scores_as_of(
    ticker_dates: DataFrame,
    scores: DataFrame,
    models: Mapping[str, str],
    n_rows: int = 0,
) -> DataFrame:
    """Add the latest score as of each date, or null. `models` maps each new column to its model.

    If `ticker_dates` was partitioned by ticker using `deal_out` with the same `n_rows`, only the
    scores are shuffled.
    """
    updates = _get_score_updates(
        scores.filter(F.col("model_name").isin(*models.values()))
    )
    if estimate_task_count(ticker_dates.sparkSession, n_rows) > 1:
        updates = deal_out(updates, n_rows, "ticker")
    timeline = ticker_dates.withColumn("_is_day", F.lit(True)).unionByName(
        updates, allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("ticker").orderBy(
        "trade_date", F.asc_nulls_first("_is_day")
    )

    def get_score_as_of(model: str) -> Column:
        model_score = F.when(F.col("model_name") == model, F.col("newest"))
        return F.max(model_score).over(ordered.so_far(as_of_window))["score"]

    columns = {name: get_score_as_of(model) for name, model in models.items()}
    return (
        timeline.withColumns(columns)
        .filter("_is_day")
        .select(*ticker_dates.columns, *models)
    )
