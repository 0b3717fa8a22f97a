"""Bootstrap confidence intervals for Sharpe ratios, computed by resampling dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.settings import shuffle_partitions

# The 2.5th percentile of this many resamples has a standard error of 0.2 percentiles.
RESAMPLES = 6_000

_RESAMPLES_PER_ROW = 50


def bootstrap_sharpe_intervals(
    daily_returns: DataFrame,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each series' `sharpe` with its percentile bootstrap `lower_limit` and `upper_limit`.

    Each series is collected into an array no longer than the trading calendar, and its resamples
    are distributed across the cluster. Sample indices are hashes of the seed, resample number and
    draw number, so task retries are deterministic.
    """
    if not 0 < confidence < 1 or resamples < 1:
        raise ValueError("confidence must be in (0, 1) and resamples positive")
    series = daily_returns.groupBy("series").agg(
        stats.sharpe("ret").alias("sharpe"),
        F.sort_array(F.collect_list(F.struct("trade_date", "ret")))["ret"].alias(
            "returns"
        ),
    )
    chunk_starts = F.sequence(F.lit(1), F.lit(resamples), F.lit(_RESAMPLES_PER_ROW))
    chunk_end = F.least(F.col("first") + _RESAMPLES_PER_ROW - 1, F.lit(resamples))
    sample_idx = F.pmod(
        F.xxhash64(F.lit(seed), "resample", "draw"), F.size("returns")
    ).cast("int")
    sharpe_ratios = (
        series.withColumn("first", F.explode(chunk_starts))
        .repartition(shuffle_partitions(daily_returns.sparkSession), "series", "first")
        .withColumn("resample", F.explode(F.sequence("first", chunk_end)))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.size("returns"))))
        .withColumn("ret", F.get("returns", sample_idx))
        .groupBy("series", "first", "resample")
        .agg(F.max("sharpe").alias("sharpe"), stats.sharpe("ret").alias("resampled"))
    )
    tail_prob = (1 - confidence) / 2
    return sharpe_ratios.groupBy("series").agg(
        F.max("sharpe").alias("sharpe"),
        F.percentile("resampled", tail_prob).alias("lower_limit"),
        F.percentile("resampled", 1 - tail_prob).alias("upper_limit"),
    )
