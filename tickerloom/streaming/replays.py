"""Jobs that backfill the streaming tables by replaying a stored table in micro-batches.

Each job reads back and returns its output table. Rerunning with the same `output_dir` resumes from
the checkpoint. Results do not depend on arrival order or the number of batches.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.partitions import size_tasks_for_table
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import read_table
from tickerloom.streaming import activity, closes, curve, scores, universe
from tickerloom.streaming.feeds import REPLAY_BATCHES, replay_table, state_sized_for


def stream_close_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert close prices into the closes table as downloads arrive."""
    output = OutputDirectory(spark, output_dir)
    with size_tasks_for_table(spark, data_dir, "bars"):
        bars = replay_table(output, data_dir, "bars", batches)
        closes.start_closes_stream(bars, output).awaitTermination()
    return closes.closes_table(output).read()


def stream_feed_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Count the download feed's received, distinct, missing and backdated values by hour."""
    output = OutputDirectory(spark, output_dir)
    with size_tasks_for_table(spark, data_dir, "bars"):
        bars = replay_table(output, data_dir, "bars", batches)
        activity.start_activity_stream(bars, output).awaitTermination()
    return activity.activity_table(output).read()


def stream_rsi_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Update each ticker's RSI and buy signal as new and corrected closes arrive."""
    output = OutputDirectory(spark, output_dir)
    with size_tasks_for_table(spark, data_dir, "bars"):
        bars = replay_table(output, data_dir, "bars", batches)
        closes.follow_signals(bars, output).awaitTermination()
    return closes.signals_table(output).read()


def stream_benchmark_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Update the benchmark's returns and growth as new and corrected closes arrive."""
    output = OutputDirectory(spark, output_dir)
    with size_tasks_for_table(spark, data_dir, "bars"):
        bars = replay_table(output, data_dir, "bars", batches)
        curve.follow_curve(bars, output).awaitTermination()
    return curve.read_current_curve(output)


def stream_current_universe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Update each index's constituents as pages arrive, removing former members."""
    output = OutputDirectory(spark, output_dir)
    pages = replay_table(output, data_dir, "constituent_pages", batches)
    with state_sized_for(spark, data_dir, "constituent_pages"):
        query = universe.start_members_stream(pages, output)
    query.awaitTermination()
    return universe.current_members(output)


def stream_score_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Update the target positions for every user's strategy rule as model scores arrive."""
    output = OutputDirectory(spark, output_dir)
    feed = replay_table(output, data_dir, "model_scores", batches)
    rules = read_table(spark, data_dir, "strategy_rules")
    with state_sized_for(spark, data_dir, "model_scores"):
        query = scores.start_positions_stream(feed, rules, output)
    query.awaitTermination()
    return scores.positions_table(output).read()


def stream_score_entry_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Join each incoming model score to the first tradable close after its publication."""
    output = OutputDirectory(spark, output_dir)
    feeds = [
        replay_table(output, data_dir, table, batches)
        for table in ("model_scores", "bars")
    ]
    scores.start_entry_prices_stream(*feeds, output).awaitTermination()
    return scores.entries_table(output).read()
