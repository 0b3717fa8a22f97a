"""Target positions and entry prices maintained from the feed of external model scores."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.numeric import is_finite
from tickerloom.operators.bars import get_close_quotes
from tickerloom.operators.entry_prices import (
    MESSAGE_COLUMNS,
    entry_prices,
    filter_tradable_quotes,
    filter_in_entry_window,
)
from tickerloom.operators.scores import get_latest_scores
from tickerloom.operators.strategy import apply_rules
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import KeyedTable, OutputDirectory
from tickerloom.streaming.feeds import start_update_stream


def positions_table(output: OutputDirectory) -> KeyedTable:
    """Return the table of target positions for each rule and each ticker its model scores."""
    return output.keyed_table("positions", ["rule_id", "ticker"])


def entries_table(output: OutputDirectory) -> KeyedTable:
    """Return the table of each score's first tradable close, with nulls until one is available."""
    return output.keyed_table("entry_prices", ["score_id"], order=["published_at"])


def start_positions_stream(
    scores: DataFrame,
    rules: DataFrame,
    output: OutputDirectory,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `positions_table`. State holds one score per model and ticker."""
    positions, rules = positions_table(output), rules.filter(is_finite("weight"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        indicators = batch_df.selectExpr(
            "*", "model_name AS indicator_name", "score AS indicator"
        )
        target_positions = apply_rules(indicators, rules)
        positions.upsert(
            target_positions.select(
                *positions.key, "score_id", "score_date", "score", "position"
            )
        )

    return start_update_stream(
        get_latest_scores(scores), output, "positions", process_batch, interval
    )


def start_entry_prices_stream(
    scores: DataFrame,
    bars: DataFrame,
    output: OutputDirectory,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `entries_table`, whether a score or its close arrives first.

    Candidate entry prices are stored in `tradable_closes`. Each batch matches its new scores and
    rematches any stored scores whose ticker and entry window could match its new closes.
    """
    quote_log = output.table("tradable_closes")
    entries = entries_table(output)
    quotes = filter_tradable_quotes(get_close_quotes(bars))
    valid_scores = scores.filter(is_finite("score")).select(*MESSAGE_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_quotes = batch_df.filter("score_id IS NULL").select(*quotes.columns)
        scores_to_match = batch_df.filter("score_id IS NOT NULL").select(
            *MESSAGE_COLUMNS
        )
        if batch_id > quote_log.note.get("batch_id", -1):
            quote_log.append(new_quotes.distinct(), {"batch_id": batch_id})
        if entries.exists:
            scores_to_match = scores_to_match.union(
                filter_in_entry_window(
                    entries.versions().select(*MESSAGE_COLUMNS), new_quotes
                )
            )
        entries.upsert(
            entry_prices(materialize(scores_to_match.distinct()), quote_log.read())
        )

    combined_df = valid_scores.unionByName(quotes, allowMissingColumns=True)
    return start_update_stream(
        combined_df, output, "entry_prices", process_batch, interval
    )
