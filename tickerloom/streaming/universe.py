"""Index membership maintained from the feed of fetched constituent pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.joins import filter_by_names
from tickerloom.operators.pages import (
    members,
    get_latest_pages,
    parse_pages,
    filter_valid_pages,
)
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import KeyedTable, OutputDirectory
from tickerloom.streaming.feeds import start_update_stream


def _members_table(output: OutputDirectory) -> KeyedTable:
    return output.keyed_table("members", ["index_code", "ticker"])


def current_members(output: OutputDirectory) -> DataFrame:
    """Return each index's current members with their source page."""
    return _members_table(output).read().filter("is_member").drop("is_member")


def start_members_stream(
    pages: DataFrame, output: OutputDirectory, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `current_members` from each index's latest valid page.

    A newer valid page replaces the index's entire member list. State holds one page per index, so
    failed pages and late-arriving older pages have no effect.
    """
    table = _members_table(output)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updated_pages = materialize(batch_df)
        changes = members(updated_pages).withColumn("is_member", F.lit(True))
        if table.exists:
            stored_members = table.newest(
                filter_by_names(table.versions(), updated_pages.select("index_code"))
            )
            removed_members = stored_members.filter("is_member").select(changes.columns)
            removed_members = removed_members.join(changes, table.key, "left_anti")
            changes = changes.unionByName(
                removed_members.withColumn("is_member", F.lit(False))
            )
        table.upsert(changes)

    latest_pages = get_latest_pages(filter_valid_pages(parse_pages(pages)))
    return start_update_stream(latest_pages, output, "members", process_batch, interval)
