"""Index membership derived from fetched constituent pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import pages
from tickerloom.operators.ordered import get_max_group_size
from tickerloom.plans.inputs import load_parsed_pages
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import read_table


def universe_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols on each successfully fetched page, flagging excluded Class B shares."""
    return pages.explode_symbols(load_parsed_pages(spark, data_dir))


def exclude_share_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the universe used by the loaders: all current constituents except Class B shares."""
    return pages.get_current_universe(load_parsed_pages(spark, data_dir))


def page_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every fetched page to detect failed fetches and layout changes.

    Writes all results to `page_verdicts` and the failures to `page_quarantine`.
    """
    output = OutputDirectory(spark, output_dir)
    count_columns = {
        "n_symbols": F.size("symbols").cast("bigint"),
        "n_excluded": F.size(F.filter("symbols", pages.is_excluded)).cast("bigint"),
    }
    page_results = (
        load_parsed_pages(spark, data_dir)
        .withColumns(count_columns)
        .drop("cells", "symbols")
    )
    saved_results = output.save("page_verdicts", page_results)
    output.save("page_quarantine", pages.filter_failed_pages(saved_results))
    return saved_results.select("page_id", "index_code", "verdict", *count_columns)


def membership_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute when each ticker joined and left each index, and write `membership_history`.

    A ticker that rejoins gets a new row. Invalid pages do not close a membership interval.
    """
    max_group_size = get_max_group_size(
        read_table(spark, data_dir, "constituent_pages"), "index_code"
    )
    intervals = pages.build_membership_intervals(
        pages.filter_valid_pages(load_parsed_pages(spark, data_dir)), max_group_size
    )
    return OutputDirectory(spark, output_dir).save("membership_history", intervals)
