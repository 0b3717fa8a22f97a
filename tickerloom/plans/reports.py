"""Performance report writer shared by the benchmark and strategy jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickerloom.operators import performance
from tickerloom.sources.store import OutputDirectory


class Report(NamedTuple):
    """Performance report tables, read back from storage."""

    growth_curve: DataFrame
    calendar_returns: DataFrame
    metrics: DataFrame


def write_report(
    output: OutputDirectory,
    daily_returns: DataFrame,
    group_cols: Sequence[str] = ("series",),
    base: performance.GrowthBase = "second",
    recipe: dict | None = None,
) -> Report:
    """Write the growth curve, calendar returns and metrics for daily return series.

    Only the growth curve scans the panel; the other tables read the saved curve. If `recipe` is
    given, tables that were fully written with those same build parameters are reused.
    """
    growth_curve = output.save(
        "growth_curve", performance.with_growth(daily_returns, group_cols), recipe
    )
    summary_builders = {
        "calendar_returns": lambda: performance.yearly_returns(
            growth_curve, group_cols
        ),
        "metrics": lambda: performance.metrics(growth_curve, group_cols, base),
    }
    return Report(growth_curve, *output.save_all(summary_builders, recipe))
