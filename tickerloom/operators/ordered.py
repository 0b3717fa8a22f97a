"""Window functions over groups that may be too large for one task.

A Spark window sorts each group in a single task. That is fine for a ticker's daily rows, which are
bounded by the calendar, but not for a date's tickers or a ticker's downloads. `scan` takes the
measured size of the largest group. Up to the `GROUP_ROWS` limit it uses a plain window. Above it,
the rows are range-partitioned into even slices, the window is applied to each slice, and a one-row
aggregate per slice carries the result across partition boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.settings import GROUP_ROWS, shuffle_partitions
from tickerloom.sources.scratch import materialize


@dataclass(frozen=True)
class WindowScan:
    """A window function and the steps that merge its partial results across slices."""

    over_rows: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    over_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the frame from a group's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of a whole group. It shares its sort with the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> WindowScan:
    """Return a scan for the cumulative sum of a non-null value."""
    return WindowScan(
        over_rows=lambda window: F.sum(value).over(so_far(window)),
        summarize=lambda _order: F.sum(value),
        over_slices=lambda total, window: F.sum(total).over(before(window)),
        combine=lambda local_sum, offset: F.coalesce(local_sum + offset, local_sum),
    )


def group_sum(value: Column) -> WindowScan:
    """Return a scan for the sum of a value over the whole group."""
    return WindowScan(
        over_rows=lambda window: F.sum(value).over(unbounded_frame(window)),
        summarize=lambda _order: F.sum(value),
        over_slices=lambda total, window: F.sum(total).over(unbounded_frame(window)),
        combine=lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def position() -> WindowScan:
    """Return a scan for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> WindowScan:
    """Return a scan for the number of rows in the group."""
    return group_sum(F.lit(1))


def running_max(value: Column) -> WindowScan:
    """Return a scan for the cumulative maximum, ignoring nulls."""
    return WindowScan(
        over_rows=lambda window: F.max(value).over(so_far(window)),
        summarize=lambda _order: F.max(value),
        over_slices=lambda slice_max, window: F.max(slice_max).over(before(window)),
        combine=F.greatest,
    )


def lag_value(value: Column) -> WindowScan:
    """Return a scan that lags a non-null value by one row; null on a group's first row."""
    return WindowScan(
        over_rows=lambda window: F.lag(value).over(window),
        summarize=lambda order: F.max_by(value, order),
        over_slices=lambda last, window: F.lag(last).over(window),
        combine=F.coalesce,
    )


def lead_value(value: Column) -> WindowScan:
    """Return a scan that leads a non-null value by one row; null on a group's last row."""
    return WindowScan(
        over_rows=lambda window: F.lead(value).over(window),
        summarize=lambda order: F.min_by(value, order),
        over_slices=lambda first, window: F.lead(first).over(window),
        combine=F.coalesce,
    )


def get_max_group_size(rows: DataFrame, *group: str) -> int:
    """Return the row count of the largest group."""
    return rows.groupBy(*group).count().agg(F.max("count")).first()[0] or 0


def fits_one_task(rows: DataFrame, largest: int) -> bool:
    """Return whether a group of up to `largest` rows fits in a single task."""
    return largest <= GROUP_ROWS.get(rows.sparkSession)


def scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    largest: int,
    **columns: WindowScan
) -> DataFrame:
    """Add window columns partitioned by non-null `group` keys, in ascending `order`.

    `largest` is an upper bound on the group size. It affects the query plan, not the result.
    """
    if fits_one_task(rows, largest):
        window = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumns(
            {name: spec.over_rows(window) for name, spec in columns.items()}
        )
    return _scan_in_slices(rows, group, order, columns)


def _scan_in_slices(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, WindowScan],
) -> DataFrame:
    def build_columns(build_expr: Callable[[str, WindowScan], Column]) -> list[Column]:
        return [build_expr(name, spec).alias(name) for name, spec in columns.items()]

    n_slices = shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(n_slices, *group, *order)
    # Range boundaries are sampled, so materialize to give both branches the same slices.
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_key = [*group, "_slice"]

    slice_window = Window.partitionBy(*group).orderBy("_slice")
    carry = F.struct(
        *build_columns(lambda name, spec: spec.over_slices(F.col(name), slice_window))
    )
    spans_slices = F.count("*").over(unbounded_frame(slice_window)) > 1
    # Only a slice's first and last groups can cross a boundary: at most two rows per slice.
    carry_lookup = F.broadcast(
        sliced.groupBy(*slice_key)
        .agg(*build_columns(lambda _, spec: spec.summarize(F.struct(*order))))
        .select(*slice_key, carry.alias("_carried"), spans_slices.alias("_is_cut"))
        .filter("_is_cut")
    )

    row_window = Window.partitionBy(*slice_key).orderBy(*order)
    result_cols = build_columns(
        lambda name, spec: spec.combine(
            spec.over_rows(row_window), F.col("_carried")[name]
        )
    )
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return (
        sliced.repartitionById(n_slices, "_slice")
        .join(carry_lookup, slice_key, "left")
        .select(*passthrough_cols, *result_cols)
    )
