"""Cross-sectional operators that compare tickers within a date.

Each date has one row per ticker, and the number of tickers is unbounded. The operators take that
number as `largest` and split each date across multiple tasks when it is large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.operators import ordered
from tickerloom.operators.returns import date_window
from tickerloom.sources.scratch import materialize


def repartition_by_date(panel: DataFrame, largest: int) -> DataFrame:
    """Repartition and sort by date if each date fits in one task.

    Call this before a step that multiplies rows. Later windows partitioned by date then need no
    shuffle and sort rows that are already adjacent.
    """
    if not ordered.fits_one_task(panel, largest):
        return panel
    return panel.repartition("trade_date").sortWithinPartitions("trade_date")


def with_mean_rank(
    panel: DataFrame, value_col: str, rank_col: str, largest: int
) -> DataFrame:
    """Add the 1-based ascending rank of a non-null column within each date, and the count `n_ranked`.

    Ties get the average of their ranks.
    """
    if ordered.fits_one_task(panel, largest):
        rank_window = Window.partitionBy("trade_date").orderBy(value_col)
        min_rank = F.rank().over(rank_window)
        max_rank = F.count("*").over(rank_window)
        n_ranked = F.count("*").over(ordered.unbounded_frame(rank_window))
        return panel.withColumns(
            {rank_col: (min_rank + max_rank) / 2, "n_ranked": n_ranked}
        )

    # Rank distinct values so that heavily tied values, such as zero returns, collapse to one row.
    panel = materialize(panel)
    ranks = ordered.scan(
        panel.groupBy("trade_date", value_col).agg(F.count("*").alias("_ties")),
        ["trade_date"],
        [value_col],
        largest,
        _highest=ordered.running_sum(F.col("_ties")),
        n_ranked=ordered.group_sum(F.col("_ties")),
    ).select(
        "trade_date",
        value_col,
        F.expr("_highest - (_ties - 1) / 2").alias(rank_col),
        "n_ranked",
    )
    ranked = panel.drop("n_ranked").join(ranks, ["trade_date", value_col])
    return ranked.select(*dict.fromkeys([*panel.columns, rank_col, "n_ranked"]))


def with_z_score(panel: DataFrame, value_col: str, largest: int) -> DataFrame:
    """Add the `z_score` of `value_col` within each date, or null if the date has no variance."""
    if ordered.fits_one_task(panel, largest):
        by_date = Window.partitionBy("trade_date")
        has_variation = F.min(value_col).over(by_date) < F.max(value_col).over(by_date)
        moments = {
            "_mean": F.avg(value_col).over(by_date),
            "_deviation": F.when(has_variation, F.stddev_samp(value_col).over(by_date)),
        }
        with_stats = panel.withColumns(moments)
    else:
        # One row per calendar date, so this is small enough to broadcast.
        daily_stats = panel.groupBy("trade_date").agg(
            F.avg(value_col).alias("_mean"),
            stats.stable_stddev(value_col).alias("_deviation"),
        )
        with_stats = panel.join(F.broadcast(daily_stats), "trade_date")
    z_score = F.try_divide(F.col(value_col) - F.col("_mean"), "_deviation")
    return with_stats.select(*panel.columns, z_score.alias("z_score"))


def standardize_and_rank(panel: DataFrame, value_col: str, largest: int) -> DataFrame:
    """Add `z_score` and `pct_rank`, the average rank divided by the date's row count."""
    ranked = with_mean_rank(
        with_z_score(panel, value_col, largest), value_col, "_rank", largest
    )
    return ranked.select(
        *panel.columns, "z_score", F.expr("_rank / n_ranked AS pct_rank")
    )


def rank_correlation(panel: DataFrame, x: str, y: str, largest: int) -> DataFrame:
    """Compute the daily Spearman correlation of two columns and its mean over the last 252 rows."""
    pairs = panel.select("trade_date", x, y).dropna()
    ranked = with_mean_rank(
        with_mean_rank(pairs, x, "x_rank", largest), y, "y_rank", largest
    )
    daily_ic = ranked.groupBy("trade_date").agg(
        F.count("*").alias("n_tickers"),
        stats.pearson("x_rank", "y_rank").alias("rank_ic"),
    )
    trailing_year = date_window().rowsBetween(1 - stats.TRADING_DAYS, Window.currentRow)
    return daily_ic.withColumn(
        f"mean_ic_{stats.TRADING_DAYS}", F.avg("rank_ic").over(trailing_year)
    )


def with_quantile(
    panel: DataFrame,
    value_col: str,
    n_quantiles: int,
    largest: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign each date's rows a `quantile` from 1 to `n_quantiles`, by ascending value, then ticker.

    Dates with fewer than `n_quantiles` rows are dropped.
    """
    numbered = ordered.scan(
        panel,
        ["trade_date", *by],
        [value_col, "ticker"],
        largest,
        _number=ordered.position(),
        _size=ordered.group_size(),
    )
    quantile = F.expr(f"int({n_quantiles} * (_number - 1) DIV _size) + 1 AS quantile")
    return numbered.filter(F.col("_size") >= n_quantiles).select(
        *panel.columns, quantile
    )


def select_bottom_n_per_date(panel: DataFrame, value_col: str, count: int) -> DataFrame:
    """Select the `count` lowest rows per date, numbered by `pick_no`, breaking ties by ticker.

    Spark also applies the limit in each map task, so few rows per date are shuffled.
    """
    pick_no = F.row_number().over(
        Window.partitionBy("trade_date").orderBy(value_col, "ticker")
    )
    return panel.withColumn("pick_no", pick_no).filter(F.col("pick_no") <= count)
