"""Column-level statistics: histograms, correlations, quantiles and sampling.

The histograms, `describe` and `stratified_sample` scan their input more than once, so pass a
stored or materialized table to avoid recomputing an expensive plan.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.operators import ordered
from tickerloom.operators.joins import join_lookup

BINS = 50

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A quantile sketch of this size has a rank error under 0.04% with 99% confidence.
_SKETCH_SIZE = 8_192

# 2^14 HyperLogLog registers keep the standard error of a distinct count under 1%.
_DISTINCT_PRECISION = 14


def _compute_bin_ranges(df: DataFrame, bins: int) -> dict[str, tuple[float, float]]:
    """Return each column's lower bound and bin width, padding constant columns by 0.5 on each side."""
    if bins < 1:
        raise ValueError(f"bins must be positive, got {bins}")
    bounds = df.agg(*(F.array(F.min(name), F.max(name)) for name in df.columns)).first()
    ranges = {}
    for name, (low, high) in zip(df.columns, bounds, strict=True):
        if low == high:
            low = (low or 0.0) - 0.5
            high = (high or 0.0) + 0.5
        ranges[name] = low, (high - low) / bins
    return ranges


def _bin_index(value: Column, low: float, width: float, bins: int) -> Column:
    # Floating-point division can be off by one bin, so check the estimate against the bin edges.
    estimate = F.floor(F.try_divide(value - low, F.lit(width)))
    bin_index = (
        F.when(value < low + estimate * width, estimate - 1)
        .when(value >= low + (estimate + 1) * width, estimate + 1)
        .otherwise(estimate)
    )
    return F.least(bin_index, F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, value_col: str, bins: int = BINS) -> DataFrame:
    """Count values in equal-width bins, including empty bins. Return no rows if there are no values.

    Each bin includes its lower edge, and the last bin also includes the maximum value.
    """
    values = df.select(value_col).dropna()
    low, width = _compute_bin_ranges(values, bins)[value_col]
    counts = values.groupBy(
        _bin_index(F.col(value_col), low, width, bins).alias("bin")
    ).count()
    bin_index = F.col("bin")
    return (
        counts.agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .filter(F.size("counts") > 0)
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            "bin",
            (low + bin_index * width).alias("lower_edge"),
            (low + (bin_index + 1) * width).alias("upper_edge"),
            F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias("n_rows"),
        )
    )


def joint_histogram(
    df: DataFrame, axes: Mapping[str, str], bins: int = BINS
) -> DataFrame:
    """Count rows in each non-empty grid cell. `axes` maps output bin columns to input columns."""
    values = df.select(*axes.values()).dropna()
    ranges = _compute_bin_ranges(values, bins)
    bin_cols = [
        _bin_index(F.col(col), *ranges[col], bins).alias(name)
        for name, col in axes.items()
    ]
    return values.groupBy(*bin_cols).agg(F.count("*").alias("n_rows"))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise-complete Pearson correlations in one pass, with one row per ordered pair."""

    def build_entry(x: str, y: str) -> Column:
        correlation = (
            F.when(stats.has_variation(x), 1.0)
            if x == y
            else stats.pearson(*sorted((x, y)))
        )
        return F.struct(
            F.lit(x).alias("x"),
            F.lit(y).alias("y"),
            F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull()).alias("n_pairs"),
            correlation.alias("correlation"),
        )

    entries = F.array(
        *(build_entry(x, y) for x, y in itertools.product(columns, repeat=2))
    )
    return df.agg(entries.alias("entries")).select(F.inline("entries"))


def bucket_means(df: DataFrame, bucket: Column, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and pooled mean forward return per bucket, excluding null buckets."""
    return (
        df.groupBy(*by, bucket.alias("bucket"))
        .agg(F.count("*").alias("n_rows"), F.avg("fwd_ret_1d").alias("mean_fwd_ret"))
        .filter(F.col("bucket").isNotNull())
    )


def stack_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into (column_name, value) rows, dropping nulls."""
    doubles = df.select(*(F.col(name).cast("double") for name in columns))
    return doubles.unpivot([], list(columns), "column_name", "value").dropna()


def exact_quantiles(
    values: DataFrame, probabilities: Mapping[str, float], largest: int
) -> DataFrame:
    """Compute linearly interpolated quantiles of (column_name, value) rows, one column per probability.

    Spark's `percentile` collects every value in one task. This instead counts and ranks the distinct
    values with a distributed scan, then aggregates only those at the required positions.
    """
    cumulative_counts = ordered.scan(
        values.groupBy("column_name", "value").agg(F.count("*").alias("ties")),
        ["column_name"],
        ["value"],
        largest,
        end=ordered.running_sum(F.col("ties")),
        total=ordered.group_sum(F.col("ties")),
    )

    def value_at(index: Column) -> Column:
        contains_index = (F.col("end") - F.col("ties") <= index) & (
            index < F.col("end")
        )
        return F.max(F.when(contains_index, F.col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("total") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy("column_name").agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles, one row per column even if empty."""
    df = df.select(*(F.col(name).cast("double") for name in columns))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_rows"),
            F.avg(name).alias("mean_value"),
            stats.stable_stddev(name).alias("std_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    summary = df.agg(F.array(*column_stats).alias("moments")).select(
        F.inline("moments")
    )
    quartiles = exact_quantiles(stack_values(df, columns), QUARTILES, df.count())
    return summary.join(quartiles, "column_name", "left").select(
        "column_name",
        "n_rows",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def estimate_percentiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    by: Sequence[str],
    totals: bool = False,
) -> DataFrame:
    """Estimate percentiles with mergeable KLL sketches, returning one row per group and `percent`.

    With `totals`, also cube over `by`, with null in the rolled-up columns. The totals merge the
    per-group sketches, so each row is still sketched only once.
    """
    sketches = df.groupBy(*by).agg(
        F.kll_sketch_agg_double(value_col, _SKETCH_SIZE).alias("sketch")
    )
    if totals:
        merged = F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch")
        sketches = sketches.cube(*by).agg(merged)
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([n / 100 for n in percents])
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percents)), quantiles))
    return (
        sketches.withColumn("n_rows", F.kll_sketch_get_n_double("sketch"))
        .select(*by, "n_rows", estimates.alias("percent", "estimate"))
        .select(*by, "percent", "n_rows", "estimate")
    )


def estimate_tickers_by_period(df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct ticker counts by day, month, year and overall.

    Rows are sketched once per day, and longer periods merge the daily sketches.
    """
    daily_sketches = df.groupBy("trade_date").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("ticker"), _DISTINCT_PRECISION).alias("sketch"),
    )
    day = F.col("trade_date").cast("string")
    month = F.substring_index(day, "-", 2)
    year = F.substring_index(day, "-", 1)
    return (
        daily_sketches.withColumn(
            "period_label", F.explode(F.array(day, month, year, F.lit("all")))
        )
        .groupBy("period_label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_tickers"),
        )
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, key: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample `sample_size` rows per stratum, or all if fewer, and add `sample_weight`.

    Rows with the lowest `key` hashes are selected, so the sample is independent of partitioning.
    Only candidates below a hash threshold are sorted (Meng, "Scalable simple random sampling",
    2013). The oversampling margin keeps the probability of a shortfall below 1e-20.
    """
    stratum_sizes = df.groupBy(stratum_col).agg(F.count("*").alias("_n_rows"))
    n_candidates = sample_size + 10 * math.sqrt(sample_size) + 100
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / 2.0**53
    stratum_window = Window.partitionBy(stratum_col).orderBy("_draw", *key)
    return (
        join_lookup(df, stratum_sizes, [stratum_col])
        .withColumn("_draw", uniform_hash)
        .filter(F.col("_draw") * F.col("_n_rows") < n_candidates)
        .withColumn("_place", F.row_number().over(stratum_window))
        .filter(F.col("_place") <= sample_size)
        .select(
            *df.columns,
            F.expr(f"_n_rows / least(_n_rows, {sample_size}) AS sample_weight"),
        )
    )
