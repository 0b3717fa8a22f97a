"""Column expressions that map indicator values to trading signals and buckets."""

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numeric import as_column

# RSI below this threshold triggers a buy signal.
OVERSOLD_BELOW = 30

# Edges of the oversold, neutral and overbought RSI buckets.
RSI_EDGES = (0, 30, 70, 100)

Rule = Callable[[Column], Column]


def is_oversold(rsi: Column | str = "rsi", threshold: float = OVERSOLD_BELOW) -> Column:
    """Return whether the RSI is strictly below the threshold. A null RSI returns false."""
    return F.coalesce(as_column(rsi) < threshold, F.lit(False))


def buy_oversold(
    rsi: Column | str = "rsi", threshold: float = OVERSOLD_BELOW
) -> Column:
    """Return the standard rule's position: 1.0 while oversold, otherwise 0.0."""
    return is_oversold(rsi, threshold).cast("double")


def buy_rising(ret: Column | str) -> Column:
    """Return the momentum rule's position: 1.0 if the trailing return is positive, otherwise 0.0."""
    return F.coalesce(as_column(ret) > 0, F.lit(False)).cast("double")


def in_band(value: Column, lower: Column, upper: Column) -> Column:
    """Return whether `lower <= value < upper`, treating a null or NaN bound as unbounded."""

    def bound_or_default(bound: Column, default: float) -> Column:
        return F.coalesce(F.nanvl(bound, F.lit(default)), F.lit(default))

    return (value >= bound_or_default(lower, -math.inf)) & (
        value < bound_or_default(upper, math.inf)
    )


def bucket(value: Column | str = "rsi", edges: Sequence[float] = RSI_EDGES) -> Column:
    """Return the value's zero-based bucket index, or null if it falls outside `edges`.

    Buckets are right-inclusive, and the first also includes its lower edge. An RSI of exactly 30
    therefore falls in the oversold bucket even though it does not trigger a buy signal.
    """
    if len(edges) < 2 or any(low >= high for low, high in itertools.pairwise(edges)):
        raise ValueError(f"edges must be two or more ascending numbers, got {edges}")
    value = as_column(value)
    bucket_index = F.when(value < edges[0], None)
    for index, upper in enumerate(edges[1:]):
        bucket_index = bucket_index.when(value <= upper, index)
    return bucket_index
