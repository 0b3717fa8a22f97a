"""Element-wise aggregation of the fixed-size arrays that tasks produce during model fitting."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_arrays(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Sum a column of equal-length arrays element-wise within each group.

    The arrays are exploded into rows first, so no task receives every other task's full array.
    """
    elements = df.select(*group_by, F.posexplode(column).alias("index", "value"))
    totals = elements.groupBy(*group_by, "index").agg(F.sum("value").alias("value"))
    ordered_values = F.sort_array(F.collect_list(F.struct("index", "value")))["value"]
    return totals.groupBy(*group_by).agg(ordered_values.alias(column))


def sum_over_batches(
    df: DataFrame, summarize: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of fixed-size batch summaries, or an empty array for empty input."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(summarize(batch).ravel() for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total]})

    partial_sums = df.mapInArrow(summarize_partition, "total array<double>")
    return np.array(sum_arrays(partial_sums, "total").first().total)
