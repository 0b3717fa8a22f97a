"""Apply user-defined pandas functions to the panel. Data is sent to Python as Arrow batches."""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.functions.signals import Rule
from tickerloom.operators.rsi import RSI_WINDOW

SeriesFunction = Callable[[pd.Series], pd.Series]


def _align_result(result, labels: pd.Index, may_be_shorter: bool) -> np.ndarray:
    """Align `result` to `labels` by index if its labels match, otherwise by position."""
    if (
        isinstance(result, pd.Series)
        and result.index.is_unique
        and result.index.isin(labels).all()
    ):
        if may_be_shorter or len(result) == len(labels):
            result = result.reindex(labels)
    values = pd.Series(
        result, labels if np.isscalar(result) else None, "float64"
    ).to_numpy()
    if len(values) != len(labels):
        raise ValueError(f"a function gave {len(values)} values for {len(labels)}")
    return values


def _transform_by_group(
    panel: DataFrame,
    group_col: str,
    index_col: str,
    value_col: str,
    funcs: Mapping[str, SeriesFunction],
) -> DataFrame:
    if conflicting_cols := set(funcs) & set(panel.columns):
        raise ValueError(
            f"the panel already has the columns {sorted(conflicting_cols)}"
        )

    def transform_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(index_col)
        labels = pd.Index(table[index_col].to_numpy(), name=index_col)
        series = pd.Series(table[value_col].to_numpy(), index=labels, name=value_col)
        for name, func in funcs.items():
            result = _align_result(
                func(series.copy()), labels, may_be_shorter=group_col == "ticker"
            )
            table = table.append_column(name, pa.Array.from_pandas(result))
        return table

    schema = StructType(
        [*panel.schema, *(StructField(name, DoubleType()) for name in funcs)]
    )
    return panel.groupBy(group_col).applyInArrow(transform_group, schema)


def transform_by_ticker(
    panel: DataFrame, value_col: str, funcs: Mapping[str, SeriesFunction]
) -> DataFrame:
    """Add one column per function, computed from each ticker's `value_col` series.

    The input is indexed by ascending date. A result indexed by date may be shorter than the input,
    and missing dates get null. Other results are aligned by position and must match the input length.
    """
    return _transform_by_group(panel, "ticker", "trade_date", value_col, funcs)


def transform_by_date(
    panel: DataFrame, value_col: str, funcs: Mapping[str, SeriesFunction]
) -> DataFrame:
    """Add one column per function, computed from each date's `value_col` series.

    The input is indexed by ascending ticker. Results must match its length and are aligned by ticker
    if indexed by ticker, otherwise by position. A user-defined function needs all rows for a date in
    one task, whereas the `cross_section` operators can split a date across tasks.
    """
    return _transform_by_group(panel, "trade_date", "ticker", value_col, funcs)


def series_rule(decide: SeriesFunction) -> Rule:
    """Build a rule from a vectorized function returning one position per value. Nulls become NaN."""

    @F.pandas_udf(DoubleType())
    def positions(values: pd.Series) -> pd.Series:
        return pd.Series(decide(values.astype("float64")), dtype="float64")

    return positions


def python_rule(decide: Callable[[float], float]) -> Rule:
    """Build a rule from a scalar value-to-position function. `series_rule` is much faster."""
    return series_rule(lambda values: values.map(decide))


def smoothed_rsi(returns: pd.Series, window: int = RSI_WINDOW) -> pd.Series:
    """Compute Wilder's RSI from the `window`-th return on, using EMAs seeded with a simple mean."""

    def smooth(changes: pd.Series) -> pd.Series:
        seeded = changes.iloc[window - 1 :].copy()
        seeded.iloc[:1] = changes.iloc[:window].mean()
        return seeded.ewm(alpha=1 / window, adjust=False).mean()

    avg_gain = smooth(np.maximum(returns, 0.0))
    avg_loss = smooth(np.maximum(-returns, 0.0))
    return 100 * avg_gain / (avg_gain + avg_loss)
