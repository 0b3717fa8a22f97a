"""Numeric expressions that represent all missing or undefined values as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return Column expressions unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null for other input."""
    # A failing try_cast throws and catches an exception, which is far slower than the regex check.
    return finite_or_null(F.when(text.rlike(_DECIMAL_NUMBER), text).cast("double"))


def simple_return(end_value: Column | str, start_value: Column | str) -> Column:
    """Return `end_value / start_value - 1`, or null if either is null or `start_value` is zero."""
    return F.try_divide(end_value, start_value) - 1
