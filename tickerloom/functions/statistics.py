"""Aggregate expressions. Undefined results are null, never NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numeric import as_column, finite_or_null

TRADING_DAYS = 252


def has_variation(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values, using an exact comparison."""
    return F.min(value) < F.max(value)


def stable_stddev(value: Column | str) -> Column:
    """Compute the sample standard deviation, exactly 0 for constant values in any merge order."""
    return F.when(has_variation(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of non-null pairs, or null if either side is constant."""
    x, y = as_column(x), as_column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variation(x) & has_variation(y),
        F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr),
    )


def compound_growth(returns: Column | str) -> Column:
    """Compound returns into a cumulative growth factor."""
    return F.product(1 + as_column(returns))


def gain_percent(growth: Column | str) -> Column:
    """Convert a growth factor to a percentage gain."""
    return 100 * (as_column(growth) - 1)


def annual_return(returns: Column | str) -> Column:
    """Annualize the mean daily return."""
    return TRADING_DAYS * F.avg(returns)


def annual_volatility(returns: Column | str) -> Column:
    """Annualize the standard deviation of daily returns."""
    return math.sqrt(TRADING_DAYS) * stable_stddev(returns)


def sharpe(returns: Column | str) -> Column:
    """Compute the annualized Sharpe ratio, assuming a risk-free rate of zero."""
    return finite_or_null(
        F.try_divide(annual_return(returns), annual_volatility(returns))
    )


def annual_growth_percent(ratio: Column, n_days: Column) -> Column:
    """Convert a growth `ratio` over `n_days` to a CAGR in percent, or null for a negative ratio."""
    return finite_or_null(
        F.when(ratio >= 0, gain_percent(F.pow(ratio, TRADING_DAYS / n_days)))
    )
