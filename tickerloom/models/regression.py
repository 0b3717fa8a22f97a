"""OLS regressions of the next day's return on the daily return and RSI.

With two features, the coefficients have a closed form in the means and covariances. Any number of
models can therefore be fitted in one aggregation, entirely in the JVM.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.ordered import before
from tickerloom.operators.performance import portfolio_returns, yearly_returns

# Aliases for the two features and the target in the formulas below.
_VARIABLES = {"a": "ret_1d", "b": "rsi", "y": "fwd_ret_1d"}
_PAIRS = list(itertools.combinations_with_replacement(_VARIABLES, 2))

# Relative tolerance for treating features as constant or collinear, allowing for rounding error.
_TOLERANCE = 1e-12

COEFFICIENTS = ["intercept", "coef_ret_1d", "coef_rsi"]


def _moment_aggregates() -> list[Column]:
    """Build count, mean, min, max and covariance aggregates over rows with a non-null RSI."""
    columns = {
        key: F.expr(f"IF(rsi IS NULL, NULL, {name})")
        for key, name in _VARIABLES.items()
    }
    return [
        F.count("rsi").alias("n_rows"),
        *(F.avg(columns[key]).alias(f"mean_{key}") for key in columns),
        *(F.min(columns[key]).alias(f"min_{key}") for key in columns),
        *(F.max(columns[key]).alias(f"max_{key}") for key in columns),
        *(F.covar_pop(columns[u], columns[v]).alias(f"cov_{u}{v}") for u, v in _PAIRS),
    ]


def _solve_ols(moments: DataFrame) -> DataFrame:
    """Add the coefficients and `r_squared`, all null when there is no unique solution."""
    determinant = f"""
        CASE WHEN max_a - min_a > {_TOLERANCE} * abs(mean_a)
              AND max_b - min_b > {_TOLERANCE} * abs(mean_b)
              AND cov_ab * cov_ab < (1 - {_TOLERANCE}) * cov_aa * cov_bb
             THEN cov_aa * cov_bb - cov_ab * cov_ab
        END"""
    r_squared = "try_divide(coef_ret_1d * cov_ay + coef_rsi * cov_by, cov_yy)"
    return (
        moments.withColumn("determinant", F.expr(determinant))
        .withColumn(
            "coef_ret_1d", F.expr("(cov_ay * cov_bb - cov_by * cov_ab) / determinant")
        )
        .withColumn(
            "coef_rsi", F.expr("(cov_by * cov_aa - cov_ay * cov_ab) / determinant")
        )
        .withColumn(
            "intercept", F.expr("mean_y - coef_ret_1d * mean_a - coef_rsi * mean_b")
        )
        .withColumn("r_squared", F.expr(f"IF(min_y < max_y, {r_squared}, NULL)"))
    )


def fit_per_ticker(panel: DataFrame, min_rows: int) -> DataFrame:
    """Fit one model for each ticker with at least `min_rows` non-null RSI values."""
    moments = (
        panel.groupBy("ticker")
        .agg(*_moment_aggregates())
        .filter(F.col("n_rows") >= min_rows)
    )
    return _solve_ols(moments).select("ticker", "n_rows", *COEFFICIENTS, "r_squared")


def fit_expanding_window(panel: DataFrame) -> DataFrame:
    """Fit one model per year on the `n_train` rows from all prior years.

    Each year is aggregated once, and the yearly moments are pooled instead of the raw rows.
    Years without a unique solution are omitted.
    """
    prior_years = before(Window.partitionBy().orderBy("year"))
    n_train = F.sum("n_rows").over(prior_years)

    def pooled_mean(expression: str) -> Column:
        return F.try_divide(
            F.sum(F.expr(f"n_rows * ({expression})")).over(prior_years), n_train
        )

    yearly_moments = panel.groupBy(F.year("trade_date").alias("year")).agg(
        *_moment_aggregates()
    )
    training_moments = yearly_moments.select(
        "year",
        n_train.alias("n_train"),
        *(pooled_mean(f"mean_{key}").alias(f"mean_{key}") for key in _VARIABLES),
        *(
            F.min(f"min_{key}").over(prior_years).alias(f"min_{key}")
            for key in _VARIABLES
        ),
        *(
            F.max(f"max_{key}").over(prior_years).alias(f"max_{key}")
            for key in _VARIABLES
        ),
        *(
            pooled_mean(f"cov_{u}{v} + mean_{u} * mean_{v}").alias(f"mean_{u}{v}")
            for u, v in _PAIRS
        ),
    ).withColumns(
        {f"cov_{u}{v}": F.expr(f"mean_{u}{v} - mean_{u} * mean_{v}") for u, v in _PAIRS}
    )
    return (
        _solve_ols(training_moments).select("year", "n_train", *COEFFICIENTS).dropna()
    )


def backtest_predictions(panel: DataFrame, yearly_models: DataFrame) -> DataFrame:
    """Add each yearly model's `return_pct` from holding tickers with a positive predicted return."""
    # Safe to broadcast: there is only one model per calendar year.
    models = F.broadcast(yearly_models)
    is_long = F.expr(
        "coalesce(intercept + coef_ret_1d * ret_1d + coef_rsi * rsi > 0, false)"
    )
    scored = panel.withColumn("year", F.year("trade_date")).join(models, "year")
    results = yearly_returns(
        portfolio_returns(scored, {"model": is_long.cast("double")})
    )
    return results.join(models, "year").select(*yearly_models.columns, "return_pct")
