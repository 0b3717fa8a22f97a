"""Logistic regression for predicting a ticker's next-day price direction.

With so few features, each Newton step is a single aggregation, and about five steps converge to
full precision. Spark ML's quasi-Newton solver takes several times as many passes and stops at eight
digits of precision.
"""

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 30

# Stop after a step whose expected log-likelihood gain per row is below this value.
_CONVERGENCE_TOLERANCE = 1e-13

# Backtrack by halving the step if it increased the mean loss by more than this rounding tolerance.
_LOSS_TOLERANCE = 1e-10


def _log_odds(terms: Sequence[str], coefficients: np.ndarray) -> Column:
    pairs = zip(coefficients.tolist(), terms, strict=True)
    return F.expr(
        " + ".join(f"{coefficient!r}D * {term}" for coefficient, term in pairs)
    )


def _compute_loss_and_derivatives(
    df: DataFrame, label: str, terms: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, its gradient and its Hessian. All are NaN for empty input."""
    predictions = (
        df.withColumn("_odds", _log_odds(terms, coefficients))
        .withColumn("_surprise", F.expr(f"IF(boolean({label}), -_odds, _odds)"))
        .withColumn("_p", F.expr("1 / (1 + exp(-_odds))"))
    )
    means = predictions.selectExpr(
        "avg(greatest(_surprise, 0) + log1p(exp(-abs(_odds))))",
        *(f"avg((_p - int({label})) * {x})" for x in terms),
        *(f"avg(_p * (1 - _p) * {x} * {y})" for x in terms for y in terms),
    )
    values = np.array(means.first(), dtype=float)
    n_terms = len(terms)
    return (
        values[0],
        values[1 : n_terms + 1],
        values[n_terms + 1 :].reshape(n_terms, n_terms),
    )


def fit_logistic_regression(
    train_df: DataFrame, label: str, features: Sequence[str]
) -> Column:
    """Fit an unregularized logistic regression and return its predicted probability as a Column.

    The result is null if the training set is empty. If no finite maximum-likelihood estimate
    exists, the coefficients reached after a fixed number of iterations are used.
    """
    terms = ["1", *features]
    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            train_df, label, terms, coefficients
        )
        if math.isnan(loss):
            return F.lit(None).cast("double")
        if loss > best_loss + _LOSS_TOLERANCE:
            step /= 2
            coefficients -= step
            continue
        # Scale the Hessian so that a feature with small values is not treated as collinear.
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        inverse = np.linalg.pinv(hessian / np.outer(scale, scale), rcond=1e-12)
        step = -(inverse @ (gradient / scale)) / scale
        coefficients = coefficients + step
        best_loss = loss
        if -gradient @ step < _CONVERGENCE_TOLERANCE:
            break
    else:
        logging.getLogger(__name__).warning(
            "no convergence in %d steps", _MAX_ITERATIONS
        )
    return 1 / (1 + F.exp(-_log_odds(terms, coefficients)))
