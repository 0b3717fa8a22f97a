"""A hidden Markov model of daily returns with three regimes shared by all tickers.

Returns are discretized into symbols by sign and magnitude relative to the ticker's median absolute
return. This makes tickers comparable and prevents a bad price from forming its own regime. Zero
returns, which can indicate a trading halt, are treated as missing observations.

The model is fitted by expectation-maximization (Baum-Welch). Tasks run the forward-backward pass
over their tickers, Spark sums the expected counts, and only the totals are collected to the driver.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.models.arrays import sum_over_batches
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.sources.scratch import materialize

REGIMES = ("falling", "calm", "rising")

# Bin edges and a representative return for each symbol, in units of median absolute return.
_SYMBOL_EDGES = np.array([-3.0, -1.5, -0.6, 0.0, 0.6, 1.5, 3.0])
_SYMBOL_MOVES = np.array([-4.0, -2.1, -1.0, -0.3, 0.3, 1.0, 2.1, 4.0])
_MISSING_SYMBOL = len(_SYMBOL_MOVES)

# Number of ticker histories processed in one vectorized pass.
_HISTORIES_PER_BATCH = 256


class RegimeModel(NamedTuple):
    """Initial, transition and emission probabilities, indexed by regime."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def describe_model(spark: SparkSession, model: RegimeModel) -> DataFrame:
    """Return one row of parameters per regime, with `mean_move` in median absolute returns."""
    columns = {"regime": REGIMES, "mean_move": model.emission @ _SYMBOL_MOVES}
    parameters = {name: values.tolist() for name, values in model._asdict().items()}
    return spark.createDataFrame(pa.table(columns | parameters)).coalesce(1)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _initialize_model() -> RegimeModel:
    means = np.array([[-0.5], [0.0], [0.5]])
    stddevs = np.array([[2.5], [1.5], [2.5]])
    emission = _normalize_counts(
        np.exp(-0.5 * ((_SYMBOL_MOVES - means) / stddevs) ** 2)
    )
    return RegimeModel(
        _normalize_counts(np.ones(3)), _normalize_counts(1 + 97 * np.eye(3)), emission
    )


def _iter_symbol_batches(
    histories: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a padded (dates, tickers) symbol matrix per batch, with a mask excluding the padding."""
    for offset in range(0, len(histories), _HISTORIES_PER_BATCH):
        batch = histories.slice(offset, _HISTORIES_PER_BATCH)
        lengths = pc.list_value_length(batch).to_numpy()
        symbols = np.full((lengths.max(), len(batch)), _MISSING_SYMBOL)
        for ticker_idx, history in enumerate(batch):
            returns = history.values.to_numpy()
            nonzero_idx = np.flatnonzero(returns)
            if len(nonzero_idx):
                scaled = returns[nonzero_idx] / np.median(np.abs(returns[nonzero_idx]))
                symbols[nonzero_idx, ticker_idx] = np.searchsorted(
                    _SYMBOL_EDGES, scaled
                )
        yield symbols, np.arange(len(symbols))[:, None] < lengths


def _forward_pass(
    model: RegimeModel, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return filtered regime probabilities, emission likelihoods and per-step evidence."""
    likelihood = np.vstack([model.emission.T, np.ones(len(REGIMES))])[symbols]
    filtered_probs = np.empty_like(likelihood)
    evidence = np.empty((*symbols.shape, 1))
    prior = model.start
    ones = np.ones((len(REGIMES), 1))
    for day in range(len(symbols)):
        joint = prior * likelihood[day]
        np.matmul(joint, ones, out=evidence[day])
        prior = (
            np.divide(joint, evidence[day], out=filtered_probs[day]) @ model.transition
        )
    return filtered_probs, likelihood, evidence


def _expected_counts(
    model: RegimeModel, symbols: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Return the log likelihood and expected start, transition and emission counts as one array."""
    filtered_probs, likelihood, evidence = _forward_pass(model, symbols)
    scaled_likelihood = likelihood / evidence
    backward = np.ones_like(filtered_probs)
    for day in range(len(symbols) - 1, 0, -1):
        np.matmul(
            scaled_likelihood[day] * backward[day],
            model.transition.T,
            out=backward[day - 1],
        )
    posterior = filtered_probs * backward
    next_state_weights = (scaled_likelihood * backward * valid_mask[:, :, None])[1:]
    transitions = model.transition * np.tensordot(
        filtered_probs[:-1], next_state_weights, ([0, 1], [0, 1])
    )
    emissions = [
        np.bincount(
            symbols.ravel(), posterior[:, :, regime].ravel(), _MISSING_SYMBOL + 1
        )[:-1]
        for regime in range(len(REGIMES))
    ]
    starts = posterior[0].sum(axis=0)
    return np.concatenate(
        [[np.log(evidence).sum()], starts, transitions.ravel(), *emissions]
    )


def collect_ticker_histories(panel: DataFrame) -> DataFrame:
    """Collect each ticker's rows into sorted `days` and `returns` arrays, materialized for reuse."""
    value_columns = [name for name in panel.columns if name not in TICKER_DATE_KEY]
    days = F.sort_array(F.collect_list(F.struct("trade_date", *value_columns))).alias(
        "days"
    )
    histories = panel.groupBy("ticker").agg(days)
    return materialize(histories.withColumn("returns", F.col("days.ret_1d")))


def _run_em_step(histories: DataFrame, model: RegimeModel) -> tuple[RegimeModel, float]:
    """Return the updated model and the input model's log likelihood per observed return."""
    totals = sum_over_batches(
        histories.select("returns"),
        lambda batch: sum(
            _expected_counts(model, *encoded)
            for encoded in _iter_symbol_batches(batch["returns"])
        ),
    )
    if not totals.size:
        return model, 0.0
    n = len(REGIMES)
    # Laplace smoothing keeps every probability above zero.
    starts, transitions, emissions = np.split(totals[1:] + 1, [n, n + n * n])
    counts = starts, transitions.reshape(n, n), emissions.reshape(n, -1)
    return RegimeModel(*map(_normalize_counts, counts)), totals[0] / emissions.sum()


def fit_regimes(
    histories: DataFrame, max_iterations: int = 30, tolerance: float = 1e-4
) -> RegimeModel:
    """Run EM until the log likelihood per return improves by less than `tolerance`.

    The fitted regimes are sorted by mean return.
    """
    model = _initialize_model()
    best_log_likelihood = -np.inf
    for _ in range(max_iterations):
        model, log_likelihood = _run_em_step(histories, model)
        if log_likelihood - best_log_likelihood < tolerance:
            break
        best_log_likelihood = log_likelihood
    else:
        logging.getLogger(__name__).warning(
            "no convergence in %d iterations", max_iterations
        )
    order = np.argsort(model.emission @ _SYMBOL_MOVES, kind="stable")
    return RegimeModel(
        model.start[order], model.transition[order][:, order], model.emission[order]
    )


def label_regimes(histories: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the panel rows with the most likely `regime` and its `probability`.

    The model and each ticker's median absolute return are estimated from all dates. Given those,
    a label uses only returns through its own date, so it can be evaluated against later returns.
    """

    @F.arrow_udf("array<struct<regime: string, probability: double>>")
    def predict_regimes(returns: pa.Array) -> pa.Array:
        filtered_probs = np.concatenate(
            [
                _forward_pass(model, symbols)[0].transpose(1, 0, 2)[valid_mask.T]
                for symbols, valid_mask in _iter_symbol_batches(returns)
            ]
        )
        predictions = pa.array(REGIMES).take(
            filtered_probs.argmax(axis=1)
        ), filtered_probs.max(axis=1)
        offsets = np.append(0, np.cumsum(pc.list_value_length(returns)))
        daily_labels = pa.StructArray.from_arrays(
            predictions, ["regime", "probability"]
        )
        return pa.ListArray.from_arrays(offsets, daily_labels)

    labelled = histories.withColumn("labels", predict_regimes("returns"))
    return labelled.select("ticker", F.inline(F.arrays_zip("days", "labels"))).select(
        "ticker", "days.*", "labels.*"
    )
