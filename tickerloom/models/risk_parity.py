"""Risk parity (equal risk contribution) weights for the members of each watchlist.

With the members' unit return vectors as the rows of Z, their shrunk correlation matrix is
R = k Z Z' + (1 - k) I, and the target exposures x satisfy x_i (R x)_i = 1/n. Given the portfolio
return series f = Z'x, each x_i is the root of a quadratic. The unknown is therefore f, which has
one entry per date regardless of watchlist size. It minimizes a strongly convex function whose
value, gradient and Hessian are sums over the members. Newton's method runs in a single task for
watchlists that fit in one block. For larger ones, Spark aggregates partial sums across blocks.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.statistics import TRADING_DAYS
from tickerloom.models.arrays import sum_arrays
from tickerloom.operators.joins import fan_out_join, join_lookup
from tickerloom.operators.similarity import as_matrix
from tickerloom.settings import BLOCK_SERIES
from tickerloom.sources.scratch import materialize

# Shrinkage multiplier for off-diagonal covariances, which guarantees a unique solution.
CORRELATION_WEIGHT = 0.9

_MAX_ITERATIONS = 200

# Thresholds on expected improvement. Below the first, a full Newton step is safe and the objective
# is too flat to verify it. Below the second, the solver has converged.
_FULL_STEP_THRESHOLD = 1e-10
_CONVERGENCE_TOLERANCE = 1e-20

_WATCHLIST_KEY = "watchlist_id"
_STATE_SCHEMA = f"{_WATCHLIST_KEY} bigint, point array<double>, step array<double>, objective double, gain double"
_WEIGHTS_SCHEMA = (
    f"{_WATCHLIST_KEY} bigint, ticker string, weight double, portfolio_vol double"
)


def _solve_exposures(
    vectors: np.ndarray, point: np.ndarray, n_members: int
) -> np.ndarray:
    """Solve (1 - k) x^2 + k (z . f) x = 1/n for positive x, avoiding catastrophic cancellation."""
    linear_coef = CORRELATION_WEIGHT * (vectors @ point)
    stable_sum = np.sqrt(
        linear_coef**2 + 4 * (1 - CORRELATION_WEIGHT) / n_members
    ) + np.abs(linear_coef)
    return np.where(
        linear_coef > 0,
        2 / n_members / stable_sum,
        stable_sum / (2 * (1 - CORRELATION_WEIGHT)),
    )


def _compute_partial_sums(
    vectors: np.ndarray, point: np.ndarray, n_members: int
) -> np.ndarray:
    """Return these members' objective, gradient and Hessian terms at `point` as one flat array."""
    x = _solve_exposures(vectors, point, n_members)
    objective = np.sum((1 - CORRELATION_WEIGHT) / 2 * x**2 + np.log(x) / n_members)
    curvature = x**2 / ((1 - CORRELATION_WEIGHT) * x**2 + 1 / n_members)
    return np.concatenate(
        [[objective], x @ vectors, ((vectors.T * curvature) @ vectors).ravel()]
    )


def _take_newton_step(state: dict, sums: np.ndarray) -> dict:
    """Take a Newton step, or backtrack by half if the previous step overshot."""
    point = np.asarray(state["point"])
    step = np.asarray(state["step"])
    n_dims = len(point)
    objective = CORRELATION_WEIGHT / 2 * point @ point + sums[0]
    if objective > state["objective"] and state["gain"] > _FULL_STEP_THRESHOLD:
        return state | {"point": point - step / 2, "step": step / 2}
    residual = sums[1 : n_dims + 1] - point
    step = np.linalg.solve(
        np.eye(n_dims)
        + CORRELATION_WEIGHT * sums[n_dims + 1 :].reshape(n_dims, n_dims),
        residual,
    )
    gain = residual @ step
    return state | {
        "point": point + step,
        "step": step,
        "objective": objective,
        "gain": gain,
    }


def _initialize_state(vector_sum: np.ndarray, n_members: int) -> dict:
    """Initialize the solver at equal exposures, scaled to match the solution's unit variance."""
    point = vector_sum / math.sqrt(
        CORRELATION_WEIGHT * vector_sum @ vector_sum
        + (1 - CORRELATION_WEIGHT) * n_members
    )
    return {
        "point": point,
        "step": np.zeros_like(point),
        "objective": math.inf,
        "gain": math.inf,
    }


def _solve_small_watchlist(members: pa.Table) -> pa.Table:
    n_members = len(members)
    # Projecting onto the members' span preserves dot products and shrinks the Newton system.
    vectors = np.linalg.qr(as_matrix(members["vector"]).T, mode="r").T
    state = _initialize_state(vectors.sum(axis=0), n_members)
    for _ in range(_MAX_ITERATIONS):
        state = _take_newton_step(
            state, _compute_partial_sums(vectors, state["point"], n_members)
        )
        if state["gain"] <= _CONVERGENCE_TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"the weights of watchlist {members[_WATCHLIST_KEY][0]} did not converge"
        )
    holdings = (
        _solve_exposures(vectors, state["point"], n_members)
        / members["volatility"].to_numpy()
    )
    return pa.table(
        {
            _WATCHLIST_KEY: members[_WATCHLIST_KEY],
            "ticker": members["ticker"],
            "weight": holdings / holdings.sum(),
            "portfolio_vol": np.full(
                n_members, math.sqrt(TRADING_DAYS) / holdings.sum()
            ),
        }
    )


def _build_initial_state_table(totals: pa.Table) -> pa.Table:
    row = totals.to_pylist()[0]
    state = _initialize_state(np.array(row["vector"]), row["n_members"])
    return pa.Table.from_pylist([{_WATCHLIST_KEY: row[_WATCHLIST_KEY]} | state])


def _update_state_table(states: pa.Table) -> pa.Table:
    state = states.drop_columns("sums").to_pylist()[0]
    return pa.Table.from_pylist(
        [_take_newton_step(state, as_matrix(states["sums"])[0])]
    )


def _unpack_block_inputs(
    block: pa.Table, state: pa.Table
) -> tuple[np.ndarray, np.ndarray, int]:
    return (
        as_matrix(block["vector"]),
        as_matrix(state["point"])[0],
        block["n_members"][0].as_py(),
    )


def _compute_block_sums(block: pa.Table, state: pa.Table) -> pa.Table:
    return pa.table(
        {
            _WATCHLIST_KEY: state[_WATCHLIST_KEY],
            "sums": [_compute_partial_sums(*_unpack_block_inputs(block, state))],
        }
    )


def _compute_block_holdings(block: pa.Table, state: pa.Table) -> pa.Table:
    holdings = (
        _solve_exposures(*_unpack_block_inputs(block, state))
        / block["volatility"].to_numpy()
    )
    return pa.table(
        {
            _WATCHLIST_KEY: block[_WATCHLIST_KEY],
            "ticker": block["ticker"],
            "holding": holdings,
        }
    )


def _solve_large_watchlists(members: DataFrame, block_size: int) -> DataFrame:
    block = F.pmod(F.xxhash64("ticker"), F.ceil(F.col("n_members") / block_size))
    members = materialize(members.withColumn("block", block))
    blocks = materialize(members.select(_WATCHLIST_KEY, "block").distinct())

    def apply_to_blocks(
        states: DataFrame, function: Callable, schema: str
    ) -> DataFrame:
        points = blocks.join(states, _WATCHLIST_KEY).select(
            _WATCHLIST_KEY, "block", "point"
        )
        cogrouped = members.groupBy(_WATCHLIST_KEY, "block").cogroup(
            points.groupBy(_WATCHLIST_KEY, "block")
        )
        return cogrouped.applyInArrow(function, f"{_WATCHLIST_KEY} bigint, {schema}")

    totals = sum_arrays(members, "vector", [_WATCHLIST_KEY, "n_members"])
    states = materialize(
        totals.groupBy(_WATCHLIST_KEY).applyInArrow(
            _build_initial_state_table, _STATE_SCHEMA
        )
    )
    for _ in range(_MAX_ITERATIONS):
        sums = sum_arrays(
            apply_to_blocks(states, _compute_block_sums, "sums array<double>"),
            "sums",
            [_WATCHLIST_KEY],
        )
        states_with_sums = states.join(sums, _WATCHLIST_KEY)
        states = materialize(
            states_with_sums.groupBy(_WATCHLIST_KEY).applyInArrow(
                _update_state_table, _STATE_SCHEMA
            )
        )
        if states.filter(F.col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    else:
        raise ArithmeticError("the weights of a long watchlist did not converge")

    holdings = materialize(
        apply_to_blocks(
            states, _compute_block_holdings, "ticker string, holding double"
        )
    )
    capital = holdings.groupBy(_WATCHLIST_KEY).agg(F.sum("holding").alias("capital"))
    return join_lookup(holdings, capital, [_WATCHLIST_KEY]).select(
        _WATCHLIST_KEY,
        "ticker",
        (F.col("holding") / F.col("capital")).alias("weight"),
        (math.sqrt(TRADING_DAYS) / F.col("capital")).alias("portfolio_vol"),
    )


def equal_risk_weights(entries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the `weight` of each distinct (watchlist_id, ticker) entry with a return vector.

    Each watchlist's weights are positive and sum to 1. `portfolio_vol` is the annualized volatility
    of the resulting portfolio.
    """
    block_size = BLOCK_SERIES.get(entries.sparkSession)
    eligible = join_lookup(entries, vectors.select("ticker"), ["ticker"])
    member_counts = eligible.groupBy(_WATCHLIST_KEY).agg(
        F.count("*").alias("n_members")
    )
    members = materialize(join_lookup(eligible, member_counts, [_WATCHLIST_KEY]))
    is_small = F.col("n_members") <= block_size
    small_watchlists = fan_out_join(vectors, members.filter(is_small))
    large_watchlists = members.filter(~is_small)
    weights = small_watchlists.groupBy(_WATCHLIST_KEY).applyInArrow(
        _solve_small_watchlist, _WEIGHTS_SCHEMA
    )
    if large_watchlists.isEmpty():
        return weights
    return weights.union(
        _solve_large_watchlists(fan_out_join(vectors, large_watchlists), block_size)
    )
