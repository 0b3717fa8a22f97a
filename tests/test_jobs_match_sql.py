"""Test that every job expressible in SQL matches its naive DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import TINY_LIMITS, assert_same_rows, run_sql, get_sql_statements
from tickerloom.catalog import all_jobs

JOBS = all_jobs()
STATEMENTS = get_sql_statements()

# Jobs that switch plans when a key is skewed or a join side is too large to broadcast.
ADAPTIVE_JOBS = [
    "close_revisions",
    "closes_as_known",
    "correlated_peers",
    "correlation_clusters",
    "custom_strategy",
    "information_coefficient",
    "membership_history",
    "model_strategy_performance",
    "momentum_quintile_returns",
    "oversold_summary",
    "per_date_transform",
    "point_in_time_benchmark",
    "price_matrix",
    "request_cache",
    "stream_score_entry_prices",
    "stream_score_positions",
    "ticker_prices",
    "universe_prices",
    "watchlist_benchmarks",
    "write_price_csv",
]

PLAN_SETTINGS = {"simple": {"spark.sql.shuffle.partitions": "3"}, "split": TINY_LIMITS}

CASES = [
    *(("sample", "simple", name) for name in STATEMENTS),
    *(("awkward", "simple", name) for name in STATEMENTS),
    *(("awkward", "split", name) for name in ADAPTIVE_JOBS),
    *(("empty", "simple", name) for name in JOBS if name != "import_csv_folder"),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case, run concurrently because small jobs leave most cores idle."""

    def run_job(name, data_dir, plan):
        session = spark.newSession()
        for key, value in PLAN_SETTINGS[plan].items():
            session.conf.set(key, value)
        return JOBS[name](session, data_dir).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["plan"], case["name"]): pool.submit(
            run_job,
            case["name"],
            request.getfixturevalue(f"{case['tables']}_dir"),
            case["plan"],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "plan", "name"), CASES)
def test_job_matches_reference(request, results, tables, plan, name):
    actual = results.pop((tables, plan, name)).result()
    if name in STATEMENTS:
        data_dir = request.getfixturevalue(f"{tables}_dir")
        assert_same_rows(actual, run_sql(STATEMENTS[name], data_dir))
    elif name == "signal_premia":
        assert actual["n_days"].to_pylist() == [0] * 5
    else:
        assert actual.num_rows == 0
