"""Test that physical plans scale: few shuffles, filter pushdown, no cross joins or Python UDFs."""

import inspect
import re

import pytest

from tests.support import get_physical_plan
from tickerloom.catalog import all_jobs
from tickerloom.plans import downloads, features
from tickerloom.plans.inputs import load_rsi_panel

# Jobs that only build a plan and trigger no action other than a possible size check.
LAZY_JOBS = [
    name
    for name, job in all_jobs().items()
    if "output_dir" not in inspect.signature(job).parameters
    and job.__module__.rpartition(".")[2] not in ("risk", "forecasts")
]

# The main jobs that execute multiple plans because they write tables or fit a model.
EAGER_JOBS = [
    "benchmark_from_csv",
    "benchmark_performance",
    "research_run",
    "returns_panel",
    "rolling_risk",
    "rsi_panel",
    "signal_study",
    "strategy_performance",
    "ticker_prices",
    "universe_prices",
    "walk_forward_model_strategy",
]

PYTHON_JOBS = ["per_ticker_transform", "signal_lookahead_audit"]


def shuffle_keys(df) -> list[str]:
    """Return the keys of every hash shuffle except the calendar's, which moves only distinct dates."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\).*\n(.*)", get_physical_plan(df)
    )
    return [
        key for key, child in shuffles if "keys=[trade_date], functions=[]" not in child
    ]


@pytest.mark.parametrize("name", LAZY_JOBS + EAGER_JOBS)
def test_no_cartesian_products_or_unexpected_python_udfs(
    spark, awkward_dir, plans, name
):
    plan = "\n".join([get_physical_plan(all_jobs()[name](spark, awkward_dir)), *plans])
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert bool(re.search("EvalPython|InPandas|InArrow", plan)) == (name in PYTHON_JOBS)


@pytest.mark.parametrize("name", ["ticker_prices", "request_cache"])
def test_deduplicated_requests_join_prices_on_ticker_and_month(
    spark, awkward_dir, plans, name
):
    all_jobs()[name](spark, awkward_dir)
    (plan,) = [plan for plan in plans if "(trade_date >= start_date)" in plan]
    assert re.search(r"Join \[ticker, month_no\].*\(trade_date >= start_date\)", plan)
    assert "request_id" not in plan


def test_each_cached_file_is_split_into_lines_once(spark, awkward_dir, plans):
    all_jobs()["benchmark_from_csv"](spark, awkward_dir)
    assert "".join(plans).count("split(regexp_replace(csv_text") == 1


def test_rsi_panel_shuffles_prices_once(spark, awkward_dir):
    assert shuffle_keys(load_rsi_panel(spark, awkward_dir)) == ["ticker"]


@pytest.mark.parametrize(
    "name", ["strategy_trades", "ticker_performance", "drawdown_episodes"]
)
def test_per_ticker_jobs_reuse_ticker_partitioning(spark, awkward_dir, name):
    assert shuffle_keys(all_jobs()[name](spark, awkward_dir)) == ["ticker"]


def test_more_periods_add_no_shuffle_sort_or_window(spark, awkward_dir):
    def get_plan_operators(periods):
        plan = get_physical_plan(
            features.momentum_returns(spark, awkward_dir, periods=periods)
        )
        return re.findall(r"- (Exchange|Sort|Window) ", plan)

    assert get_plan_operators([1]) == get_plan_operators([1, 5, 21, 63])


def test_scans_use_filter_pushdown_and_column_pruning(spark, awkward_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    range_plan = get_physical_plan(downloads.price_history_scan(spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(trade_date,2025-10-01), LessThan(trade_date,2025-10-24)"
        in range_plan
    )
    assert "fetched_at" not in range_plan
    slice_plan = get_physical_plan(
        downloads.ticker_slice(spark, awkward_dir, ticker="AAA")
    )
    assert "EqualTo(ticker,AAA)" in slice_plan and "EqualTo(field,Close)" in slice_plan


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(all_jobs()["top_oversold_daily"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
