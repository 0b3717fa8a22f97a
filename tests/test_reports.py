"""Test the output tables that jobs write in addition to the DataFrame they return."""

import pytest

from tests.support import assert_same_rows, run_sql, get_sql_statements, collect_sorted
from tickerloom.catalog import all_jobs
from tickerloom.plans.inputs_sql import LOADED_HISTORY
from tickerloom.plans.strategy import strategy_performance
from tickerloom.sources.store import OutputDirectory

SQL = get_sql_statements()

# Each job's output tables, with reference queries covering a subset of their columns.
STORED_TABLES = {
    "rsi_panel": {
        "growth_curve": SQL["benchmark_curve"],
        "calendar_returns": f"FROM ({SQL['calendar_returns']}) WHERE series = 'benchmark'",
        "metrics": SQL["benchmark_performance"],
    },
    "signal_study": {
        "rsi_histogram": SQL["rsi_histogram"],
        "rsi_return_density": SQL["rsi_return_density"],
        "correlation_matrix": SQL["correlation_matrix"],
        "oversold_summary": SQL["oversold_summary"],
    },
    "strategy_performance": {
        "positions": f"SELECT * RENAME (rsi AS indicator) FROM ({SQL['position_returns']})",
        "growth_comparison": f"SELECT COLUMNS('date|growth') FROM ({SQL['compare_growth']})",
        "calendar_comparison": f"SELECT * EXCLUDE n_days FROM ({SQL['compare_calendar_returns']})",
    },
    "universe_prices": {
        "universe": SQL["exclude_share_class"],
        "page_quarantine": (
            f"SELECT page_id, verdict FROM ({SQL['page_validation']}) WHERE verdict <> 'ok'"
        ),
    },
    "bar_validation": {
        "accepted_bars": f"""SELECT download_id, ticker, trade_date FROM bars
            EXCEPT SELECT download_id, ticker, trade_date FROM ({SQL["bar_validation"]})""",
    },
    "ticker_prices": {
        "rejected_requests": (
            f"SELECT request_id FROM ({SQL['request_cache']}) WHERE outcome = 'rejected'"
        ),
    },
    "custom_strategy": {
        "skipped_rules": """
            SELECT rule_id,
                   CASE WHEN indicator_name NOT IN ('rsi', 'ret_1d') THEN 'unknown_indicator'
                        WHEN NOT isfinite(weight) THEN 'invalid_weight' END AS reason
            FROM strategy_rules WHERE reason IS NOT NULL""",
    },
}


@pytest.mark.parametrize("job", STORED_TABLES)
def test_output_tables_match_reference_sql(spark, awkward_dir, tmp_path, job):
    all_jobs()[job](spark, awkward_dir, str(tmp_path))
    for table_name, query in STORED_TABLES[job].items():
        expected = run_sql(query, awkward_dir)
        stored_df = OutputDirectory(spark, str(tmp_path)).table(table_name).read()
        assert expected.num_rows > 0
        assert_same_rows(stored_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("indicator", "job"),
    [("ret_1d", "custom_strategy"), ("Drift", "model_strategy_performance")],
)
def test_callable_rule_matches_equivalent_table_rule(
    spark, awkward_dir, indicator, job
):
    query = f"""SELECT final_growth FROM ({SQL[job]}) JOIN strategy_rules USING (rule_id)
        WHERE indicator_name = '{indicator}' AND lower_bound = 0 AND weight = 2"""
    report_df = strategy_performance(
        spark,
        awkward_dir,
        rule=lambda value: 2 * (value >= 0).cast("int"),
        indicator=indicator,
    )
    growth = dict(collect_sorted(report_df, "series", "final_growth"))[indicator]
    assert [growth] == pytest.approx(
        run_sql(query, awkward_dir)["final_growth"].to_pylist()
    )


def test_rejects_unknown_indicator(spark, awkward_dir):
    with pytest.raises(ValueError, match="'RSI' is neither"):
        strategy_performance(spark, awkward_dir, indicator="RSI")


def test_reports_accept_preloaded_prices_and_custom_periods(spark, sample_dir):
    jobs = all_jobs()
    prices_df = jobs["universe_prices"](spark, sample_dir)
    for name in ("signal_study", "strategy_performance"):
        query = f"WITH {LOADED_HISTORY} FROM ({SQL[name].replace('price_history', 'loaded')})"
        expected = run_sql(query, sample_dir)
        assert_same_rows(jobs[name](spark, sample_dir, prices=prices_df), expected)

    input_kwargs = {"prices": prices_df, "periods": [1, 21]}
    expected = run_sql(SQL["momentum_strategy_run"], sample_dir)
    rule_kwargs = {
        "indicator": "ret_21d",
        "rule": lambda monthly_return: monthly_return > 0,
    }
    report_df = strategy_performance(spark, sample_dir, **input_kwargs, **rule_kwargs)
    assert_same_rows(report_df.select(expected.column_names), expected)
    n_days = expected["n_days"][0].as_py()
    assert (
        jobs["benchmark_performance"](spark, sample_dir, **input_kwargs).first().n_days
        == n_days
    )
    panel_df = jobs["rsi_panel"](spark, sample_dir, **input_kwargs)
    assert (
        panel_df.filter("ret_21d IS NOT NULL").select("trade_date").distinct().count()
        == n_days
    )
