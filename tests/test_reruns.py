"""Test that reruns reuse committed outputs, rebuild incomplete ones and resume after a crash."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    day,
    timestamp_on_day,
    run_sql,
    get_sql_statements,
    collect_sorted,
    write_tables,
)
from tickerloom.catalog import all_jobs
from tickerloom.operators.requests import validate_requests
from tickerloom.plans import downloads, indicators, loaders, strategy
from tickerloom.sources.request_cache import RequestCache
from tickerloom.sources.store import OutputDirectory, VersionedDirectory
from tickerloom.sources.tables import SchemaError, fingerprint, read_table, table_path

SQL = get_sql_statements()


class SimulatedCrash(Exception):
    """Simulates a crash between writing a table's files and committing them."""


class CommitLog(list):
    """Records committed table names and can inject a crash at a given table's nth commit."""

    stop_at = None

    def record(self, table_name: str) -> None:
        if (table_name, self.count(table_name) + 1) == self.stop_at:
            self.stop_at = None
            raise SimulatedCrash("stopped on purpose")
        self.append(table_name)


@pytest.fixture
def commits(monkeypatch) -> CommitLog:
    commit_log = CommitLog()
    original_commit = VersionedDirectory.commit

    def record_and_commit(directory, *args, **kwargs):
        commit_log.record(Path(directory.path).name)
        original_commit(directory, *args, **kwargs)

    monkeypatch.setattr(VersionedDirectory, "commit", record_and_commit)
    return commit_log


@pytest.fixture
def output(spark, tmp_path):
    return OutputDirectory(spark, str(tmp_path / "out"))


def test_loader_reuses_output_only_for_same_source_and_arguments(
    spark, tmp_path, output, commits
):
    def write_bars(close):
        bars = [
            (1, ticker, day(n), "Close", close, timestamp_on_day(9))
            for ticker in "AB"
            for n in range(4)
        ]
        return write_tables(tmp_path / "in", bars=bars)

    def load_prices(tickers, end_date):
        options = {"tickers": tickers, "start_date": day(1), "end_date": end_date}
        return collect_sorted(
            loaders.recent_universe_prices(spark, data_dir, output.path, **options)
        )

    data_dir = write_bars(1.0)
    assert load_prices(["A", "?"], day(2)) == [("?", day(1), None), ("A", day(1), 1.0)]
    assert load_prices(["?", "A", "A"], "2024-01-02") == [
        ("?", day(1), None),
        ("A", day(1), 1.0),
    ]
    assert len(commits) == 1
    assert load_prices(["B"], day(2)) == [("B", day(1), 1.0)]
    assert load_prices(["B"], day(3)) == [("B", day(1), 1.0), ("B", day(2), 1.0)]
    write_bars(2.0)
    assert load_prices(["B"], day(3)) == [("B", day(1), 2.0), ("B", day(2), 2.0)]
    prices_df = loaders.ticker_prices(
        spark, data_dir, tickers=["B"], start_date=day(3), end_date=day(4)
    )
    assert collect_sorted(prices_df) == [(0, "B", day(3), 2.0)]


@pytest.mark.parametrize(
    "arguments",
    [
        {"tickers": []},
        {"tickers": "AAA"},
        {"end_date": "2025-10-01"},
        {"end_date": "soon"},
    ],
)
def test_loader_rejects_invalid_arguments(spark, empty_dir, arguments):
    with pytest.raises(ValueError):
        loaders.recent_universe_prices(spark, empty_dir, **arguments)


def test_new_bars_do_not_trigger_page_reparsing(spark, tmp_path, output, commits):
    data_dir = write_tables(tmp_path / "in")
    loaders.universe_prices(spark, data_dir, output.path)
    commits.clear()
    bars = arrow_table("bars", [(1, "A", day(1), "Close", 1.0, timestamp_on_day(1))])
    pq.write_table(bars, table_path(data_dir, "bars"))
    loaders.universe_prices(spark, data_dir, output.path)
    assert commits == ["universe_prices"]


def test_research_run_resumes_from_first_incomplete_stage(
    spark, awkward_dir, output, commits
):
    for stage in ("universe_prices", "rsi_panel", "metrics"):
        commits.stop_at = stage, 1
        with pytest.raises(SimulatedCrash):
            strategy.research_run(spark, awkward_dir, output.path)
        assert not output.table(stage).exists
    for _ in range(2):
        result_df = strategy.research_run(spark, awkward_dir, output.path)
        assert_same_rows(result_df, run_sql(SQL["research_run"], awkward_dir))
    assert len(commits) == len(set(commits)) == 8

    commits.clear()
    strategy.research_run(spark, awkward_dir, output.path, window=5)
    assert commits[0] == "rsi_panel" and len(commits) == 5


def test_research_run_validates_schemas_before_writing(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        arrow_table("ticker string, trade_date string", []),
        table_path(data_dir, "bars"),
    )
    with pytest.raises(
        SchemaError, match="bars.trade_date should be date but is string"
    ):
        strategy.research_run(spark, data_dir, output.path)
    assert not Path(output.path).exists()


def test_cache_builds_once_and_serves_only_complete_entries(
    spark, awkward_dir, output, commits
):
    commits.stop_at = "cache_entries", 1
    with pytest.raises(SimulatedCrash):
        loaders.request_cache(spark, awkward_dir, output.path)
    initial_df = loaders.request_cache(spark, awkward_dir, output.path)
    assert_same_rows(initial_df, run_sql(SQL["request_cache"], awkward_dir))

    commits.clear()
    rerun_df = loaders.request_cache(spark, awkward_dir, output.path)
    assert not commits
    assert_same_rows(rerun_df, initial_df.replace("built", "reused"))

    cache = RequestCache(output, fingerprint(spark, awkward_dir, "bars"))
    requests_df = cache.with_keys(
        validate_requests(read_table(spark, awkward_dir, "price_requests"))
    )
    query = f"SELECT * FROM ({SQL['ticker_prices']}) WHERE close_price IS NOT NULL"
    assert_same_rows(cache.closes_for(requests_df), run_sql(query, awkward_dir))


def test_interrupted_upsert_leaves_target_readable(spark, awkward_dir, output, commits):
    commits.stop_at = "merged_prices", 2
    with pytest.raises(SimulatedCrash):
        downloads.price_history_upsert(spark, awkward_dir, output.path)
    history_df = read_table(spark, awkward_dir, "price_history")
    assert output.table("merged_prices").read().count() == history_df.count()

    merged_df = downloads.price_history_upsert(spark, awkward_dir, output.path)
    assert_same_rows(merged_df, run_sql(SQL["price_history_upsert"], awkward_dir))
    rerun_df = downloads.price_history_upsert(spark, awkward_dir, output.path)
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome"))


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, output, commits):
    tables = awkward_tables.build(seed=2)
    data_dir = write_tables(tmp_path / "in", price_history=tables["price_history"])
    cutoff = max(row[1] for row in tables["price_history"])
    new_dates = sorted({row[2] for row in tables["bars"] if row[2] > cutoff})

    def refresh_and_verify(bars):
        if bars is not None:
            pq.write_table(arrow_table("bars", bars), table_path(data_dir, "bars"))
        incremental_df = indicators.rsi_panel_refresh(spark, data_dir, output.path)
        assert_same_rows(incremental_df, run_sql(SQL["rsi_panel_refresh"], data_dir))

    # The second batch revises dates covered by the first and also adds later dates.
    refresh_and_verify([row for row in tables["bars"][::2] if row[2] <= new_dates[5]])
    base_path = output.table("rsi_panel").folders[0]
    commits.stop_at = "rsi_panel", 3
    with pytest.raises(SimulatedCrash):
        refresh_and_verify(tables["bars"])
    refresh_and_verify(None)
    refresh_and_verify(None)
    assert len(commits) == 3 and output.table("rsi_panel").folders[0] == base_path
    assert_same_rows(spark.read.parquet(base_path), run_sql(SQL["rsi_panel"], data_dir))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_close_upsert", "closes"),
        ("stream_feed_activity", "feed_activity"),
        ("stream_rsi_signals", "signals"),
        ("stream_benchmark_curve", "benchmark_curve"),
        ("stream_benchmark_curve", "closes"),
        ("stream_current_universe", "members"),
        ("stream_score_positions", "positions"),
        ("stream_score_entry_prices", "entry_prices"),
    ],
)
def test_stream_resumes_after_mid_batch_crash(
    spark, awkward_dir, output, commits, job, table
):
    run_job = all_jobs()[job]
    commits.stop_at = table, 2
    with pytest.raises(Exception, match="stopped on purpose"):
        run_job(spark, awkward_dir, output.path)
    assert not output.table(table).read().isEmpty()
    assert_same_rows(
        run_job(spark, awkward_dir, output.path), run_sql(SQL[job], awkward_dir)
    )
    assert commits.count(table) == 3
