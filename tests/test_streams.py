"""Tests that streaming tables are correct after every micro-batch, not just the last one."""

import itertools
import re

import pyarrow.parquet as pq
import pytest

from tests import awkward_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    day,
    timestamp_on_day,
    price_rows,
    run_sql,
    get_sql_statements,
    collect_sorted,
    write_tables,
)
from tickerloom.sources.store import OutputDirectory
from tickerloom.streaming import closes, curve, replays, scores, universe
from tickerloom.streaming.feeds import read_feed

SQL = get_sql_statements()


class LandingZone:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, base_dir, table):
        self.folder = base_dir / table
        self.table = table
        self.rows = []
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table)

    def deliver(self, rows):
        self.rows += rows
        pq.write_table(arrow_table(self.table, rows), self.folder / ".incoming")
        (self.folder / ".incoming").rename(self.folder / f"{len(self.rows)}.parquet")

    def expected(self, job):
        snapshot_dir = write_tables(
            self.folder.with_name("so_far"), **{self.table: self.rows}
        )
        return run_sql(SQL[job], snapshot_dir)


@pytest.fixture
def output(spark, tmp_path):
    return OutputDirectory(spark, str(tmp_path / "out"))


def make_download_rows(download_id, prices):
    return [
        (download_id, *key, "Close", close, timestamp_on_day(1))
        for *key, close in prices
    ]


def make_micro_batches():
    """Build four batches: history, new dates with corrections, a late date, and non-close rows."""
    bars = awkward_tables.build(seed=3)["bars"]
    dates = sorted({row[2] for row in bars})

    def assign_batch(row):
        if row[3] != "Close":
            return 3
        if row[2] == dates[200]:
            return 2
        is_correction = row[1] in ("ZUXQA", "ZEROS", "THIN") or row[2] >= dates[-30]
        return int(
            row[2] >= dates[-20]
            or row[1] == "GONE"
            or (is_correction and row[0] % 5 == 0)
        )

    return [
        list(rows)
        for _, rows in itertools.groupby(sorted(bars, key=assign_batch), assign_batch)
    ]


def test_streaming_signals_match_sql_after_each_batch(spark, tmp_path, output):
    landing = LandingZone(spark, tmp_path, "bars")
    query = closes.follow_signals(landing.stream, output, interval="100 milliseconds")
    try:
        for rows in make_micro_batches():
            landing.deliver(rows)
            query.processAllAvailable()
            actual = closes.signals_table(output).read()
            assert_same_rows(actual, landing.expected("stream_rsi_signals"))
    finally:
        query.stop()


EXTREME_CORRECTIONS = [
    make_download_rows(
        1, price_rows(A=[1, 2, 1e-14, 3, 4, 5, 6], B=[3, 4, 5, 7, 6, 5, 4])
    )
    + make_download_rows(
        1, price_rows(**{ticker: [...] * 7 + list(range(9, 40)) for ticker in "CDEFG"})
    ),
    make_download_rows(2, [("A", day(3), 2.5)]),
    make_download_rows(3, [("A", day(3), 0.0), ("B", day(3), 0.0)]),
    make_download_rows(0, [("A", day(3), 9.0), ("B", day(0), 2.0)]),
]


@pytest.mark.parametrize(
    ("batches", "incremental"),
    [
        (make_micro_batches(), [True, True, True]),
        (EXTREME_CORRECTIONS, [False, True, False]),
    ],
    ids=[
        "corrections and late dates",
        "an outlier withdrawn, dates emptied, an earlier start",
    ],
)
def test_curve_applies_corrections(
    spark, tmp_path, output, monkeypatch, batches, incremental
):
    landing = LandingZone(spark, tmp_path, "bars")
    revisions = []
    original_revise = curve._revise

    def revise_spy(*args):
        revisions.append(original_revise(*args))
        return revisions[-1]

    monkeypatch.setattr(curve, "_revise", revise_spy)
    for rows in batches:
        landing.deliver(rows)
        curve.follow_curve(landing.stream, output).awaitTermination()
        assert_same_rows(
            curve.read_current_curve(output), landing.expected("stream_benchmark_curve")
        )
    assert [revision is not None for revision in revisions] == incremental


def test_membership_tracks_changes_and_ignores_stale_or_failed_pages(
    spark, tmp_path, output
):
    landing = LandingZone(spark, tmp_path, "constituent_pages")
    fetches = [
        (5, 200, "AB", "AB"),
        (7, 200, "BC", "BC"),
        (6, 200, "X", "BC"),
        (9, 500, "Y", "BC"),
    ]
    for page_id, status, tickers, expected in [*fetches, (8, 200, "A", "A")]:
        # Build a synthetic constituents page.
        rows = "".join(f"<tr><td>{cell}</td></tr>" for cell in ["Symbol", *tickers])
        landing.deliver(
            [
                (
                    page_id,
                    "IX",
                    "url",
                    timestamp_on_day(1),
                    status,
                    f"<table>{rows}</table>",
                )
            ]
        )
        universe.start_members_stream(landing.stream, output).awaitTermination()
        assert collect_sorted(universe.current_members(output), "ticker") == [
            (ticker,) for ticker in expected
        ]


def test_stored_score_is_rematched_when_earlier_close_arrives_late(
    spark, tmp_path, output, plans
):
    feeds = [LandingZone(spark, tmp_path, table) for table in ("model_scores", "bars")]
    steps = [
        (0, (1, "tone", "A", day(1), 50.0, timestamp_on_day(1, 12)), None),
        (1, (10, "A", day(3), "Close", 3.0, timestamp_on_day(3, 20)), 3.0),
        (1, (11, "A", day(2), "Close", 2.0, timestamp_on_day(8, 12)), 2.0),
    ]
    for feed_index, row, price in steps:
        feeds[feed_index].deliver([row])
        plans.clear()
        scores.start_entry_prices_stream(
            *(feed.stream for feed in feeds), output
        ).awaitTermination()
        assert price is None or not unpruned_scans(
            plans, "(?:entry_prices|tradable_closes)"
        )
        assert collect_sorted(scores.entries_table(output).read(), "entry_price") == [
            (price,)
        ]


def test_resuming_replay_raises_if_source_table_changed(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "in", bars=make_download_rows(1, [("A", day(1), 1.0)])
    )
    replays.stream_close_upsert(spark, data_dir, output.path)
    with pytest.raises(ValueError, match="has changed"):
        replays.stream_close_upsert(spark, write_tables(tmp_path / "in"), output.path)


@pytest.mark.parametrize("n_files", [1, 2, 3])
def test_replay_accepts_appends_for_any_initial_file_count(
    spark, tmp_path, output, n_files
):
    folder = tmp_path / "bars.parquet"
    folder.mkdir()
    for file_ids in (range(1, n_files + 1), [n_files + 1]):
        for n in file_ids:
            table = arrow_table("bars", make_download_rows(n, [("A", day(1), n)]))
            pq.write_table(table, folder / f"part {n}.parquet")
        counts = replays.stream_feed_activity(spark, str(tmp_path), output.path)
        assert collect_sorted(counts, "n_received") == [(file_ids[-1],)]
    assert bool(output.table("feed_bars").folders) == (n_files < 3)

    pq.write_table(arrow_table("bars", []), folder / "part 1.parquet")
    with pytest.raises(ValueError, match="has changed"):
        replays.stream_feed_activity(spark, str(tmp_path), output.path)


def unpruned_scans(plans, table: str) -> list[str]:
    """Return a stored table's scans that push down neither a ticker filter nor a lower bound."""
    scans = re.findall(
        rf"FileScan .*/{table}/data-.*PushedFilters: (.*)", "\n".join(plans)
    )
    assert scans
    return [
        scan
        for scan in scans
        if not re.search(r"(EqualTo|In)\(ticker|GreaterThan", scan)
    ]


@pytest.mark.parametrize("job", ["stream_rsi_signals", "stream_benchmark_curve"])
def test_single_close_update_uses_pruned_scans(
    spark, tmp_path, output, plans, scratch_dir, job
):
    start_stream, read_result = {
        "stream_rsi_signals": (
            closes.follow_signals,
            lambda: closes.signals_table(output).read(),
        ),
        "stream_benchmark_curve": (
            curve.follow_curve,
            lambda: curve.read_current_curve(output),
        ),
    }[job]
    histories = {
        ticker: [9 + (n * ord(ticker)) % 7 for n in range(80)] for ticker in "ABCD"
    }
    histories |= {"GONE": [5, 6, 7], "HALTED": [3, 4, *[...] * 70, 8, 9]}
    landing = LandingZone(spark, tmp_path, "bars")
    batches = [price_rows(**histories), [("A", day(9), 2.0)], [("B", day(81), 3.0)]]
    for batch_id, prices in enumerate(batches):
        plans.clear()
        landing.deliver(make_download_rows(batch_id, prices))
        start_stream(landing.stream, output).awaitTermination()
        assert batch_id == 0 or not unpruned_scans(plans, "closes")
        assert_same_rows(read_result(), landing.expected(job))
    assert not list(scratch_dir.iterdir())
