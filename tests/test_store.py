"""Tests for atomic table writes and for scratch storage in the configured checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted
from tickerloom.sources import files, store
from tickerloom.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from tickerloom.sources.store import OutputDirectory
from tickerloom.threads import map_concurrently


@pytest.fixture
def output(spark, tmp_path):
    return OutputDirectory(spark, str(tmp_path))


def test_failed_write_preserves_previous_version(spark, output):
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        output.save("numbers", failing_df)
    with pytest.raises(FileNotFoundError):
        output.table("numbers").read()

    output.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        output.table("numbers").append(failing_df)
    assert collect_sorted(output.table("numbers").read()) == [(0,), (1,)]


def test_overwrite_keeps_previous_snapshot_readable(spark, output):
    snapshot = output.save("numbers", spark.range(2))
    folders = output.table("numbers").folders
    assert collect_sorted(
        output.save("numbers", snapshot.selectExpr("id + 5 AS id"))
    ) == [(5,), (6,)]
    assert collect_sorted(snapshot) == [(0,), (1,)]
    assert output.table("numbers").unused_folders() == folders


def test_conflicting_write_is_rejected(spark, output):
    first_writer = output.table("numbers")
    second_writer = output.table("numbers")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_compaction_preserves_appended_rows(spark, output, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS", 3)
    table = output.table("numbers")
    table.append(spark.range(100_000))
    base_folder = table.folders[0]
    for n in range(1, 6):
        table.append(spark.range(-n, 1 - n))
    assert len(table.folders) <= 3 and table.folders[0] == base_folder
    assert collect_sorted(table.read().agg(F.count("*"), F.count_distinct("id"))) == [
        (100_005, 100_005)
    ]


@pytest.mark.parametrize(
    ("rank", "winner"), [("version", (1, 9, "new")), (None, (1, 4, None))]
)
def test_upsert_keeps_highest_rank_or_last_write(
    spark, output, monkeypatch, rank, winner
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    for row in [(1, 5, "old"), (2, 1, "only"), (1, 9, "new"), (1, 4, None)]:
        updates = make_df(spark, "id int, version int, text string", [row])
        stored = output.keyed_table("texts", ["id"], rank).upsert(updates)
    assert collect_sorted(stored) == [winner, (2, 1, "only")]


def test_materialize_writes_to_checkpoint_dir(spark):
    folder = Path(
        spark.conf.get(CHECKPOINT_SETTING, None)
        or Path(create_scratch_dir(spark)).parent
    )
    file_uris = materialize(spark.range(3)).inputFiles()
    assert file_uris and all(uri.startswith(folder.as_uri()) for uri in file_uris)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_cleans_up_only_its_own_intermediates(spark, scratch_dir):
    with scratch_scope(spark) as retain:
        first, second = map_concurrently(
            spark, materialize, [spark.range(2), spark.range(3)]
        )
        retained_df = retain(first.union(second))
        assert len(list(scratch_dir.iterdir())) == 3
    files.remove_temp_dir(spark, str(scratch_dir))
    assert len(list(scratch_dir.iterdir())) == 1 and retained_df.count() == 5
