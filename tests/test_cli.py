"""Tests for the command-line interface."""

import pytest

from tickerloom.catalog import all_jobs
from tickerloom.cli import main
from tickerloom.sources.store import OutputDirectory


def test_list_shows_all_jobs(capsys):
    main(["list"])
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    ]
    assert job_names == list(all_jobs())


def test_describe_shows_job_options(capsys):
    main(["describe", "returns_panel"])
    assert "--set periods=[1,2]" in capsys.readouterr().out


def test_run_passes_options_and_writes_result(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--data", awkward_dir, "--output", str(tmp_path)]
    main(["run", "returns_panel", *path_args, "--set", "periods=[3]", "--show", "1"])
    assert "ret_3d" in capsys.readouterr().out
    output = OutputDirectory(spark, str(tmp_path))
    for name in ("returns_panel", "results/returns_panel"):
        assert output.table(name).read().columns == [
            "ticker",
            "trade_date",
            "fwd_ret_1d",
            "ret_3d",
        ]


def test_run_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "returns_panel", "--data", "anywhere", "--set", "colour=red"])
    assert "has no option colour" in capsys.readouterr().err
