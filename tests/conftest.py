"""Shared pytest fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward_tables
from tests.support import (
    TINY_LIMITS,
    get_physical_plan,
    run_sql,
    start_test_session,
    write_tables,
)
from tickerloom.plans.indicators_sql import RSI_PANEL
from tickerloom.sources import scratch


@pytest.fixture(scope="session")
def spark():
    return start_test_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory for TEST_SCALE, defaulting to the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables. Set TEST_SEED to generate different data."""
    tables = awkward_tables.build(int(os.environ.get("TEST_SEED", "1")))
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, restoring them after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scratch_dir(configure, monkeypatch, tmp_path) -> Path:
    """Use an empty temporary directory as the checkpoint directory for one test."""
    checkpoint_dir = tmp_path / "scratch"
    checkpoint_dir.mkdir()
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "test.checkpoint.dir")
    configure("test.checkpoint.dir", checkpoint_dir)
    return checkpoint_dir


@pytest.fixture
def plans(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write, collect, count and isEmpty in a test."""
    configure("spark.sql.maxMetadataStringLength", 2_000)
    captured_plans = []

    def patch_action(cls: type, name: str) -> None:
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                get_physical_plan(self._df if cls is DataFrameWriter else self)
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    patch_action(DataFrameWriter, "parquet")
    for name in ("collect", "count", "isEmpty"):
        patch_action(type(spark.range(0)), name)
    return captured_plans


@pytest.fixture
def tiny_limits(configure):
    """Lower the size thresholds so that small tables use the plans intended for large ones."""
    for key, value in TINY_LIMITS.items():
        configure(key, value)


@pytest.fixture(params=["simple plan", "split plan"])
def either_plan(request):
    """Parametrize a test over the default and lowered size thresholds."""
    if request.param == "split plan":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def panel(data_dir) -> pd.DataFrame:
    """Return the reference RSI panel for `data_dir`, computed without Spark."""
    return run_sql(RSI_PANEL, data_dir).to_pandas(date_as_object=False)
