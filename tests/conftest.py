from __future__ import annotations

import os
from pathlib import Path

import pytest

from ridelake.session import build_session
from ridelake.sources.inputs import read_zones
from ridelake.storage.lake import Lake
from tests.support import awkward_tables
from tests.support.records import AppendableLog
from tests.support.settings import disable_partition_coalescing, without_broadcasts


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("ridelake-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def largest(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def log(spark, tmp_path) -> AppendableLog:
    return AppendableLog.create(spark, tmp_path / "log")


@pytest.fixture(scope="session")
def zones(spark, awkward):
    return read_zones(spark, f"{awkward}/zone_lookup.parquet")


@pytest.fixture
def many_tasks(spark):
    with disable_partition_coalescing(spark):
        yield


@pytest.fixture
def nothing_is_small(spark):
    with without_broadcasts(spark):
        yield
