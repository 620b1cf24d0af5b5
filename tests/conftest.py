"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from changefold import build_session
from changefold.operators.timeline import MIN_SLICE_ROWS_SETTING
from changefold.session import session_setting
from tests.awkward_tables import EdgeCaseTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone far from UTC to expose results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at the medium scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    """Generate the edge-case rows, keyed by table name."""
    return EdgeCaseTableGenerator(seed=int(os.environ.get("AWKWARD_SEED", "1"))).all()


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, awkward: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the edge-case tables and return their directory."""
    return write_tables(awkward, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write every table with no rows and return their directory."""
    return write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def sliced_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the slicing threshold so that even keys with few rows are treated as hot keys."""
    with session_setting(spark, MIN_SLICE_ROWS_SETTING, "2"):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_slicing(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without hot-key slicing."""
    if request.param == "sliced keys":
        request.getfixturevalue("sliced_keys")
