"""Shared fixtures: the Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.operators.skew import HOT_KEY_ROWS_SETTING
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a half-hour offset with DST to verify that no result depends on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def busy_from(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a setter for the hot-key row threshold, and reset the threshold after the test."""
    yield lambda threshold: spark.conf.set(HOT_KEY_ROWS_SETTING, threshold)
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture(params=["ordinary", "busy"])
def either_plan(
    request: pytest.FixtureRequest, busy_from: Callable[[int], None]
) -> None:
    """Run a test twice: once with no hot keys, and once with every key treated as hot."""
    if request.param == "busy":
        busy_from(1)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory containing several weeks of online shop traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with boundary values, duplicates, nulls and corrupt records."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest, busy_from: Callable[[int], None]) -> str:
    """Return each data directory in turn. The edge-case data has both hot and regular keys."""
    if request.param == "awkward_dir":
        busy_from(awkward.HOT_KEY_ROWS)
    return request.getfixturevalue(request.param)
