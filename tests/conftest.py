"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from visitweave import Lookups
from visitweave.operators.skew import HOT_KEY_SETTING
from visitweave.session import start_session
from visitweave.sources.tables import read_lookups


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Start a session in a time zone with daylight saving, which must never affect results."""
    session = start_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, for which the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "Australia/Sydney",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of generated tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small synthetic tables with many edge-case rows."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which all tables except the lookup tables are empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def lookups(spark: SparkSession, empty_dir: str) -> Lookups:
    """Load the synthetic lookup tables."""
    return read_lookups(spark, empty_dir)


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Treat any key with more than 1/16 of the rows as a hot key, regardless of table size."""
    with made_up.override_conf(spark, HOT_KEY_SETTING, 1):
        yield


@pytest.fixture(params=["whole", "split"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Parametrize a test to run with and without hot-key splitting."""
    if request.param == "split":
        request.getfixturevalue("hot_keys")
