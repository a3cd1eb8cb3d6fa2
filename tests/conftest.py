"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from assaylake import Lake, build_session
from assaylake.queries.inputs import INPUT_TABLES
from tests.frames import write_tables
from tests.odd_tables import generate_edge_case_tables

CORES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session in a time zone with DST and a half-hour offset, to catch time-zone-dependent results."""
    conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(CORES, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    """An empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of input tables with realistic sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small input tables with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty input tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Input directory, parametrized over the edge-case and sample tables."""
    return request.getfixturevalue(request.param)
