"""Shared fixtures for the local Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest
from tests.support import force_large_scale_paths
from tillhouse.session import build_session
from tillhouse.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Europe/London",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder of sample tables", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    with force_large_scale_paths(spark):
        yield
