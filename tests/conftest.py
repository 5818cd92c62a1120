"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from uuid import uuid4

import pytest

from duskwatt.session import start_session
from duskwatt.sources.warehouse import Warehouse
from tests.odd_tables import EdgeCaseTables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so test with a non-UTC zone that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
    }
    session = start_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return a function that maps a scale factor (0.001, 0.01 or 0.1) to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return data_dir(0.01)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path):
    """Return a factory that writes the given rows for each table to a new data directory."""
    return lambda **tables: write_tables(tmp_path / uuid4().hex, **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"t{uuid4().hex[:8]}_")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
