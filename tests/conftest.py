"""Shared fixtures for the Spark session and test tables."""

import os
import uuid
from pathlib import Path

import pytest

from shelfmark.session import SMALL_JOB_SETTINGS, build_session
from shelfmark.sources.catalog import Database
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.settings import force_large_table_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session(
        "shelfmark-tests", "local[*]", SMALL_JOB_SETTINGS | settings
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_root(data_dir) -> str:
    """Return the path to a sample dataset of about 2,000 realistic works."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_root(tmp_path_factory, odd_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory, odd_rows) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in odd_rows}
    )


@pytest.fixture
def as_if_large(spark):
    with force_large_table_plans(spark):
        yield


@pytest.fixture
def database(spark) -> Database:
    return Database(spark, f"test_{uuid.uuid4().hex}")
