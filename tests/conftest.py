"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tastemill.session import build_session, local_settings
from tastemill.sources.folders import Folder
from tests.awkward_tables import (
    make_edge_case_rows,
    make_single_user_rows,
    write_tables,
)
from tests.settings import TIGHT_LIMITS, session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    settings = local_settings() | {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "US/Eastern",
    }
    session = build_session("tastemill tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to sample tables that are large enough for a model to learn from."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(
    scope="session", params=[{}, make_single_user_rows()], ids=["empty", "lone_user"]
)
def minimal_tables(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("minimal"), **request.param)


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Folder:
    """Return an unused output folder whose path contains a space."""
    return Folder(spark, tmp_path / "job output")


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, TIGHT_LIMITS):
        yield
