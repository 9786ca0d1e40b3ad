"""The Spark session, the sample tables and other shared fixtures."""

from __future__ import annotations

import os

import pytest

from factorloom import TableStore, build_session
from factorloom.session import GROUP_ROW_LIMIT
from tests.damage import write_corrupted_copy
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "factorloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def damaged_tables(data_root, tmp_path_factory) -> str:
    """Return a directory of sf0.01 tables, corrupted as far as their key constraints allow."""
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(f"{data_root}/sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["plain", "spread"])
def either_route(request, spark):
    """Run a test twice: with defaults, and with skew handling for groups of three or more rows."""
    if request.param == "plain":
        yield
        return
    with (
        setting(spark, GROUP_ROW_LIMIT, 2),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
