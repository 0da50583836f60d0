"""Spark session and input table fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from slotcast.session import start_session
from tests.messy import generate_messy_warehouse
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "slotcast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the sample clinic's tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return the path to a small warehouse with edge-case rows and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_warehouse())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a warehouse of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
