"""Shared pytest fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
import time

import pytest

from tests import awkward_tables
from vintagelake import Lake, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python treats naive datetimes as UTC, while the Spark session uses a large UTC offset, so any
    # code that depends on the session time zone fails its tests.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        local_cores=4,
        settings={
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[4,2]",
            # Test queries are too small to benefit from the optimizing JIT compiler or AQE.
            "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the input tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small edge-case input tables and return their directory."""
    return awkward_tables.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
