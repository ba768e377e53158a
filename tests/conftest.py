"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import settings

from tests.odd_tables import write_edge_case_tables
from tests.slow_images import JavaImages
from wakelens.session import build_local_session

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None, max_examples=60
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Copenhagen has a DST transition within the data's date range, exposing any dependence on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "Europe/Copenhagen",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_local_session(4, "4g", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that even small results must be merged across tasks, as on a cluster."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the data folders")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    return write_edge_case_tables(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def java_images(spark) -> JavaImages:
    return JavaImages(spark)
