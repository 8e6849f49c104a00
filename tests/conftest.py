"""Shared fixtures for the Spark session and sample data directories."""

import os
from pathlib import Path

import pytest

from tallyhouse import runtime
from tallyhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = runtime.build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.crossJoin.enabled": "false",
            # Use a time zone with DST to expose jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the dataset path for end-to-end tests. ``TEST_DATA_SET`` selects a subdirectory of ``TEST_DATA_DIR``."""
    return str(data_root / os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Keep small tables split across multiple partitions to simulate large tables."""
    monkeypatch.setattr(runtime, "MIN_BYTES_PER_TASK", 1)
    monkeypatch.setattr(runtime, "core_count", lambda _: 8)
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
