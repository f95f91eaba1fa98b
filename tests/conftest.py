"""Fixtures for a shared Spark session and empty per-test data zones."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from lakeward import Zones, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("lakeward-tests", "local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` exports."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture
def zones(tmp_path) -> Zones:
    """Return empty zones whose paths contain a space to exercise URI handling."""
    suffix = uuid.uuid4().hex[:8]
    root = tmp_path / "data zones"
    return Zones(f"{root}/raw", f"{root}/lake", f"raw_{suffix}", f"lake_{suffix}")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
