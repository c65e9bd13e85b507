"""Shared fixtures: one local Spark session and builders for small raw tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from estrela.session import create_session


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[4]", app_name="estrela-tests", shuffle_partitions=4, extra_conf={"spark.driver.memory": "4g"}
    )
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return Path(os.environ["TEST_DATA_DIR"])
