"""Shared fixtures: one local Spark session and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from orderflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        cores=4,
        shuffle_partitions=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="orderflow-tests-"),
        app_name="orderflow-tests",
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(spark):
    """A fresh folder for files one test writes."""
    return tempfile.mkdtemp(prefix="case-", dir=tempfile.gettempdir())
