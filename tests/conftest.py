"""Shared test fixtures: one local Spark session and the folders of the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is read
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from peerlink.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="peerlink-tests-")
    session = build_session(
        master="local[4]",
        app_name="peerlink-tests",
        spark_sql_shuffle_partitions="8",
        spark_checkpoint_dir=os.path.join(scratch, "checkpoints"),
        spark_sql_warehouse_dir=os.path.join(scratch, "warehouse"),
        spark_driver_memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="peerlink-run-")
