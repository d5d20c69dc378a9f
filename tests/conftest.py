"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets (and the small
``odd`` copy with nulls and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="stayflow-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stayflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def sf001(root_dir) -> str:
    return os.path.join(root_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(root_dir) -> str:
    return os.path.join(root_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(root_dir) -> str:
    return os.path.join(root_dir, "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
