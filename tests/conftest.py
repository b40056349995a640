"""Shared fixtures: one local Spark session and the test-data folder.

Test tables live under the folder named by the TEST_DATA_DIR environment
variable (it holds sf0.001, sf0.01 and sf0.1).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from data_paths import add_to_worker_path, data_root
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    add_to_worker_path()
    session = (
        SparkSession.builder.master("local[4]")
        .appName("basketwise-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketwise-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
