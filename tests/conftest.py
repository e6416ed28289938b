"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the generated lakes (sf0.001, sf0.01, sf0.1, odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="songlake-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("songlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lake_small():
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def lake():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def lake_odd():
    return f"{data_dir()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="songlake-run-")
