"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="sketchgrid-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sketchgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="case-", dir=spark.conf.get("spark.checkpoint.dir"))


def pytest_configure(config):
    import sys

    sys.path.insert(0, os.path.dirname(__file__))
