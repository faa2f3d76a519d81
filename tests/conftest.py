"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd is taken from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from flyby.config import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="flyby-test-")
    session = build_session("local[4]", "flyby-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.01"


SCALES = ["odd", "sf0.01"] + (["sf0.1"] if os.environ.get("FLYBY_TEST_LARGE") else [])


@pytest.fixture(scope="session", params=SCALES)
def tables_dir(request) -> str:
    return f"{data_root()}/{request.param}"
