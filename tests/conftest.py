"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` data
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marquee_data import data_folder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # The session names its shared checkpoint folder only when none is set.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")
