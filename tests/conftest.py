"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("panelcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Pandas UDF workers import the package by name, whatever folder the tests start from.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = [p for p in session.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    session.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *current])
    configured = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-tests-"))
    yield session
    session.stop()
