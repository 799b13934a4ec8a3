"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from walletflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="walletflow-tests-")
    session = build_session("local[*]", app_name="walletflow-tests", shuffle_partitions=8, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": checkpoint,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture()
def workdir(spark):
    """A fresh folder under the session's checkpoint folder."""
    from walletflow.session import new_workspace
    return new_workspace(spark, "test")
