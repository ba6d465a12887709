"""Shared fixtures: one local Spark session and the folder of table sets."""

from __future__ import annotations

import os
import tempfile

import pytest

from linkkpi.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        app_name="linkkpi-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkkpi-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def tiny_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="linkkpi-test-")
