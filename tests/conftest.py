"""Shared fixtures: one local Spark session and the table folders under test."""

from __future__ import annotations

import os
import tempfile

import pytest

from fxspark.session import build_session


def data_dir(scale: str) -> str:
    """A table folder below ``TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="fxspark-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
