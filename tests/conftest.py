"""Fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import tempfile

import pytest

from lastmile.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]",
        app_name="lastmile-tests",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lastmile-test-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lastmile-test-")
