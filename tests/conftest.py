"""Shared fixtures: one local session for the whole run and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from trainyard.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trainyard-tests-")
    session = build_session(
        "local[8]", app_name="trainyard-tests", shuffle_partitions=8,
        extra_conf={"spark.ui.enabled": "false",
                    "spark.ui.showConsoleProgress": "false",
                    "spark.trainyard.outputDir": scratch,
                    "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
