"""Shared fixtures: one local Spark session and the folder of test snapshots.

The snapshot folder (holding sf0.001, sf0.01, sf0.1 and odd) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from staylens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="staylens-test-")
    session = build_session("local[4]", shuffle_partitions=4, scratch=scratch,
                            **{"spark.staylens.stageDir": f"{scratch}/stages"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
