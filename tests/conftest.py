"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
"""

import os
import tempfile

import pytest

from ludex.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[8]", app_name="ludex-tests", shuffle_partitions=8,
                          conf={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")
