import os
import tempfile

import pytest

from honeylake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="honeylake-tests-")
    session = build_session("local[4]", app_name="honeylake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g",
                                   "spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
