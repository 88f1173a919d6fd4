import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from wordbond.session import local_session  # the package root is added to the path just above


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wordbond-tests-")
    session = local_session(4, app="wordbond-tests", shuffle_partitions=8, driver_memory="4g",
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wordbond-case-")
