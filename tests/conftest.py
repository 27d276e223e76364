import os
import tempfile

import pytest

from pathweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pathweave-tests-")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        **{"spark.driver.memory": "6g", "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def line(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]
