import os
import tempfile

import pytest

from rowsmith.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app="rowsmith-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="rowsmith-test-ckpt-"),
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="rowsmith-test-tables-")})
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for a test's output tables."""
    return tempfile.mkdtemp(prefix="rowsmith-test-")


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
