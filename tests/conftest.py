import os
import tempfile

import pytest

from candlekit.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="candlekit-tests-")
    session = build_session("local[*]", "candlekit-tests", 8,
                            {"spark.checkpoint.dir": f"{scratch}/shared", "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"
