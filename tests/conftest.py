import os
import tempfile

import pytest

from clickscore.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="clickscore-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clickscore-test-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables_dir("odd")
