import os
import tempfile

import pytest

from cityflow.session import build_session

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository folder.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)
    session = build_session("cityflow-tests", "local[*]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    """A new folder under the session's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    return tempfile.mkdtemp(prefix="case-", dir=base)
