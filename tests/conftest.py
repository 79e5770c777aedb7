import tempfile

import pytest
from sample_tables import sf_dir

from tagweave.session import build_session, ship_package


@pytest.fixture(scope="session")
def spark():
    scratch = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tagweave-test-ckpt-")}
    session = build_session("local[4]", app_name="tagweave-tests", shuffle_partitions=4, extra=scratch)
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return sf_dir("0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tagweave-test-")
