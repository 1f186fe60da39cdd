"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB connection."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tripmart.session import build_session
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-test-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_small(sf_small):
    from tests.oracle import duck_connection
    con = duck_connection(sf_small)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from tests.oracle import duck_connection
    con = duck_connection(odd_dir)
    yield con
    con.close()
