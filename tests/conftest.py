import os
import tempfile

import duckdb
import pytest

from climetrics.session import build_session

INPUT_TABLES = ["station_days", "resource_pages", "departments", "projection_rows", "boundaries", "stored_files"]


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="climetrics-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(path):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="climetrics-t-")
