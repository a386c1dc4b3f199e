import os
import tempfile

import duckdb
import pytest

from flowtally.session import build_session

TABLES = ["card_txns", "app_logs", "user_actions", "device_status", "number_lines", "products",
          "rate_pages", "stop_words", "documents"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flowtally-test-")
    s = build_session("local[4]", "flowtally-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                             "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return data_root("odd")


def duck_for(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    return duck_for(odd_root)


@pytest.fixture(scope="session")
def duck_by_root():
    cache = {}

    def get(root):
        if root not in cache:
            cache[root] = duck_for(root)
        return cache[root]
    return get
