import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from grosz.schema import ALL_TABLES


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("grosz-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    """A new folder per test, for tables the test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_over(base: str):
    con = duckdb.connect()
    for t in (*ALL_TABLES, "budgets", "dimension_inserts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def same_rows(actual, expected) -> bool:
    def norm(r):
        return tuple(round(x, 6) if isinstance(x, float) else x for x in r)

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(map(norm, actual), key=key) == sorted(map(norm, expected), key=key)
