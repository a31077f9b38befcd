import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "emp_snapshots",
    "emp_history",
    "emp_assignments",
    "staff_table",
    "staff_feed",
    "delete_keys",
    "table_specs",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def make_session() -> SparkSession:
    """A local session with its own scratch folders for checkpoints and tables."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("keelson-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return s


@pytest.fixture(scope="session")
def spark():
    yield make_session()


def duck(sql: str, sf: str = "sf0.01", tables=TABLES):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir(sf)}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(left, right):
    key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
    return sorted(left, key=key) == sorted(right, key=key)


def diff(left, right, n=5):
    from collections import Counter

    a, b = Counter(left), Counter(right)
    return list((a - b).items())[:n], list((b - a).items())[:n]
