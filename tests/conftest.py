"""Shared fixtures: one local Spark session, the test-data folders and DuckDB.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

from barworks.sources.landed import LANDED_TABLES, table_path


def data_dir() -> str:
    found = os.environ.get("TEST_DATA_DIR")
    if not found:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return found


os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barworks-tests-")
    session = (SparkSession.builder.master("local[4]").appName("barworks-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    """Small tables with nulls, repeated rows and repeated keys, beside the scales."""
    return os.path.join(data_dir(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """NaN as NULL, and zoned instants as naive UTC wall times (Spark returns
    TIMESTAMP values naive in the process zone, which the tests fix to UTC)."""
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Multiset equality with float tolerance; rows are sorted before comparing."""
    def key(row):
        return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) and not math.isnan(x)
                      else str(x)) for x in row)
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), f"{ra} != {re_}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"
