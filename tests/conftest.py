"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection with the same tables as views.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from shopsight.session import build_session
from shopsight.sources.schemas import ALL_SOURCES


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shopsight-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopsight-test-checkpoints-"))
    yield session


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shopsight-test-")


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_SOURCES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def normalize(value):
    """Compare doubles to 9 decimals, money to cents, lists element-wise."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _row_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=_row_key)


def assert_same_rows(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got, want = rows_of(df.collect()), rows_of(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
