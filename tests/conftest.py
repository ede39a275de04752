"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from ledgerline import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerline-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerline-ckpt-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    """A new folder for files a test writes."""
    return tempfile.mkdtemp(prefix="ledgerline-test-")


def duck(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples, for order-insensitive comparison."""
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=sort_key)
