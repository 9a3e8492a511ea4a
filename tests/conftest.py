"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest

from gridpanel.session import build_session

# Collected timestamps become naive datetimes in the process time zone;
# pin it to UTC so they compare with the oracle's UTC values.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        app_name="gridpanel-tests",
        extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="gridpanel-test-wh-")},
    )
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridpanel-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``base`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con
