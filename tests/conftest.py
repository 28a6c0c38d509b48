"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = [
    "track_catalog", "campus_catalog", "project_catalog", "cohort_catalog",
    "roster_manifest", "roster_ds", "roster_fs", "staff_roster",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("classbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only tests set their own shared folder; clusters name one in the session.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="classbook-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()]


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        got = sorted(got, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for i, (a, b) in enumerate(zip(got, expected)):
        assert a == b, f"row {i}: {a} != {b}"
