"""Shared fixtures: a local Spark session, the sample table folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from chanlake import session as chanlake_session


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    # Sets a checkpoint folder only when the session has none.
    chanlake_session.prepare(s)
    yield s


@pytest.fixture(scope="session")
def tmp_root():
    return tempfile.mkdtemp(prefix="chanlake-test-")


def normalize(value):
    """A comparable form of a cell from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def spark_rows(df):
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def duck_rows(folder: str, sql: str, tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or ["raw_messages", "image_detections", "landing_files", "image_files", "message_exports",
                       "channels", "class_labels"]
    for name in names:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
