"""Shared fixtures: one Spark session per test run and the input table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from hearth.session import DEFAULT_CONF

TABLES = ["bronze_documents", "landed_files", "page_requests", "provinces", "vocab_terms"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    assert os.path.isdir(root), root
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = SparkSession.builder.master("local[*]").appName("hearth-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    # A private checkpoint folder per test run, so layers never leak between runs.
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="hearth-test-"))
    session = builder.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalize(value, digits: int = 11):
    """Comparable form of a cell: floats to ``digits`` significant digits, nested values as tuples."""
    if isinstance(value, float):
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def as_multiset(rows, digits: int = 11):
    from collections import Counter

    return Counter(normalize(tuple(r), digits) for r in rows)


def _close(a, b) -> bool:
    import math

    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(normalize(row, 6))


def assert_rows_match(got, expected) -> None:
    """Same rows as multisets, floats equal up to a relative 1e-9."""
    a = sorted((normalize(tuple(r), 17) for r in got), key=_sort_key)
    b = sorted((normalize(tuple(r), 17) for r in expected), key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
