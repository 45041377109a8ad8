"""Shared fixtures: one local Spark session, the test tables and a DuckDB twin."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["order_feed", "shoppers", "shopper_updates", "catalog", "csv_lines", "partner_files"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lakeshore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        # All tests share this session; the plans of its last thousand queries would fill the default heap.
        .config("spark.driver.memory", "6g")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    """The mid-size table set the reference SQL checks run on."""
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return str(data_root() / "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    """A comparable form of one cell: dates as datetimes, floats rounded, NaN named."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_df, relation) -> None:
    """Same column names and the same multiset of rows (floats compared to 1e-9).

    ``relation`` is a DuckDB relation; both sides are compared as Python values.
    """
    assert spark_df.columns == list(relation.columns)
    got = sorted((tuple(_norm(x) for x in row) for row in spark_df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in row) for row in relation.fetchall()), key=repr)
    assert len(got) == len(want)
    diff = [(x, y) for x, y in zip(got, want) if x != y]
    assert not diff, diff[:3]
