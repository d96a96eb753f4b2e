"""Shared fixtures: a local Spark session, data folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Python workers import the library from this repository, wherever the tests start.
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")]))

TABLES = ("activity_log", "enrollments", "dropout_truth", "course_dates", "course_objects", "risk_scenarios")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_folder(name: str) -> str:
    """A data folder by name: sf0.001, sf0.01, sf0.1, or odd beside them."""
    root = data_root().rstrip("/")
    path = f"{root}/{name}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(root)}/{name}"
    return path


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="clickpulse-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clickpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    a, b = norm_rows(spark_rows), norm_rows(duck_rows)
    if ordered:
        assert a == b
        return
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in SQL: {only_b}")


FILES = 4


def write_log_files(spark, folder, target, parts=range(FILES)):
    """Write the log as separate files, one per hash bucket of the row, so a
    stream reading one file per trigger sees several batches, with late rows
    arriving after later ones."""
    log = spark.read.parquet(f"{folder}/activity_log.parquet")
    bucket = F.pmod(F.xxhash64(*log.columns), F.lit(FILES))
    for i in parts:
        log.where(bucket == i).coalesce(1).write.mode("append").parquet(target)
