"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from vitrina.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (SparkSession.builder.master("local[*]")
               .appName("vitrina-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/shared")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        values = df[c].dropna()
        if df[c].dtype == object and len(values) and isinstance(values.iloc[0], dt.date) \
                and not isinstance(values.iloc[0], dt.datetime):
            df[c] = pd.to_datetime(df[c])
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]")
    return df


def _missing(x) -> bool:
    return not isinstance(x, (list, tuple)) and bool(pd.isna(x))


def frame_difference(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9) -> str | None:
    """None when both hold the same rows (any order); else a description."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    got, want = _normalise(got), _normalise(want)
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        for i, (x, y) in enumerate(zip(got[c], want[c])):
            if _missing(x) or _missing(y):
                if _missing(x) != _missing(y):
                    return f"{c}[{i}]: {x!r} != {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=1e-9):
                    return f"{c}[{i}]: {x!r} != {y!r}"
            elif x != y and str(x) != str(y):
                return f"{c}[{i}]: {x!r} != {y!r}"
    return None
