"""Shared fixtures: one local Spark session, the test-table folder, and a
comparer that runs reference SQL on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("marquee-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


def _normalise_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(v.tolist())
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_normalise_value(None if (not isinstance(v, (list, tuple))
                                                      and not hasattr(v, "tolist")
                                                      and pd.isna(v)) else v)
                         for v in rec))
    return out, cols


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v if not isinstance(v, float)
                                             else round(v, 6)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def run_duckdb(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame,
                     tol: float = 1e-6, sort_by: list[str] | None = None):
    """Multiset equality of two frames, floats to within ``tol``."""
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
    a_rows, cols = _rows(actual)
    e_rows, _ = _rows(expected)
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
    idx = [cols.index(c) for c in (sort_by or [])]

    def key(row):
        return _sort_key([row[i] for i in idx] + list(row))

    a_rows.sort(key=key)
    e_rows.sort(key=key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        assert all(_close(x, y, tol) for x, y in zip(ra, re_)), (
            f"row {i} differs:\n spark  {ra}\n oracle {re_}\n columns {cols}")


@pytest.fixture(scope="session")
def run_sql():
    """Run SQL on DuckDB over a folder's Parquet tables."""
    return run_duckdb


@pytest.fixture(scope="session")
def matches_sql():
    """Check a Spark DataFrame against SQL run on DuckDB over the same tables."""
    def check(df, sql: str, tables_dir: str, tol: float = 1e-6,
              sort_by: list[str] | None = None):
        actual = df.toPandas()
        expected = run_duckdb(sql, tables_dir)
        assert_same_rows(actual, expected, tol, sort_by)
        return actual
    return check
