"""Shared fixtures: a local Spark session, the test tables and a DuckDB reference."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from supplylens.session import build_session
from supplylens.sources.catalog import PLAN_DDL, TABLE_NAMES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="supplylens-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="supplylens-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*TABLE_NAMES, *PLAN_DDL]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_over(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_over(odd_dir)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().isoformat(sep=" ")
    return str(v)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_rows_equal(got, want, tol=1e-6, rel=1e-9, columns=None):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(got, want)):
        assert len(a) == len(b), f"width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol + rel * abs(y), f"row {i} col {name}: {x} != {y}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} col {name}: {x!r} != {y!r}\n{a}\n{b}"


def assert_matches_sql(df, con, sql, tol=1e-6):
    want = rows_of_duck(con, f"SELECT {', '.join(df.columns)} FROM ({sql})")
    assert_rows_equal(rows_of_spark(df), want, tol=tol, columns=df.columns)
