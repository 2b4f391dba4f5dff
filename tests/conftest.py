"""Shared fixtures: one local Spark session, the test tables, and a DuckDB
connection with every table registered as a view under its own name."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from mensa.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mensa-test-")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/ckpt",
                                   "spark.mensa.output.dir": f"{scratch}/tables"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{data_root()}/sf0.001"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in os.listdir(root):
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{root}/{file}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol + 1e-9 * max(abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-6,
                rounded: tuple[str, ...] = (), rounded_tol: float = 0.0100001) -> None:
    """Compare a Spark result with expected rows by key, column by column."""
    got = spark_df.toPandas()
    cols = [c for c in expected.columns]
    assert sorted(got.columns) == sorted(cols), (sorted(got.columns), sorted(cols))
    exp_rows = {tuple(_norm(r[k]) for k in keys): r for _, r in expected.iterrows()}
    got_rows = {tuple(_norm(r[k]) for k in keys): r for _, r in got.iterrows()}
    assert len(got_rows) == len(got), "duplicate keys in result"
    missing = set(exp_rows) - set(got_rows)
    extra = set(got_rows) - set(exp_rows)
    assert not missing and not extra, (f"missing {len(missing)} e.g. {list(missing)[:3]}, "
                                       f"extra {len(extra)} e.g. {list(extra)[:3]}")
    bad = []
    for k, e in exp_rows.items():
        g = got_rows[k]
        for c in cols:
            t = rounded_tol if c in rounded else tol
            if not _close(_norm(g[c]), _norm(e[c]), t):
                bad.append((k, c, _norm(g[c]), _norm(e[c])))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
