"""Shared fixtures: one local Spark session, the test tables, a DuckDB view of them."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "chain_transactions",
    "chain_accounts",
    "token_contracts",
    "nft_collections",
    "api_responses",
    "api_requests",
)


@pytest.fixture(scope="session")
def spark():
    from chain_trends.session import build_session

    session = build_session("local[8]", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "12g"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chain-trends-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple) -> tuple:
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    rough = tuple(f"{x:.6g}" for x in row if isinstance(x, float))
    return exact + rough


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, folder: str, sql: str, nonempty: bool = True) -> list[tuple]:
    """The DataFrame holds exactly the rows of ``sql`` run in DuckDB over ``folder``."""
    got = rows_of(df)
    con = duck(folder)
    ref = con.execute(sql)
    cols = [d[0] for d in ref.description]
    want = [tuple(_norm(v) for v in r) for r in ref.fetchall()]
    assert cols == df.columns, (cols, df.columns)
    got_sorted, want_sorted = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got_sorted) == len(want_sorted), (len(got_sorted), len(want_sorted))
    for g, w in zip(got_sorted, want_sorted):
        assert _close(g, w), (g, w)
    if nonempty:
        assert got, "expected rows"
    return got
