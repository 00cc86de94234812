"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import pytest

from vellum.session import build_session, ensure_checkpoint_dir
from vellum.sources.tables import TABLE_NAMES, table_path


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "vellum-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="vellum-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(root):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    yield con
    con.close()


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="vellum-test-", dir="/tmp")


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def canon(row) -> str:
    return json.dumps(_norm(row), sort_keys=True, ensure_ascii=False, default=str)


def spark_rows(df):
    return [canon(r.asDict(recursive=True)) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [canon(dict(zip(names, r))) for r in cur.fetchall()]


def assert_same_rows(df, con, sql, show: int = 5):
    """The Spark result and the SQL result hold the same multiset of rows and columns."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        extra = list((cg - ce).elements())[:show]
        missing = list((ce - cg).elements())[:show]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(expected)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
