"""Shared fixtures: one local Spark session and DuckDB views of the stored tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
# Python workers import the package from the repository root.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [str(ROOT), os.environ.get("PYTHONPATH", "")] if p)

TABLES = ["question_bank", "generation_calls", "listing_pages", "profile_pages",
          "saved_links", "resume_pages", "resume_replies"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from hanprep.session import build_session
    session = build_session("local[4]", app_name="hanprep-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hanprep-test-ckpt-"))
    yield session


@pytest.fixture
def sent_characters(spark, monkeypatch):
    """Counts the characters of all text columns that each Python stage gets."""
    sent, kind = [], type(spark.range(0))
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(kind, name, lambda rows, *args, _real=getattr(kind, name):
                            sent.append(rows) or _real(rows, *args))

    def count() -> list[int]:
        return [sum(len(v) for row in rows.collect() for v in row if isinstance(v, str)) for rows in sent]
    return count


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_views(odd)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql):
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"first differences: {diff[:3]}"
