"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("businesses", "reviews", "review_feed", "user_factors", "item_factors",
          "rec_requests", "request_log", "scored_reviews")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[*]").appName("forkline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return str(a) == str(b)


def assert_same_rows(spark_df, duck_df, key: list[str], tol: float = 1e-6) -> None:
    """Compare a Spark result with a DuckDB result as keyed row sets."""
    left = [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in spark_df.collect()]
    right = [{k: _norm(v) for k, v in row.items()} for row in duck_df.to_dict("records")]
    assert sorted(left[0].keys() if left else spark_df.columns) == sorted(
        right[0].keys() if right else duck_df.columns)
    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(str(r[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out
    lk, rk = keyed(left), keyed(right)
    assert set(lk) == set(rk), f"keys differ: {sorted(set(lk) ^ set(rk))[:5]}"
    for k in lk:
        for c in lk[k]:
            assert _close(lk[k][c], rk[k][c], tol), f"{k} {c}: {lk[k][c]!r} != {rk[k][c]!r}"
