"""Streams read a table that is written as a folder of files just as one in a single file."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forkline.plans import feed as FD
from forkline.plans import live_ratings as LR
from forkline.plans import monitoring as M

START = dt.datetime(2024, 11, 2, 10)


def _log_lines() -> list[dict]:
    return [{"log_id": i, "ts": START + dt.timedelta(seconds=7 * i), "logged_at": START + dt.timedelta(seconds=7 * i + 1),
             "handler": "/recommend", "method": "POST", "status": (200, 404, 200, 503)[i % 4], "duration_s": 0.05 * i,
             "user_id": "u", "k": 10, "deployment": "production", "instance": "a"} for i in range(20)]


def _reviews() -> list[dict]:
    return [{"review_id": f"r{i}", "user_id": f"u{i % 3}", "business_id": f"b{i % 4}", "stars": 1.0 + i % 5, "useful": 0,
             "funny": 0, "cool": 0, "text": f"made-up review {i}", "date": f"2024-01-{i + 1:02} 12:00:00"} for i in range(12)]


def _feed_lines() -> list[dict]:
    # Made-up edits of every other review, and as many new ones.
    edits = [{**row, "review_id": row["review_id"] if i % 2 else f"new{i}", "stars": 5.0, "date": "2025-01-01 12:00:00"}
             for i, row in enumerate(_reviews())]
    return [{"feed_file": "a.jsonl", "line_no": i, "line": json.dumps(row)} for i, row in enumerate(edits)]


def _businesses() -> list[dict]:
    return [{"business_id": f"b{i}", "city": "Springfield", "categories": "Restaurants"} for i in range(4)]


def _factors(kind: str, index: str, ids: str) -> list[dict]:
    return [{index: i, "features": ",".join(str(i + n) for n in range(10)), kind: f"{ids}{i}"} for i in range(3)]


def _requests() -> list[dict]:
    return [{"request_id": i, "ts": START + dt.timedelta(minutes=i), "body": json.dumps({"user_id": f"u{i % 4}", "k": 2})}
            for i in range(9)]


TABLES = {"request_log": _log_lines, "reviews": _reviews, "review_feed": _feed_lines, "businesses": _businesses,
          "user_factors": lambda: _factors("user_id", "userCol", "u"),
          "item_factors": lambda: _factors("business_id", "itemCol", "b"), "rec_requests": _requests}
TYPES = {"status": pa.int32(), "k": pa.int32(), "ts": pa.timestamp("us"), "logged_at": pa.timestamp("us")}


def _write(folder, files: int) -> str:
    """All tables below ``folder``, each in a single file or, with more ``files``, in a folder of them."""
    for name, rows in TABLES.items():
        table = pa.Table.from_pylist(rows())
        table = table.cast(pa.schema([(f.name, TYPES.get(f.name, f.type)) for f in table.schema]))
        path = os.path.join(folder, f"{name}.parquet")
        os.makedirs(path if files > 1 else folder, exist_ok=True)
        size = -(-len(table) // files)
        for i in range(files):
            pq.write_table(table.slice(i * size, size), os.path.join(path, f"part-{i}.parquet") if files > 1 else path)
    return str(folder)


@pytest.mark.parametrize("job", [
    M.error_rate_job, FD.ingest_review_feed_job, LR.live_business_ratings_job, M.latency_quantiles_job,
    M.mean_latency_job, M.request_rate_job, M.service_metrics_stream_job,
    FD.upsert_reviews_from_feed_job,
])
def test_a_folder_of_files_streams_like_a_single_file(spark, tmp_path, job):
    single, several = (sorted(map(str, job(spark, _write(tmp_path / str(n), n)).collect())) for n in (1, 3))
    assert single and several == single
