"""Streams restarted between batches end with the same content as one batch run."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from forkline.plans import feed as FD
from forkline.plans import monitoring as M
from forkline.sources import merged_table
from forkline.streaming.service_stream import run_metrics_view

from conftest import assert_same_rows, duck


def _write_parts(src: str, out_dir: str, name: str, parts: int, sort_by: list[str]) -> list[str]:
    table = pq.read_table(src).to_pandas().sort_values(sort_by, kind="stable").reset_index(drop=True)
    size = -(-len(table) // parts)
    paths = []
    for i in range(parts):
        chunk = table.iloc[i * size:(i + 1) * size]
        path = os.path.join(out_dir, f"{name}-{i}.parquet")
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return paths


def test_metrics_stream_survives_restart(spark, sf_dir, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    parts = _write_parts(os.path.join(sf_dir, "request_log.parquet"), str(staged), "request_log", 3, ["logged_at"])
    source = tmp_path / "source"
    source.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    os.rename(parts[0], source / os.path.basename(parts[0]))
    run_metrics_view(spark, str(source), "service_metrics", sink, ckpt)
    for p in parts[1:]:
        os.rename(p, source / os.path.basename(p))
    got = run_metrics_view(spark, str(source), "service_metrics", sink, ckpt)
    assert_same_rows(got, duck(sf_dir).execute(M.SERVICE_METRICS_STREAM_SQL).df(), ["window_start", "metric"])


def test_feed_ingest_survives_restart(spark, sf_dir, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    parts = _write_parts(os.path.join(sf_dir, "review_feed.parquet"), str(staged), "review_feed", 3,
                         ["feed_file", "line_no"])
    source = tmp_path / "source"
    source.mkdir()
    out = str(tmp_path / "out")
    os.rename(parts[0], source / os.path.basename(parts[0]))
    FD.ingest_feed(spark, str(source), out)
    for p in parts[1:]:
        os.rename(p, source / os.path.basename(p))
    got = FD.ingest_feed(spark, str(source), out)
    assert_same_rows(got, duck(sf_dir).execute(FD.INGEST_REVIEW_FEED_SQL).df(), ["feed_file", "line_no"])


def test_late_rows_count_once(spark, tmp_path):
    import datetime as dt

    import pandas as pd

    from forkline.operators import service
    from forkline.sources.tables import REQUEST_LOG

    base = dt.datetime(2024, 11, 2, 10, 0, 0)

    def rows(specs):
        df = pd.DataFrame([{"log_id": i, "ts": t, "logged_at": t + dt.timedelta(seconds=1), "handler": "/recommend",
                            "method": "POST", "status": 200, "duration_s": d, "user_id": "u", "k": 10,
                            "deployment": "production", "instance": "a"} for i, t, d in specs])
        return df.astype({"status": "int32", "k": "int32"})

    def write(df, path):
        pq.write_table(pa.Table.from_pandas(df, preserve_index=False), path, coerce_timestamps="us")

    source = tmp_path / "source"
    source.mkdir()
    first = rows([(i, base + dt.timedelta(seconds=20 * i), 0.1 * (i + 1)) for i in range(10)])
    write(first, source / "log-0.parquet")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_metrics_view(spark, str(source), "mean_latency", sink, ckpt)
    # A line five hours late, one of an hour, and a second copy of line 3.
    late = rows([(100, base - dt.timedelta(hours=5), 2.0), (101, base - dt.timedelta(hours=1), 1.0),
                 (3, base + dt.timedelta(seconds=60), 0.4)])
    write(late, source / "log-1.parquet")
    got = run_metrics_view(spark, str(source), "mean_latency", sink, ckpt)
    every = spark.createDataFrame(pd.concat([first, late]).drop_duplicates(), schema=REQUEST_LOG)
    want = service.mean_latency(service.window_aggregates(service.recommend_calls(every)))
    assert_same_rows(got, want.toPandas(), ["window_start"])
    assert got.filter(got.window_start < base - dt.timedelta(minutes=30)).count() == 8


def test_streams_start_over_after_a_first_batch_that_was_cut_off(spark, sf_dir, small_dir, tmp_path):
    out = tmp_path / "out"
    (out / "kept" / "batch=0" / "_temporary").mkdir(parents=True)
    glob = "review_feed.parquet"
    got = FD.ingest_feed(spark, small_dir, str(out), glob)
    assert_same_rows(got, duck(small_dir).execute(FD.INGEST_REVIEW_FEED_SQL).df(), ["feed_file", "line_no"])


def test_merge_passes_over_a_version_that_was_cut_off_and_writes_nothing_twice(spark, tmp_path):
    root = tmp_path / "reviews"
    row = "review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, " \
          "cool bigint, text string, date timestamp_ntz"
    day = lambda n: __import__("datetime").datetime(2025, 1, n)
    FD.commit_version(spark.createDataFrame([("a", "u", "b", 1.0, 0, 0, 0, "old", day(1)),
                                             ("c", "u", "b", 2.0, 0, 0, None, None, day(1))], row), str(root))
    (root / "version=1" / "_temporary").mkdir(parents=True)
    feed = spark.createDataFrame([("a", "u", "b", 5.0, 0, 0, None, "new", day(2), "f", 1)],
                                 row + ", feed_file string, line_no bigint")
    for _ in range(2):
        got = {r.review_id: (r.stars, r.text) for r in FD.upsert_reviews(spark, str(root), feed).collect()}
        assert got == {"a": (5.0, "new"), "c": (2.0, None)}
        assert merged_table.table_versions(spark, str(root)) == (2, 3)


def test_changes_are_laid_over_the_table_until_it_is_written_anew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "CHANGES_PER_VERSION", 3)
    root = str(tmp_path / "table")
    rows = lambda ids, value: spark.createDataFrame([(i, value) for i in ids], "id long, value string")
    merged_table.commit_version(rows(range(100), "old"), root)
    want = dict.fromkeys(range(100), "old")
    for step, ids in enumerate([[1, 2], [2, 100], [3]]):
        merged_table.commit_changes(rows(ids, f"step {step}"), root, "id")
        want |= dict.fromkeys(ids, f"step {step}")
        assert {r.id: r.value for r in merged_table.current_table(spark, root, "id").collect()} == want
        assert spark.read.parquet(f"{root}/changes={step + 1}").count() == len(ids)
    # The third change filled the table's share; all rows are in the new version.
    assert merged_table.table_versions(spark, root) == (4, 5) and spark.read.parquet(f"{root}/version=4").count() == 101
