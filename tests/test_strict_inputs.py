"""Inputs at the edge of what a record, a request or a row may be; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forkline.functions.columns import json_object, parse_review_date
from forkline.operators.kcore import k_core
from forkline.operators.profile import duplicate_count
from forkline.operators.service import engagement_retention, latency_summary


def test_text_after_a_json_object_makes_it_invalid(spark):
    good = ['{"a": 1}', ' {"a": {"b": "}"}} ']
    bad = ['{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}, "b": 2', "[1]", "1", "", None]
    rows = spark.createDataFrame([(line,) for line in good + bad], "line string")
    assert {r.line for r in rows.filter(json_object(F.col("line")).isNotNull()).collect()} == set(good)


def test_rows_that_differ_in_microseconds_are_no_duplicates(spark):
    at = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = spark.createDataFrame([(at, None, 1), (at.replace(microsecond=2), None, 1), (at, 1, None), (at, None, 1)],
                                 "t timestamp, a int, b int")
    assert duplicate_count(rows, "t").first().duplicates == 1


def test_review_dates_do_not_depend_on_the_session_zone(spark):
    rows = spark.createDataFrame([("2021-03-14 02:30:00",), ("2021-02-30 00:00:00",), ("2021-03-14",)], "d string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in rows.select(parse_review_date(F.col("d")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2021-03-14 02:30:00", None, None]


def test_nobody_returns_on_a_day_without_served_users(spark):
    log = spark.createDataFrame([("/recommend", 200, "u", dt.datetime(2024, 1, 1)),
                                 ("/recommend", 500, "u", dt.datetime(2024, 1, 2))],
                                "handler string, status int, user_id string, ts timestamp")
    assert engagement_retention(log).first().retained_next_day == 0


def test_a_table_without_a_core_gives_no_rows(spark):
    once = spark.createDataFrame([(f"u{i}", "b") for i in range(9)], "user_id string, business_id string")
    report: list[int] = []
    kept, rounds = k_core(once, report=report)
    assert (kept.count(), rounds, report) == (0, 2, [0, 0])
    # Users fall in the first round, their businesses in the second.
    chain = spark.createDataFrame([("u1", b) for b in "aab"] + [("u2", "a")] + [("u3", "b")] * 2, "user_id string, business_id string")
    kept, rounds = k_core(chain, report=(report := []))
    assert (kept.count(), rounds, report) == (0, 2, [0, 0])


def test_calls_that_took_no_time_have_no_throughput(spark):
    log = spark.createDataFrame([(1, "/docs", "canary", 0.0), (2, "/docs", "canary", 0.0)],
                                "log_id bigint, handler string, deployment string, duration_s double")
    row = latency_summary(log).first()
    assert (row.n, row.p99_ms, row.throughput) == (2, 0.0, None)
