"""Service-monitoring jobs over the request log.

The windowed views run as Structured Streaming jobs over the log folder
and return the content of their sink; the others are batch aggregations.
The ``*_SQL`` constants state the results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forkline.operators import service
from forkline.plans.common import table
from forkline.session import work_path
from forkline.sources.tables import stream_source
from forkline.streaming.service_stream import run_metrics_view


def _stream_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    base = work_path(spark, "metrics", view)
    folder, glob = stream_source(spark, data_dir, "request_log")
    return run_metrics_view(spark, folder, view, os.path.join(base, "sink"),
                            os.path.join(base, "checkpoint"), file_glob=glob)


def mean_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recommendation latency per sliding minute, computed as a stream over the log."""
    return _stream_view(spark, data_dir, "mean_latency")


def latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket-interpolated p50 / p95 / p99 latency per sliding minute, as a stream."""
    return _stream_view(spark, data_dir, "latency_quantiles")


def request_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation calls per second by status class per sliding minute, as a stream."""
    return _stream_view(spark, data_dir, "request_rate")


def error_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """4xx and 5xx recommendation responses per second per sliding minute, as a stream."""
    return _stream_view(spark, data_dir, "error_rate")


def service_metrics_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard metrics of each sliding minute in one continuous job, long form."""
    return _stream_view(spark, data_dir, "service_metrics")


def latency_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency percentiles and throughput per handler and deployment."""
    return service.latency_summary(table(spark, data_dir, "request_log"))


def service_requirements_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptime, latency and simultaneous calls per day and deployment, checked against the service's requirements."""
    return service.requirements_report(table(spark, data_dir, "request_log"))


def approx_latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based daily latency percentiles of recommendation calls per deployment."""
    return service.approx_latency_quantiles(table(spark, data_dir, "request_log"))


def approx_daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog count of distinct successfully served users per day."""
    return service.approx_daily_active_users(table(spark, data_dir, "request_log"))


def engagement_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users and the share active again the next day."""
    return service.engagement_retention(table(spark, data_dir, "request_log"))


def ab_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency of each deployment against production with Welch's t statistic."""
    return service.ab_compare(table(spark, data_dir, "request_log"))


# DuckDB: unique /recommend calls, each placed in the four 60 s windows
# (starting at multiples of 15 s) that contain it.
_CALL_WINDOWS_SQL = """
WITH c AS (SELECT DISTINCT log_id, ts, status, duration_s FROM request_log WHERE handler = '/recommend'),
k AS (SELECT unnest([0, 1, 2, 3]) AS k)
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000 - k * 15000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000 - k * 15000000 + 60000000) AS window_end,
       status, duration_s
FROM c, k
"""

MEAN_LATENCY_SQL = f"""
SELECT window_start, window_end, count(duration_s) AS n, 1000.0 * sum(duration_s) / count(duration_s) AS mean_ms
FROM ({_CALL_WINDOWS_SQL}) GROUP BY 1, 2 HAVING count(duration_s) > 0
"""

_BUCKETS_SQL = f"""
SELECT window_start, window_end, count(duration_s) AS n,
       count(*) FILTER (WHERE duration_s <= 0.1) AS c1, count(*) FILTER (WHERE duration_s <= 0.5) AS c2,
       count(*) FILTER (WHERE duration_s <= 1.0) AS c3
FROM ({_CALL_WINDOWS_SQL}) GROUP BY 1, 2 HAVING count(duration_s) > 0
"""


def _bucket_quantile_sql(q: float) -> str:
    r = f"({q} * n)"
    return (f"1000.0 * CASE WHEN c1 >= {r} THEN 0.1 * {r} / c1 "
            f"WHEN c2 >= {r} THEN 0.1 + 0.4 * ({r} - c1) / (c2 - c1) "
            f"WHEN c3 >= {r} THEN 0.5 + 0.5 * ({r} - c2) / (c3 - c2) ELSE 1.0 END")


LATENCY_QUANTILES_SQL = f"""
SELECT window_start, window_end, n, {_bucket_quantile_sql(0.5)} AS p50_ms,
       {_bucket_quantile_sql(0.95)} AS p95_ms, {_bucket_quantile_sql(0.99)} AS p99_ms
FROM ({_BUCKETS_SQL})
"""

REQUEST_RATE_SQL = f"""
SELECT window_start, window_end, CAST(status // 100 AS VARCHAR) || 'xx' AS status_class, count(*) AS n,
       count(*) / 60.0 AS rate_per_s
FROM ({_CALL_WINDOWS_SQL}) GROUP BY 1, 2, 3
"""

ERROR_RATE_SQL = f"""
SELECT window_start, window_end, count(*) FILTER (WHERE status >= 400 AND status < 500) / 60.0 AS rate_4xx,
       count(*) FILTER (WHERE status >= 500 AND status < 600) / 60.0 AS rate_5xx
FROM ({_CALL_WINDOWS_SQL}) GROUP BY 1, 2
"""

SERVICE_METRICS_STREAM_SQL = f"""
SELECT window_start, 'mean_ms' AS metric, mean_ms AS value FROM ({MEAN_LATENCY_SQL})
UNION ALL SELECT window_start, 'p50_ms', p50_ms FROM ({LATENCY_QUANTILES_SQL})
UNION ALL SELECT window_start, 'p95_ms', p95_ms FROM ({LATENCY_QUANTILES_SQL})
UNION ALL SELECT window_start, 'p99_ms', p99_ms FROM ({LATENCY_QUANTILES_SQL})
UNION ALL SELECT window_start, 'rate_total', sum(rate_per_s) FROM ({REQUEST_RATE_SQL}) GROUP BY 1
UNION ALL SELECT window_start, 'rate_4xx', rate_4xx FROM ({ERROR_RATE_SQL})
UNION ALL SELECT window_start, 'rate_5xx', rate_5xx FROM ({ERROR_RATE_SQL})
"""

_TIMED_CALLS_SQL = "SELECT DISTINCT * FROM request_log WHERE duration_s IS NOT NULL"

LATENCY_SUMMARY_SQL = f"""
SELECT handler, deployment, count(*) AS n, 1000 * quantile_cont(duration_s, 0.5) AS p50_ms,
       1000 * quantile_cont(duration_s, 0.95) AS p95_ms, 1000 * quantile_cont(duration_s, 0.99) AS p99_ms,
       count(*) / sum(duration_s) AS throughput
FROM ({_TIMED_CALLS_SQL}) GROUP BY 1, 2
"""

ENGAGEMENT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id FROM request_log
           WHERE handler = '/recommend' AND status = 200 AND user_id IS NOT NULL),
last AS (SELECT max(day) AS d FROM a)
SELECT a.day, count(*) AS active_users,
       CASE WHEN a.day < (SELECT d FROM last) THEN count(b.user_id) END AS retained_next_day,
       CASE WHEN a.day < (SELECT d FROM last) THEN count(b.user_id) / count(*) END AS retention
FROM a LEFT JOIN a b ON b.user_id = a.user_id AND b.day = a.day + 1
GROUP BY a.day
"""

AB_COMPARE_SQL = """
WITH r AS (SELECT DISTINCT log_id, deployment, duration_s FROM request_log
           WHERE handler = '/recommend' AND duration_s IS NOT NULL),
a AS (SELECT deployment, count(*) AS n, avg(duration_s) AS mean, var_samp(duration_s) AS variance FROM r GROUP BY 1),
p AS (SELECT n AS n_p, mean AS mean_p, variance AS var_p FROM a WHERE deployment = 'production'),
x AS (SELECT a.*, p.*, variance / n AS sa, var_p / n_p AS sp FROM a LEFT JOIN p ON true)
SELECT deployment, n, mean, variance,
       CASE WHEN deployment <> 'production' AND n >= 2 AND n_p >= 2 AND sqrt(sa + sp) > 0
            THEN (mean - mean_p) / sqrt(sa + sp) END AS t,
       CASE WHEN deployment <> 'production' AND n >= 2 AND n_p >= 2
                 AND (sa * sa / (n - 1) + sp * sp / (n_p - 1)) > 0
            THEN (sa + sp) * (sa + sp) / (sa * sa / (n - 1) + sp * sp / (n_p - 1)) END AS df
FROM x
"""

# Every timed call is compared with every other one of its deployment.
SERVICE_REQUIREMENTS_REPORT_SQL = """
WITH l AS (SELECT DISTINCT log_id, ts, deployment, handler, status, duration_s FROM request_log
           WHERE handler IN ('/health', '/recommend')),
t AS (SELECT deployment, ts, CAST(ts AS DATE) AS day, duration_s,
             epoch_us(ts) + greatest(CAST(round(duration_s * 1000000) AS BIGINT), 1) AS e
      FROM l WHERE handler = '/recommend' AND isfinite(duration_s) AND duration_s >= 0),
c AS (SELECT a.day, a.deployment, a.ts, count(*) AS running FROM (SELECT DISTINCT day, deployment, ts FROM t) a
      JOIN t b ON b.deployment = a.deployment AND b.ts <= a.ts AND b.e > epoch_us(a.ts) GROUP BY ALL),
p AS (SELECT day, deployment, max(running) AS peak FROM c GROUP BY ALL),
q AS (SELECT day, deployment, 1000 * quantile_cont(duration_s, 0.95) AS p95_ms FROM t GROUP BY ALL),
u AS (SELECT CAST(ts AS DATE) AS day, deployment,
             100.0 * count(*) FILTER (handler = '/health' AND status = 200) / nullif(count(*) FILTER (handler = '/health'), 0) AS uptime
      FROM l GROUP BY ALL)
SELECT u.day, u.deployment, u.uptime, q.p95_ms, coalesce(p.peak, 0) AS peak_concurrent,
       u.uptime >= 99.9 AS uptime_ok, q.p95_ms <= 50 AS latency_ok, coalesce(p.peak, 0) >= 100 AS load_reached
FROM u LEFT JOIN q USING (day, deployment) LEFT JOIN p USING (day, deployment)
"""
