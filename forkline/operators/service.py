"""Service metrics over the request log, for batch and streaming inputs alike.

All windowed metrics come from one aggregation per event-time window:
counts, latency sums, cumulative latency-bucket counts and counts per
status class. The dashboard views (mean latency, bucket quantiles, request
and error rates) are projections of that one table, so a streaming job
keeps a single state store however many views it serves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.columns import status_class
from forkline.operators.profile import exact_quantiles
from forkline.session import materialize_table

RECOMMEND = "/recommend"
HEALTH = "/health"
WINDOW = "60 seconds"
SLIDE = "15 seconds"
WINDOW_SECONDS = 60.0
# Upper bounds (seconds) of the latency histogram buckets; an unbounded
# bucket follows the last one.
LATENCY_BUCKETS = (0.1, 0.5, 1.0)
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
STATUS_CLASSES = ("1xx", "2xx", "3xx", "4xx", "5xx")
# Columns of ``window_aggregates`` with the default buckets.
WINDOW_COUNTS = ("window_start timestamp, window_end timestamp, n_all bigint, n bigint, sum_s double, "
                 "le_0_1 bigint, le_0_5 bigint, le_1_0 bigint, "
                 "c_1xx bigint, c_2xx bigint, c_3xx bigint, c_4xx bigint, c_5xx bigint")


def utc_event_time(df: DataFrame, col: str) -> Column:
    """A zone-less timestamp column read as UTC, whatever the session time zone.

    Casting to ``timestamp`` reads the wall clock in the session zone;
    shifting back by that zone's offset gives the instant of the same wall
    clock in UTC (an identity when the session zone is UTC).
    """
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.from_utc_timestamp(F.col(col).cast("timestamp"), zone)


def recommend_lines(log: DataFrame) -> DataFrame:
    """``/recommend`` rows with an event-time column ``event_ts`` (ts read as UTC), copies included."""
    return (log.filter(F.col("handler") == RECOMMEND)
            .select("log_id", utc_event_time(log, "ts").alias("event_ts"), "status", "duration_s"))


def recommend_calls(log: DataFrame) -> DataFrame:
    """``recommend_lines`` with each ``log_id`` once."""
    return recommend_lines(log).dropDuplicates(["log_id"])


def _bucket_col(bound: float) -> str:
    return "le_" + str(bound).replace(".", "_")


def window_aggregates(calls: DataFrame, window: str = WINDOW, slide: str = SLIDE,
                      buckets: tuple[float, ...] = LATENCY_BUCKETS) -> DataFrame:
    """One row per event-time window with at least one call.

    ``n_all`` counts every call, ``n`` the calls with a duration, ``sum_s``
    their summed seconds, ``le_*`` the cumulative bucket counts and
    ``c_<class>`` the calls per status class.
    """
    has_dur = F.col("duration_s").isNotNull()
    cls = status_class(F.col("status"))
    aggs = [F.count(F.lit(1)).alias("n_all"), F.count("duration_s").alias("n"),
            F.sum("duration_s").alias("sum_s")]
    aggs += [F.count_if(has_dur & (F.col("duration_s") <= F.lit(b))).alias(_bucket_col(b)) for b in buckets]
    aggs += [F.count_if(cls == F.lit(c)).alias("c_" + c) for c in STATUS_CLASSES]
    return (calls.groupBy(F.window("event_ts", window, slide).alias("w")).agg(*aggs)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*")
            .drop("w"))


def mean_latency(agg: DataFrame) -> DataFrame:
    """Windows with a timed call: ``n`` and ``mean_ms = 1000 * sum / n``."""
    return agg.filter(F.col("n") > 0).select(
        "window_start", "window_end", F.col("n").cast("long"),
        (F.lit(1000.0) * F.col("sum_s") / F.col("n")).alias("mean_ms"))


def bucket_quantile(q: float, total: Column, buckets: tuple[float, ...] = LATENCY_BUCKETS) -> Column:
    """Quantile ``q`` (seconds) from cumulative bucket counts, interpolated inside the bucket.

    The bucket whose cumulative count first reaches ``q * total`` holds the
    answer; the unbounded bucket answers with the largest finite bound.
    """
    rank = F.lit(q) * total
    expr = F.lit(float(buckets[-1]))
    lower, prev = 0.0, None
    cases = []
    for b in buckets:
        c_b = F.col(_bucket_col(b))
        c_prev = F.lit(0) if prev is None else F.col(_bucket_col(prev))
        value = F.lit(lower) + F.lit(b - lower) * F.try_divide(rank - c_prev, c_b - c_prev)
        cases.append((c_b >= rank, value))
        lower, prev = b, b
    for cond, value in reversed(cases):
        expr = F.when(cond, value).otherwise(expr)
    return expr


def latency_quantiles(agg: DataFrame, buckets: tuple[float, ...] = LATENCY_BUCKETS,
                      quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """p50 / p95 / p99 in milliseconds per window from the bucket counts."""
    total = F.col("n")
    return agg.filter(F.col("n") > 0).select(
        "window_start", "window_end", F.col("n").cast("long"),
        *[(F.lit(1000.0) * bucket_quantile(q, total, buckets)).alias(name) for name, q in quantiles.items()])


def request_rate(agg: DataFrame, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Calls per second per window and status class (classes with calls only)."""
    per_class = F.explode(F.array(*[F.struct(F.lit(c).alias("status_class"), F.col("c_" + c).alias("n"))
                                    for c in STATUS_CLASSES])).alias("_c")
    return (agg.select("window_start", "window_end", per_class)
            .select("window_start", "window_end", "_c.status_class", F.col("_c.n").cast("long").alias("n"))
            .filter(F.col("n") > 0)
            .withColumn("rate_per_s", F.col("n") / F.lit(seconds)))


def error_rate(agg: DataFrame, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """4xx and 5xx responses per second per window, separately (not a ratio)."""
    return agg.select("window_start", "window_end",
                      (F.col("c_4xx") / F.lit(seconds)).alias("rate_4xx"),
                      (F.col("c_5xx") / F.lit(seconds)).alias("rate_5xx"))


def service_metrics(agg: DataFrame, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """All dashboard metrics in long form: ``window_start, metric, value``."""
    timed = F.col("n") > 0
    q = {name: F.lit(1000.0) * bucket_quantile(p, F.col("n")) for name, p in QUANTILES.items()}
    entries = [
        ("mean_ms", timed, F.lit(1000.0) * F.try_divide(F.col("sum_s"), F.col("n"))),
        *[(name, timed, expr) for name, expr in q.items()],
        ("rate_total", F.lit(True), F.col("n_all") / F.lit(seconds)),
        ("rate_4xx", F.lit(True), F.col("c_4xx") / F.lit(seconds)),
        ("rate_5xx", F.lit(True), F.col("c_5xx") / F.lit(seconds)),
    ]
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), cond.alias("ok"), v.cast("double").alias("value"))
                    for m, cond, v in entries])
    return (agg.select("window_start", F.explode(arr).alias("_m"))
            .filter(F.col("_m.ok")).select("window_start", "_m.metric", "_m.value"))


# ------------------------------------------------------------ batch views

def latency_summary(log: DataFrame) -> DataFrame:
    """Exact p50 / p95 / p99 (ms) and calls per second of busy time per handler and deployment.

    Throughput is null where all calls took no time.
    """
    rows = (log.filter(F.col("duration_s").isNotNull())
            .select("log_id", "handler", "deployment", "duration_s").dropDuplicates(["log_id"]))
    q = exact_quantiles(rows, "duration_s", ["handler", "deployment"], QUANTILES)
    thr = rows.groupBy("handler", "deployment").agg(F.sum("duration_s").alias("_busy"))
    return q.join(thr, ["handler", "deployment"]).select(
        "handler", "deployment", F.col("n").cast("long"),
        *[(F.col(name) * 1000.0).alias(name) for name in QUANTILES],
        F.try_divide("n", "_busy").alias("throughput"))


# What the service promises: share of healthy checks, latency and simultaneous calls.
MIN_UPTIME = 99.9
MAX_P95_MS = 50.0
MIN_CONCURRENT = 100
# Calls are counted slice by slice of this length.
SLICE_MICROS = 60_000_000


def calls_at_starts(calls: DataFrame, by: str, start: str, end: str, slice_length: int = SLICE_MICROS) -> DataFrame:
    """``by, start`` and ``running``: how many calls run at each time a call starts, itself included.

    ``start`` and ``end`` are whole numbers; a call does not run at its end any more. Starts and ends are summed up for
    each time, and times are counted through one slice after the other. The number of calls still running when a slice
    begins comes from the sums of the slices before, so a busy day is spread over many tasks.
    """
    steps = calls.select(by, F.explode(F.array(
        F.struct(F.col(start).alias("t"), F.lit(1).alias("step"), F.lit(True).alias("starts")),
        F.struct(F.col(end).alias("t"), F.lit(-1).alias("step"), F.lit(False).alias("starts")))).alias("e")).select(by, "e.*")
    slot = F.floor(F.col("t") / slice_length).alias("_slice")
    times = materialize_table(steps.groupBy(by, "t").agg(F.sum("step").alias("step"), F.bool_or("starts").alias("starts"))
                              .withColumn("_slice", slot), "call_times")
    before = Window.partitionBy(by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = times.groupBy(by, "_slice").agg(F.sum("step").alias("_sum")).select(
        by, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(by, "_slice").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = times.withColumn("_running", F.sum("step").over(within)).filter("starts").join(carried, [by, "_slice"])
    return running.select(by, F.col("t").alias(start), (F.col("_running") + F.col("_carried")).alias("running"))


def requirements_report(log: DataFrame) -> DataFrame:
    """Uptime, 95th-percentile latency and largest number of simultaneous calls per day and deployment, against the limits.

    A call belongs to the day it starts; calls still running from the day before count as simultaneous. Values
    without any check or timed call are null, and so are their verdicts; the number of calls is 0 then.
    """
    rows = (log.filter(F.col("handler").isin(HEALTH, RECOMMEND)).dropDuplicates(["log_id"])
            .select("ts", "deployment", "handler", "status", "duration_s").withColumn("day", F.to_date("ts")))
    keys = ["day", "deployment"]
    check = F.col("handler") == HEALTH
    uptime = 100.0 * F.try_divide(F.count_if(check & (F.col("status") == 200)), F.count_if(check))
    days = rows.groupBy(*keys).agg(uptime.alias("uptime"))
    timed = rows.filter((F.col("handler") == RECOMMEND) & (F.col("duration_s") >= 0) & (F.col("duration_s") < float("inf")))
    p95 = exact_quantiles(timed, "duration_s", keys, {"p95": 0.95})
    start = F.unix_micros(utc_event_time(log, "ts"))
    length = F.greatest(F.round(F.col("duration_s") * 1_000_000).cast("long"), F.lit(1))
    calls = timed.select("deployment", start.alias("start"), (start + length).alias("end"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("start") / 86_400_000_000).cast("int"))
    peaks = calls_at_starts(calls, "deployment", "start", "end").groupBy(day.alias("day"), "deployment").agg(
        F.max("running").alias("peak"))
    out = days.join(p95, keys, "left").join(peaks, keys, "left").select(
        *keys, "uptime", (F.col("p95") * 1000.0).alias("p95_ms"), F.coalesce("peak", F.lit(0)).cast("long").alias("peak_concurrent"))
    return out.select("*", (F.col("uptime") >= MIN_UPTIME).alias("uptime_ok"), (F.col("p95_ms") <= MAX_P95_MS).alias("latency_ok"),
                      (F.col("peak_concurrent") >= MIN_CONCURRENT).alias("load_reached"))


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50 / p95 / p99 (ms) per deployment from a fixed-size quantile sketch, one pass.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    rows = (log.filter((F.col("handler") == RECOMMEND) & F.col("duration_s").isNotNull())
            .select("log_id", "ts", "deployment", "duration_s").dropDuplicates(["log_id"]))
    probs = list(QUANTILES.values())
    out = rows.groupBy(F.to_date("ts").alias("day"), "deployment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_s", probs, accuracy).alias("_q"))
    return out.select("day", "deployment", F.col("n").cast("long"),
                      *[(F.col("_q")[i] * 1000.0).alias(name) for i, name in enumerate(QUANTILES)])


def served_users(log: DataFrame) -> DataFrame:
    """Successful ``/recommend`` calls with a user: ``day, user_id``."""
    return (log.filter((F.col("handler") == RECOMMEND) & (F.col("status") == 200) & F.col("user_id").isNotNull())
            .select(F.to_date("ts").alias("day"), "user_id"))


def approx_daily_active_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct served users per day."""
    return served_users(log).groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


def engagement_retention(log: DataFrame) -> DataFrame:
    """Daily active users and how many of them come back the next day.

    Activity is reduced to distinct ``(day, user)`` pairs first (a grouped
    aggregate); each pair is matched with the same user's next-day pair by
    an equi-join, so no task holds a whole day.
    """
    active = served_users(log).distinct()
    nxt = active.select(F.date_sub("day", 1).alias("day"), "user_id", F.lit(1).alias("_back"))
    marked = active.join(nxt, ["day", "user_id"], "left")
    per_day = marked.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"),
                                        F.count("_back").alias("_retained"))
    # The log's last day, which may have no served user.
    last_day = log.agg(F.max(F.to_date("ts"))).scalar()
    return per_day.select(
        "day", F.col("active_users").cast("long"),
        F.when(F.col("day") < last_day, F.col("_retained")).cast("long").alias("retained_next_day"),
        F.when(F.col("day") < last_day, F.col("_retained") / F.col("active_users")).alias("retention"))


def ab_compare(log: DataFrame, control: str = "production") -> DataFrame:
    """Latency per deployment with Welch's t and degrees of freedom against ``control``."""
    rows = (log.filter((F.col("handler") == RECOMMEND) & F.col("duration_s").isNotNull())
            .select("log_id", "deployment", "duration_s").dropDuplicates(["log_id"]))
    arms = rows.groupBy("deployment").agg(F.count(F.lit(1)).alias("n"), F.avg("duration_s").alias("mean"),
                                          F.var_samp("duration_s").alias("variance"))
    base = arms.filter(F.col("deployment") == control)
    # The control arm's statistics as scalar subqueries (null when absent).
    n_p = base.select("n").scalar()
    mean_p = base.select("mean").scalar()
    var_p = base.select("variance").scalar()
    se_a = F.try_divide(F.col("variance"), F.col("n"))
    se_p = F.try_divide(var_p, n_p)
    denom = F.sqrt(se_a + se_p)
    df_den = F.try_divide(se_a * se_a, F.col("n") - 1) + F.try_divide(se_p * se_p, n_p - 1)
    valid = (F.col("deployment") != control) & (F.col("n") >= 2) & (n_p >= 2)
    out = arms.withColumn("mean_p", mean_p)
    return out.select(
        "deployment", F.col("n").cast("long"), "mean", "variance",
        F.when(valid & (denom > 0), F.try_divide(F.col("mean") - F.col("mean_p"), denom)).alias("t"),
        F.when(valid & (df_den > 0), F.try_divide(F.pow(se_a + se_p, 2), df_den)).alias("df"))
