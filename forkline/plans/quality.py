"""Data-quality reports that decide cleaning and streaming settings.

- ``city_spelling_variants``: city names that differ only in case or white
  space, before city-level reports and the home-city choice.
- ``log_arrival_delay``: how late request-log lines arrive, to choose the
  watermark delay of the streaming service metrics.
- ``feed_late_landing``: feed records landing in a file dated after the
  review, which a per-day pipeline would attribute to the wrong day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.functions.columns import strip_ws
from forkline.operators.feed import KEPT, classify_lines, mark_repeats
from forkline.operators.profile import exact_quantiles
from forkline.plans.common import table
from forkline.plans.feed import INGEST_REVIEW_FEED_SQL

LATE_SECONDS = 60.0


def city_key(col: Column) -> Column:
    """Case- and white-space-insensitive form of a city name."""
    return F.lower(F.regexp_replace(strip_ws(col), r"\s+", " "))


def city_spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of cities that have more than one, with business counts and the canonical one.

    The canonical spelling is the one with the most businesses, ties by the
    smallest spelling in code-point order.
    """
    per = (table(spark, data_dir, "businesses").filter(F.col("city").isNotNull())
           .groupBy(city_key(F.col("city")).alias("city_key"), "city")
           .agg(F.count(F.lit(1)).alias("n_businesses")))
    keyed = Window.partitionBy("city_key")
    ranked = per.withColumn("_variants", F.count(F.lit(1)).over(keyed)).filter(F.col("_variants") > 1)
    best = ranked.groupBy("city_key").agg(
        F.min(F.struct((-F.col("n_businesses")).alias("_n"), F.col("city").cast("binary").alias("_c"),
                       F.col("city").alias("city"))).alias("_b"))
    return ranked.join(best, "city_key").select(
        "city_key", "city", F.col("n_businesses").cast("long"), F.col("_b.city").alias("canonical"))


CITY_SPELLING_VARIANTS_SQL = """
WITH per AS (SELECT lower(regexp_replace(regexp_replace(city, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS city_key,
                    city, count(*) AS n_businesses
             FROM businesses WHERE city IS NOT NULL GROUP BY 1, 2),
v AS (SELECT city_key FROM per GROUP BY 1 HAVING count(*) > 1),
c AS (SELECT city_key, city AS canonical FROM per WHERE city_key IN (SELECT city_key FROM v)
      QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY n_businesses DESC, CAST(city AS BLOB)) = 1)
SELECT per.city_key, per.city, per.n_businesses, c.canonical FROM per JOIN c USING (city_key)
"""


def log_arrival_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of request start: lines, lines later than a minute, exact p50 / p99 and the maximum delay."""
    log = table(spark, data_dir, "request_log").dropDuplicates(["log_id"])
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("logged_at")) / F.lit(1e6)
    rows = log.select(F.to_date("ts").alias("day"), delay.alias("delay_s"))
    q = exact_quantiles(rows, "delay_s", ["day"], {"p50_s": 0.5, "p99_s": 0.99})
    extra = rows.groupBy("day").agg(F.count_if(F.col("delay_s") > LATE_SECONDS).alias("late_rows"),
                                    F.max("delay_s").alias("max_s"))
    return q.join(extra, "day").select("day", F.col("n").cast("long"), F.col("late_rows").cast("long"),
                                       "p50_s", "p99_s", "max_s")


LOG_ARRIVAL_DELAY_SQL = """
WITH r AS (SELECT DISTINCT log_id, ts, logged_at FROM request_log),
d AS (SELECT CAST(ts AS DATE) AS day, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS delay_s FROM r)
SELECT day, count(*) AS n, count(*) FILTER (WHERE delay_s > 60.0) AS late_rows,
       quantile_cont(delay_s, 0.5) AS p50_s, quantile_cont(delay_s, 0.99) AS p99_s, max(delay_s) AS max_s
FROM d GROUP BY 1
"""


def feed_late_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: kept records, those dated before the file's day, and the largest gap in days."""
    kept = mark_repeats(classify_lines(table(spark, data_dir, "review_feed"))).filter(F.col("status") == KEPT)
    file_day = F.to_date(F.regexp_extract("feed_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    gap = F.datediff(file_day, F.to_date("date"))
    return kept.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(gap > 0).alias("n_late"),
        F.max(F.when(gap > 0, gap)).alias("max_days_late")).select(
        "feed_file", F.col("n_records").cast("long"), F.col("n_late").cast("long"),
        F.col("max_days_late").cast("int"))


FEED_LATE_LANDING_SQL = f"""
WITH k AS ({INGEST_REVIEW_FEED_SQL}),
g AS (SELECT feed_file, CAST(strptime(regexp_extract(feed_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d') AS DATE)
                        - CAST(date AS DATE) AS gap FROM k)
SELECT feed_file, count(*) AS n_records, count(*) FILTER (WHERE gap > 0) AS n_late,
       CAST(max(gap) FILTER (WHERE gap > 0) AS INTEGER) AS max_days_late
FROM g GROUP BY 1
"""
