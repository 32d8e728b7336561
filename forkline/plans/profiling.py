"""Profiling jobs over the review log, the catalogue and the factor exports.

Each ``(spark, data_dir)`` function returns one profile table; the
``*_SQL`` constants state the same tables in DuckDB SQL over the raw
tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.profile import (correlation_matrix, describe, duplicate_count, first_distinct_keys,
                                        missing_values,
                                        overview, rated_groups, rating_summary, sample_points,
                                        top_groups, value_distribution)
from forkline.plans.common import (FACTOR_VECTORS_SQL, RESTAURANT_REVIEWS_SQL, RESTAURANTS_SQL,
                                   USABLE_FACTOR_ROWS_SQL,
                                   factor_vectors, rated_restaurant_reviews, restaurants, table)
from forkline.sources.factors import factor_summary, load_factor_vectors
from forkline.sources.tables import SCHEMAS

RATED_SQL = f"SELECT * FROM ({RESTAURANT_REVIEWS_SQL}) WHERE rating IS NOT NULL"


def table_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and non-null counts of the review table, with its size."""
    return overview(table(spark, data_dir, "reviews"))


def preview_reviews_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` unique reviews by ``review_id`` (code-point order), all columns as stored.

    The ``n`` smallest distinct ids are found on the id column alone, ``n``
    per partition at most; only the rows of those ids are then read in full
    and de-duplicated.
    """
    reviews = table(spark, data_dir, "reviews")
    first_ids = first_distinct_keys(reviews, "review_id", n)
    rows = reviews.join(F.broadcast(first_ids), "review_id", "left_semi").dropDuplicates(["review_id"])
    return rows.orderBy(F.col("review_id").cast("binary")).select(*reviews.columns)


PREVIEW_REVIEWS_SQL = """
SELECT DISTINCT * FROM reviews ORDER BY CAST(review_id AS BLOB) LIMIT 10
"""


def missing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent per review column (null, or NaN in floats)."""
    return missing_values(table(spark, data_dir, "reviews"))


_MISSING_COUNTS_SQL = """
SELECT 'review_id' AS column, count(*) FILTER (WHERE review_id IS NULL) AS missing, count(*) AS n FROM reviews
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM reviews
UNION ALL SELECT 'business_id', count(*) FILTER (WHERE business_id IS NULL), count(*) FROM reviews
UNION ALL SELECT 'stars', count(*) FILTER (WHERE stars IS NULL OR isnan(stars)), count(*) FROM reviews
UNION ALL SELECT 'useful', count(*) FILTER (WHERE useful IS NULL), count(*) FROM reviews
UNION ALL SELECT 'funny', count(*) FILTER (WHERE funny IS NULL), count(*) FROM reviews
UNION ALL SELECT 'cool', count(*) FILTER (WHERE cool IS NULL), count(*) FROM reviews
UNION ALL SELECT 'text', count(*) FILTER (WHERE text IS NULL), count(*) FROM reviews
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL), count(*) FROM reviews
"""
MISSING_VALUES_SQL = f"""
SELECT "column", missing, CASE WHEN n > 0 THEN missing * 100.0 / n ELSE 0.0 END AS percent
FROM ({_MISSING_COUNTS_SQL})
"""


RAW_TABLES = ("businesses", "reviews", "review_feed", "user_factors", "item_factors",
              "rec_requests", "request_log", "scored_reviews")


def duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated whole rows in each raw table."""
    out = None
    for name in RAW_TABLES:
        part = duplicate_count(table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates"
    for t in RAW_TABLES)


def rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, mode and sample variance of restaurant ratings."""
    return rating_summary(rated_restaurant_reviews(spark, data_dir), "rating")


RATING_SUMMARY_SQL = f"""
WITH r AS ({RATED_SQL}),
m AS (SELECT rating FROM r GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1)
SELECT count(*) AS n, avg(rating) AS mean, (SELECT rating FROM m) AS mode,
       CASE WHEN count(*) >= 2 THEN var_samp(rating) END AS variance FROM r
"""


def rating_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of restaurant reviews per star value."""
    return value_distribution(rated_restaurant_reviews(spark, data_dir), "rating")


RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM ({RATED_SQL}) GROUP BY rating
"""


def monthly_rating_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean restaurant rating per calendar month, labelled like ``2021-3``."""
    rows = rated_restaurant_reviews(spark, data_dir).filter(F.col("date").isNotNull())
    by_month = rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    return by_month.select("year", "month", F.concat_ws("-", "year", "month").alias("label"),
                           F.col("n").cast("long"), "mean_rating")


MONTHLY_RATING_TREND_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       year(date) || '-' || month(date) AS label, count(*) AS n, avg(rating) AS mean_rating
FROM ({RATED_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


def _reviews_with_city(spark: SparkSession, data_dir: str, rated_only: bool) -> DataFrame:
    rows = rated_restaurant_reviews(spark, data_dir, rated_only=rated_only)
    return rows.join(restaurants(spark, data_dir), "business_id", "left")


def top_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the most restaurant review rows and their share."""
    return top_groups(_reviews_with_city(spark, data_dir, False), "city", 10)


TOP_CITIES_SQL = f"""
WITH c AS (SELECT city, count(*) AS n_reviews FROM ({RESTAURANT_REVIEWS_SQL}) r
           JOIN ({RESTAURANTS_SQL}) b USING (business_id) WHERE city IS NOT NULL GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, CAST(city AS BLOB)) AS INTEGER) AS position,
       city, n_reviews, n_reviews * 100.0 / (SELECT sum(n_reviews) FROM c) AS percent
FROM c ORDER BY n_reviews DESC, CAST(city AS BLOB) LIMIT 10
"""


def rated_cities_job(spark: SparkSession, data_dir: str, min_count: int = 20) -> DataFrame:
    """Best and worst ten cities by mean restaurant rating (``min_count`` ratings or more)."""
    if not 5 <= min_count <= 100:
        raise ValueError("min_count must lie between 5 and 100")
    rows = _reviews_with_city(spark, data_dir, True).filter(F.col("city").isNotNull())
    return rated_groups(rows, "city", "rating", min_count, 10)


def _rated_sql(key: str, source: str, extra: str = "") -> str:
    return f"""
WITH g AS (SELECT {key}, count(*) AS n, avg(rating) AS mean_rating FROM ({source}) s
           GROUP BY {key} HAVING count(*) >= 20),
best AS (SELECT 'best' AS list, row_number() OVER (ORDER BY mean_rating DESC, n DESC, CAST({key} AS BLOB)) AS position, * FROM g),
worst AS (SELECT 'worst' AS list, row_number() OVER (ORDER BY mean_rating ASC, n DESC, CAST({key} AS BLOB)) AS position, * FROM g)
SELECT list, CAST(position AS INTEGER) AS position, {key}{extra}, n, mean_rating
FROM (SELECT * FROM best WHERE position <= 10 UNION ALL SELECT * FROM worst WHERE position <= 10) x
"""


RATED_CITIES_SQL = _rated_sql(
    "city", f"SELECT r.*, b.city FROM ({RATED_SQL}) r JOIN ({RESTAURANTS_SQL}) b USING (business_id) "
            "WHERE b.city IS NOT NULL")


def rated_businesses_job(spark: SparkSession, data_dir: str, min_count: int = 20) -> DataFrame:
    """Best and worst ten restaurants by mean review rating (``min_count`` ratings or more)."""
    ranked = rated_groups(rated_restaurant_reviews(spark, data_dir), "business_id", "rating", min_count, 10)
    names = table(spark, data_dir, "businesses").select("business_id", "name")
    return ranked.join(names, "business_id", "left").select(
        "list", "position", "business_id", "name", "n", "mean_rating")


RATED_BUSINESSES_SQL = f"""
SELECT x.list, x.position, x.business_id, b.name, x.n, x.mean_rating
FROM ({_rated_sql("business_id", RATED_SQL)}) x LEFT JOIN businesses b USING (business_id)
"""


def sample_map_points_job(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Up to ``n`` seeded-random business locations with their stars."""
    located = table(spark, data_dir, "businesses").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return sample_points(located, "business_id", ["latitude", "longitude", "stars"], n, seed)


REVIEW_NUMERIC = ["stars", "useful", "funny", "cool"]


def describe_review_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric review columns."""
    return describe(table(spark, data_dir, "reviews"), REVIEW_NUMERIC)


DESCRIBE_REVIEW_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM reviews" for c in REVIEW_NUMERIC)


def review_correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of stars, votes and text length over pairwise-complete rows."""
    reviews = table(spark, data_dir, "reviews").select(*REVIEW_NUMERIC, F.char_length("text").alias("text_length"))
    return correlation_matrix(reviews, [*REVIEW_NUMERIC, "text_length"])


_CORR_INPUT_SQL = ("SELECT CAST(stars AS DOUBLE) AS stars, CAST(useful AS DOUBLE) AS useful, "
                   "CAST(funny AS DOUBLE) AS funny, CAST(cool AS DOUBLE) AS cool, "
                   "CAST(length(text) AS DOUBLE) AS text_length FROM reviews")


def _corr_pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    r = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
         f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN "
         + ("1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b}) FILTER (WHERE {both})))")
         + " END")
    return f"SELECT '{a}' AS a, '{b}' AS b, {r} AS r FROM ({_CORR_INPUT_SQL})"


REVIEW_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    _corr_pair_sql(a, b) for a in [*REVIEW_NUMERIC, "text_length"] for b in [*REVIEW_NUMERIC, "text_length"])


def reviews_per_user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users wrote each number of rated restaurant reviews."""
    per_user = rated_restaurant_reviews(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(F.col("n").alias("n_reviews")).agg(F.count(F.lit(1)).alias("n_users")).select(
        F.col("n_reviews").cast("long"), F.col("n_users").cast("long"),
        (F.col("n_reviews") * F.col("n_users")).cast("long").alias("rows"))


REVIEWS_PER_USER_PROFILE_SQL = f"""
SELECT n AS n_reviews, count(*) AS n_users, n * count(*) AS rows
FROM (SELECT user_id, count(*) AS n FROM ({RATED_SQL}) GROUP BY user_id) GROUP BY n
"""


def approx_distinct_users_by_city_job(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per city (one pass, fixed memory per city)."""
    rows = _reviews_with_city(spark, data_dir, False).filter(F.col("city").isNotNull())
    return rows.groupBy("city").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


APPROX_DISTINCT_USERS_BY_CITY_SQL = f"""
SELECT city, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_users
FROM ({RESTAURANT_REVIEWS_SQL}) r JOIN ({RESTAURANTS_SQL}) b USING (business_id)
WHERE city IS NOT NULL GROUP BY city
"""


def factor_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many restaurant reviews, users and businesses have a usable latent vector."""
    rows = rated_restaurant_reviews(spark, data_dir, rated_only=False).select("user_id", "business_id")
    users, items = factor_vectors(spark, data_dir)
    out = None
    for kind, col, vecs in (("user", "user_id", users), ("item", "business_id", items)):
        per_id = rows.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        marked = per_id.join(vecs.select("id", F.lit(True).alias("has")), "id", "left")
        part = marked.agg(
            F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("has").isNotNull()).alias("n_ids_covered"),
            F.sum("rows").alias("n_rows"),
            F.sum(F.when(F.col("has").isNotNull(), F.col("rows")).otherwise(0)).alias("n_rows_covered"))
        part = part.select(F.lit(kind).alias("kind"),
                           *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ("n_ids", "n_ids_covered", "n_rows", "n_rows_covered")])
        part = part.withColumn("row_share", F.when(F.col("n_rows") > 0,
                                                   F.col("n_rows_covered") / F.col("n_rows")))
        out = part if out is None else out.unionByName(part)
    return out


FACTOR_COVERAGE_SQL = f"""
WITH r AS ({RESTAURANT_REVIEWS_SQL}), v AS ({FACTOR_VECTORS_SQL}),
x AS (SELECT 'user' AS kind, user_id AS id FROM r UNION ALL SELECT 'item', business_id FROM r),
m AS (SELECT x.kind, x.id, v.id IS NOT NULL AS has FROM x LEFT JOIN v ON v.kind = x.kind AND v.id = x.id)
SELECT kind, count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (WHERE has) AS n_ids_covered,
       count(*) AS n_rows, count(*) FILTER (WHERE has) AS n_rows_covered,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE has)) / count(*) END AS row_share
FROM m GROUP BY kind
"""


FACTOR_SUMMARY_SQL = f"""
WITH raw AS (SELECT 'user' AS kind FROM user_factors UNION ALL SELECT 'item' FROM item_factors),
u AS (SELECT kind, id, count(*) AS usable FROM ({USABLE_FACTOR_ROWS_SQL}) GROUP BY kind, id),
t AS (SELECT kind, count(*) AS n_rows FROM raw GROUP BY kind),
s AS (SELECT kind, CAST(sum(usable) AS BIGINT) AS n_usable, count(*) AS n_ids, count(*) FILTER (WHERE usable > 1) AS n_repeated_ids
      FROM u GROUP BY kind)
SELECT k.kind, coalesce(t.n_rows, 0) AS n_rows, coalesce(s.n_usable, 0) AS n_usable, coalesce(s.n_ids, 0) AS n_ids,
       coalesce(s.n_repeated_ids, 0) AS n_repeated_ids, coalesce(t.n_rows, 0) - coalesce(s.n_usable, 0) AS n_bad
FROM (VALUES ('user'), ('item')) k(kind) LEFT JOIN t USING (kind) LEFT JOIN s USING (kind)
"""


def factor_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, usable rows, covered ids, repeated ids and bad rows of both factor tables."""
    return factor_summary(table(spark, data_dir, "user_factors"), table(spark, data_dir, "item_factors"))


def load_factor_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``kind, id, idx, vector`` rows from both factor exports (fails on an empty table)."""
    return load_factor_vectors(table(spark, data_dir, "user_factors"), table(spark, data_dir, "item_factors"),
                               check=True)


LOAD_FACTOR_VECTORS_SQL = FACTOR_VECTORS_SQL

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column, '{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, "
    f"count(*) AS n_rows, {len(SCHEMAS['reviews'].fields)} AS n_columns FROM reviews"
    for f in SCHEMAS["reviews"].fields)


