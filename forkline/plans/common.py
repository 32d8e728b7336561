"""Shared inputs of the jobs: the tables of a data folder and derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.prepare import filter_restaurants, restaurant_reviews
from forkline.sources.factors import usable_factors
from forkline.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    return read_table(spark, data_dir, name)


def restaurants(spark: SparkSession, data_dir: str,
                cols: tuple[str, ...] = ("business_id", "city")) -> DataFrame:
    """Businesses that are restaurants or sell food."""
    return filter_restaurants(table(spark, data_dir, "businesses"), cols)


def rated_restaurant_reviews(spark: SparkSession, data_dir: str, rated_only: bool = True,
                             extra: tuple[str, ...] = ()) -> DataFrame:
    """Unique reviews of restaurants in the rating layout (non-null ratings by default)."""
    rows = restaurant_reviews(table(spark, data_dir, "businesses"), table(spark, data_dir, "reviews"), extra)
    return rows.filter(F.col("rating").isNotNull()) if rated_only else rows


def factor_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable user and item vectors as ``(users, items)``: ``id, vector`` each."""
    users = usable_factors(table(spark, data_dir, "user_factors"), "user_id", "userCol")
    items = usable_factors(table(spark, data_dir, "item_factors"), "business_id", "itemCol")
    return users.select("id", "vector"), items.select("id", "vector")


# DuckDB: restaurants, unique restaurant reviews in the rating layout, and
# usable factor vectors; shared by the reference SQL of several jobs.
RESTAURANTS_SQL = """
SELECT business_id, city FROM businesses
WHERE contains(lower(categories), 'food') OR contains(lower(categories), 'restaurant')
"""

RESTAURANT_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, CAST(stars AS DOUBLE) AS rating,
       strptime(date, '%Y-%m-%d %H:%M:%S') AS date
FROM (SELECT DISTINCT review_id, user_id, business_id, stars, date FROM reviews)
WHERE business_id IN (SELECT business_id FROM ({RESTAURANTS_SQL}))
"""

USABLE_FACTOR_ROWS_SQL = """
WITH raw AS (
  SELECT 'user' AS kind, user_id AS id, userCol AS idx, features FROM user_factors
  UNION ALL
  SELECT 'item', business_id, itemCol, features FROM item_factors
), tok AS (
  SELECT kind, id, idx, list_transform(string_split(features, ','),
         lambda t: regexp_replace(t, '^\\s+|\\s+$', '', 'g')) AS toks
  FROM raw WHERE features IS NOT NULL
), ok AS (
  SELECT kind, id, idx, list_transform(toks, lambda t: TRY_CAST(t AS DOUBLE)) AS nums FROM tok
  WHERE len(toks) = 10
    AND list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')))
)
SELECT * FROM ok WHERE list_bool_and(list_transform(nums, lambda x: isfinite(x) AND abs(x) <= 3.4028234663852886e38))
"""

FACTOR_VECTORS_SQL = f"""
SELECT kind, id, min(idx) AS idx, arg_min(list_transform(nums, lambda x: CAST(x AS FLOAT)), idx) AS vector
FROM ({USABLE_FACTOR_ROWS_SQL}) GROUP BY kind, id
"""
