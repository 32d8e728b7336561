"""Current review counts and mean stars of the catalogue's businesses, from the review table and the feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import parse_review_date
from forkline.plans.common import table
from forkline.plans.feed import UPSERT_REVIEWS_FROM_FEED_SQL
from forkline.session import work_path
from forkline.sources.tables import stream_source
from forkline.streaming.feed_stream import read_feed_stream
from forkline.streaming.ratings_stream import current_ratings, start_from, start_ratings_stream


def live_business_ratings(spark: SparkSession, data_dir: str, feed_dir: str, out_dir: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """``business_id, n_reviews, mean_stars`` of every business, after all feed files now in ``feed_dir``.

    Progress and totals live in ``out_dir``; a later run takes in new files only. Each review counts in its newest
    version, for the business named there. A business without reviews has none and no mean.
    """
    start_from(table(spark, data_dir, "reviews").withColumn("date", parse_review_date(F.col("date"))), out_dir)
    feed = read_feed_stream(spark, feed_dir, file_glob, max_files_per_trigger)
    start_ratings_stream(feed, out_dir, os.path.join(out_dir, "checkpoint")).awaitTermination()
    businesses = table(spark, data_dir, "businesses").select("business_id").distinct()
    return (businesses.join(current_ratings(spark, out_dir), "business_id", "left")
            .select("business_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "mean_stars"))


def live_business_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of all businesses once the whole feed has streamed in."""
    folder, glob = stream_source(spark, data_dir, "review_feed")
    return live_business_ratings(spark, data_dir, folder, work_path(spark, "live_ratings"), glob)


LIVE_BUSINESS_RATINGS_SQL = f"""
WITH r AS ({UPSERT_REVIEWS_FROM_FEED_SQL})
SELECT b.business_id, count(r.review_id) AS n_reviews, avg(r.stars) FILTER (NOT isnan(r.stars)) AS mean_stars
FROM (SELECT DISTINCT business_id FROM businesses) b LEFT JOIN r USING (business_id) GROUP BY 1
"""
