"""Feedback on recommendations: which recommended restaurants users went on to review.

``RECOMMENDATION_FEEDBACK_SQL`` states the result in DuckDB SQL, by comparing all pairs, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.asof import latest_before
from forkline.operators.requests import answer_requests, parse_requests
from forkline.plans.common import factor_vectors, table
from forkline.plans.feed import UPSERT_REVIEWS_FROM_FEED_SQL, latest_reviews
from forkline.plans.retrieval import SERVE_RECOMMENDATIONS_SQL
from forkline.session import materialize_table

PAIR = ["user_id", "business_id"]


def recommendation_feedback(requests: DataFrame, reviews: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Reviews of businesses that an earlier request recommended to their user, credited to the latest such request.

    ``requests`` are raw (``request_id, ts, body``), ``users`` and ``items`` the vectors that answer them. Only requests
    of users who reviewed something later are answered, and only recommendations of reviewed pairs are compared in time.
    """
    rated = materialize_table(reviews.filter(F.col("stars").isNotNull() & F.col("date").isNotNull())
                              .select("review_id", *PAIR, "stars", "date"), "rated")
    asked = parse_requests(requests.dropDuplicates(["request_id"])).select("request_id", "ts", "user_id")
    last = rated.groupBy("user_id").agg(F.max("date").alias("last"))
    asked = materialize_table(asked.join(last, "user_id").filter(F.col("ts") <= F.col("last")).drop("last"), "asked")
    answers = answer_requests(requests.join(asked.select("request_id"), "request_id", "left_semi"), users, items)
    shown = (answers.filter(F.col("business_id").isNotNull()).select("request_id", "business_id", "rank", "score")
             .join(asked, "request_id").join(rated.select(*PAIR).distinct(), PAIR, "left_semi"))
    found = latest_before(rated, shown, PAIR, "date", "ts", ["request_id"])
    return found.select("review_id", *PAIR, "stars", "date", "request_id", "rank", "score")


def recommendation_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of recommended restaurants, with the request and rank that recommended them."""
    users, items = factor_vectors(spark, data_dir)
    reviews = latest_reviews(table(spark, data_dir, "reviews"), table(spark, data_dir, "review_feed"))
    return recommendation_feedback(table(spark, data_dir, "rec_requests"), reviews, users, items)


RECOMMENDATION_FEEDBACK_SQL = f"""
WITH shown AS (SELECT s.request_id, s.business_id, s.rank, s.score, q.ts, json_extract_string(q.body, '$.user_id') AS user_id
               FROM ({SERVE_RECOMMENDATIONS_SQL}) s JOIN (SELECT DISTINCT request_id, ts, body FROM rec_requests) q USING (request_id)
               WHERE s.business_id IS NOT NULL),
rated AS (SELECT * FROM ({UPSERT_REVIEWS_FROM_FEED_SQL}) WHERE stars IS NOT NULL)
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.date, s.request_id, s.rank, s.score
FROM rated r JOIN shown s ON s.user_id = r.user_id AND s.business_id = r.business_id AND s.ts <= r.date
QUALIFY row_number() OVER (PARTITION BY r.review_id ORDER BY s.ts DESC, s.request_id DESC) = 1
"""
