"""Review-feed jobs: validation report, streaming ingestion and merge into the review table.

The ``*_SQL`` constants state the results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import parse_review_date
from forkline.operators.feed import KEPT, classify_lines, mark_repeats, merge_reviews, validation_report
from forkline.operators.prepare import filter_restaurants
from forkline.plans.common import table
from forkline.plans.datasets import interaction_dataset
from forkline.session import materialize_table, work_path
from forkline.sources.merged_table import commit_changes, commit_version, current_table
from forkline.sources.tables import BUSINESSES, REVIEWS, read_jsonl, stream_source
from forkline.sources.writers import write_parquet
from forkline.streaming.feed_stream import kept_records, read_feed_stream, start_feed_ingest

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


def feed_validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per landing file kept or rejected, by first failing rule."""
    judged = mark_repeats(classify_lines(table(spark, data_dir, "review_feed")))
    return validation_report(judged)


def ingest_feed(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str | None = None) -> DataFrame:
    """Run the feed ingestion stream over every available file; returns all kept records.

    Progress lives in ``out_dir/checkpoint``; rerunning with new files only
    processes the new ones.
    """
    query = start_feed_ingest(read_feed_stream(spark, source_dir, file_glob), out_dir,
                              os.path.join(out_dir, "checkpoint"))
    query.awaitTermination()
    return kept_records(spark, out_dir)


def ingest_review_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed records, ingested as a stream with quarantine and per-file counts."""
    folder, glob = stream_source(spark, data_dir, "review_feed")
    return ingest_feed(spark, folder, work_path(spark, "feed"), glob)


def latest_reviews(reviews: DataFrame, feed: DataFrame, quarantine: str | None = None) -> DataFrame:
    """The newest version of every review in the table ``reviews`` and the lines of ``feed``.

    With ``quarantine`` the lines that are no valid new record are written there, each with its reason.
    """
    known = reviews.dropDuplicates(["review_id"]).withColumn("date", parse_review_date(F.col("date")))
    judged = materialize_table(mark_repeats(classify_lines(feed)), "judged_lines")
    if quarantine:
        write_parquet(judged.filter(F.col("status") != KEPT)
                      .select("feed_file", "line_no", F.col("status").alias("reason"), "line"), quarantine)
    return merge_reviews(known, judged.filter(F.col("status") == KEPT))


def refresh_interaction_dataset(spark: SparkSession, dump_dir: str, feed: DataFrame, out_dir: str | None = None,
                                report: dict | None = None) -> DataFrame:
    """The interaction dataset from raw dumps and the feed of new and edited reviews.

    ``dump_dir`` holds the folders ``businesses`` and ``reviews`` of JSON Lines files with the columns of those tables. Each
    review counts in its newest version; one without stars there is left out. With ``out_dir`` the rejected feed
    lines, the vocabulary and the splits are written; rows left after each k-core round go to ``report``.
    """
    rest = filter_restaurants(read_jsonl(spark, os.path.join(dump_dir, "businesses"), BUSINESSES),
                              ("business_id", "city", "categories"))
    reviews = latest_reviews(read_jsonl(spark, os.path.join(dump_dir, "reviews"), REVIEWS), feed,
                             os.path.join(out_dir, "quarantine") if out_dir else None)
    rated = (reviews.filter(F.col("stars").isNotNull()).select("review_id", "user_id", "business_id", "stars", "date")
             .join(rest.select("business_id"), "business_id", "left_semi"))
    return interaction_dataset(rest, materialize_table(rated, "rated_reviews"), out_dir, report)


def upsert_reviews(spark: SparkSession, table_root: str, records: DataFrame) -> DataFrame:
    """Merge valid feed records into the review table at ``table_root`` and return all of its rows.

    Only new and changed reviews are written. Without any, as in a second run, nothing is.
    """
    current = current_table(spark, table_root).select(*REVIEW_COLUMNS)
    latest = merge_reviews(current.limit(0), records).select(*REVIEW_COLUMNS)
    known = current.select(*(F.col(c).alias(f"_{c}") for c in REVIEW_COLUMNS))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REVIEW_COLUMNS))
    changed = materialize_table(latest.join(known, (F.col("review_id") == F.col("_review_id")) & same, "left_anti"), "changed_reviews")
    if changed.isEmpty():
        return current
    commit_changes(changed, table_root)
    return current_table(spark, table_root).select(*REVIEW_COLUMNS)


def upsert_reviews_from_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with the feed's new and edited reviews merged in."""
    base = work_path(spark, "reviews_table")
    reviews = table(spark, data_dir, "reviews").dropDuplicates(["review_id"]).withColumn(
        "date", parse_review_date(F.col("date")))
    commit_version(reviews.select(*REVIEW_COLUMNS), base)
    records = ingest_review_feed_job(spark, data_dir)
    return upsert_reviews(spark, base, records)


_JUDGED_SQL = """
WITH f AS (SELECT feed_file, line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM review_feed),
g AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM f),
c AS (SELECT feed_file, line_no, line, o,
        CASE WHEN o IS NULL THEN 'malformed'
             WHEN NOT (coalesce(json_type(o, '$.review_id') = 'VARCHAR' AND json_extract_string(o, '$.review_id') <> '', false)
                   AND coalesce(json_type(o, '$.user_id') = 'VARCHAR' AND json_extract_string(o, '$.user_id') <> '', false)
                   AND coalesce(json_type(o, '$.business_id') = 'VARCHAR' AND json_extract_string(o, '$.business_id') <> '', false)
                   AND coalesce(json_type(o, '$.date') = 'VARCHAR' AND json_extract_string(o, '$.date') <> '', false))
                  THEN 'missing_field'
             WHEN NOT coalesce(json_type(o, '$.text') = 'VARCHAR' AND json_extract_string(o, '$.text') <> '', false)
                  THEN 'bad_text'
             ELSE 'kept' END AS s FROM g),
k AS (SELECT feed_file, line_no, row_number() OVER (PARTITION BY line ORDER BY feed_file, line_no) AS rn
      FROM c WHERE s = 'kept')
SELECT c.*, CASE WHEN c.s = 'kept' AND k.rn > 1 THEN 'repeat' ELSE c.s END AS status
FROM c LEFT JOIN k USING (feed_file, line_no)
"""

FEED_VALIDATION_REPORT_SQL = f"""
SELECT feed_file, status, count(*) AS n_lines FROM ({_JUDGED_SQL}) GROUP BY 1, 2
"""

INGEST_REVIEW_FEED_SQL = f"""
SELECT feed_file, line_no, json_extract_string(o, '$.review_id') AS review_id,
       json_extract_string(o, '$.user_id') AS user_id, json_extract_string(o, '$.business_id') AS business_id,
       CASE WHEN json_type(o, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.stars') AS DOUBLE) END AS stars,
       CASE WHEN json_type(o, '$.useful') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.useful') AS BIGINT) END AS useful,
       CASE WHEN json_type(o, '$.funny') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.funny') AS BIGINT) END AS funny,
       CASE WHEN json_type(o, '$.cool') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.cool') AS BIGINT) END AS cool,
       json_extract_string(o, '$.text') AS text,
       try_strptime(json_extract_string(o, '$.date'), '%Y-%m-%d %H:%M:%S') AS date
FROM ({_JUDGED_SQL}) WHERE status = 'kept'
"""

UPSERT_REVIEWS_FROM_FEED_SQL = f"""
WITH t AS (SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text,
                  try_strptime(date, '%Y-%m-%d %H:%M:%S') AS date, 0 AS src, NULL AS feed_file, NULL AS line_no
           FROM reviews),
f AS (SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, 1 AS src, feed_file, line_no
      FROM ({INGEST_REVIEW_FEED_SQL})),
u AS (SELECT * FROM t UNION ALL SELECT * FROM f)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM u
QUALIFY row_number() OVER (PARTITION BY review_id
                           ORDER BY src DESC, date DESC NULLS LAST, feed_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1
"""
