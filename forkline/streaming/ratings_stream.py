"""Review counts and mean stars of every business, kept current while the review feed streams in.

The stream keeps two tables, written by batch, so that a batch that is run again replaces its own rows:

* ``versions``: each version of a review with its stars and business. The table's own row comes first; versions
  from the feed follow by date, then by where their line first occurred. Which one counts therefore
  depends neither on the order in which files arrive nor on lines delivered again.
* ``ratings``: the totals of each business that a batch has changed. Every ``BATCHES_PER_SNAPSHOT`` batches all
  businesses are written, so that readers need the entries since then only.

A batch looks up earlier versions of its own reviews, takes the old ones out of the totals and puts the new ones in.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forkline.operators.feed import KEPT, classify_lines, line_digest
from forkline.session import path_exists
from forkline.streaming.sinks import BATCH_COL, read_batches, write_batch

BATCHES_PER_SNAPSHOT = 20
TOTALS = ("n_reviews", "n_rated", "sum_stars")

_VERSIONS = ("review_id string, business_id string, stars double, date timestamp_ntz, line_hash string, "
             f"place struct<feed_file: string, line_no: bigint>, {BATCH_COL} int")
_RATINGS = f"business_id string, n_reviews bigint, n_rated bigint, sum_stars double, {BATCH_COL} int"
_START = -1  # the batch that stands for the review table


def _newest(versions: DataFrame) -> DataFrame:
    """The business and stars of each review in its newest version."""
    once = versions.groupBy("review_id", "line_hash").agg(
        F.max_by(F.struct("business_id", "stars", "date"), "date").alias("row"), F.min("place").alias("place"))
    order = F.struct(F.col("line_hash").isNotNull(), F.col("row.date"), F.col("place"))
    return once.groupBy("review_id").agg(F.max_by("row", order).alias("row")).select("row.business_id", "row.stars")


def _totals(reviews: DataFrame, sign: int = 1) -> DataFrame:
    rated = F.col("stars").isNotNull() & ~F.isnan("stars")
    return reviews.groupBy("business_id").agg(
        (sign * F.count(F.lit(1))).alias("n_reviews"), (sign * F.count_if(rated)).alias("n_rated"),
        (sign * F.coalesce(F.sum(F.when(rated, F.col("stars"))), F.lit(0.0))).alias("sum_stars"))


def _current(spark: SparkSession, path: str, before: Column | None = None) -> DataFrame:
    """The newest totals of each business, of batches that fulfil ``before``."""
    rows = read_batches(spark, path, _RATINGS)
    rows = rows if before is None else rows.filter(before)
    last = rows.agg(F.max(BATCH_COL)).first()[0]
    snapshot = _START if last is None or last < BATCHES_PER_SNAPSHOT else last - last % BATCHES_PER_SNAPSHOT
    newest = F.max_by(F.struct(*TOTALS), BATCH_COL).alias("row")
    return rows.filter(F.col(BATCH_COL) >= snapshot).groupBy("business_id").agg(newest).select("business_id", "row.*")


def start_from(reviews: DataFrame, out_dir: str) -> None:
    """Take in the review table (``review_id, business_id, stars, date``), unless an earlier run has done so."""
    for name in ("versions", "ratings"):
        path = os.path.join(out_dir, name)
        if path_exists(reviews.sparkSession, os.path.join(path, f"{BATCH_COL}={_START}", "_SUCCESS")):
            continue
        if name == "versions":
            rows = reviews.select("review_id", "business_id", "stars", "date", F.lit(None).cast("string").alias("line_hash"),
                                  F.lit(None).cast("struct<feed_file: string, line_no: bigint>").alias("place"))
            write_batch(rows, _START, path)
        else:
            versions = read_batches(reviews.sparkSession, os.path.join(out_dir, "versions"), _VERSIONS)
            write_batch(_totals(_newest(versions.filter(F.col(BATCH_COL) == _START))), _START, path)


def process_ratings_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the versions in one micro-batch of feed lines and the totals that they change."""
    spark = batch.sparkSession
    versions, ratings = (os.path.join(out_dir, name) for name in ("versions", "ratings"))
    lines = classify_lines(batch).filter(F.col("status") == KEPT)
    write_batch(lines.select("review_id", "business_id", "stars", "date", line_digest().alias("line_hash"),
                             F.struct("feed_file", "line_no").alias("place")), batch_id, versions)
    stored = read_batches(spark, versions, _VERSIONS)
    new = stored.filter(F.col(BATCH_COL) == batch_id)
    old = stored.filter(F.col(BATCH_COL) < batch_id).join(new.select("review_id").distinct(), "review_id", "left_semi")
    change = _totals(_newest(old.unionByName(new))).unionByName(_totals(_newest(old), -1))
    current = _current(spark, ratings, F.col(BATCH_COL) < batch_id)
    if batch_id == 0 or batch_id % BATCHES_PER_SNAPSHOT:
        current = current.join(change.select("business_id").distinct(), "business_id", "left_semi")
    totals = current.unionByName(change).groupBy("business_id").agg(*(F.sum(c).alias(c) for c in TOTALS))
    write_batch(totals, batch_id, ratings)


def start_ratings_stream(feed_stream: DataFrame, out_dir: str, checkpoint_path: str) -> StreamingQuery:
    """Take in all feed files that the stream has not seen yet, then stop."""
    return (feed_stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(availableNow=True)
            .foreachBatch(lambda batch, batch_id: process_ratings_batch(batch, batch_id, out_dir)).start())


def current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """``business_id, n_reviews, mean_stars`` of every business with a review so far."""
    mean = F.when(F.col("n_rated") > 0, F.col("sum_stars") / F.col("n_rated"))
    return _current(spark, os.path.join(out_dir, "ratings")).select("business_id", "n_reviews", mean.alias("mean_stars"))
