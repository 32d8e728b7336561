"""Continuous ingestion of the landing review feed.

The feed folder is read as a file stream. Every micro-batch is judged line
by line; valid records go to the ``kept`` table, rejected lines with their
reason to ``quarantine`` and per-file counts to ``report``. Repeats are
found against this batch and against the digests that earlier batches kept for reviews of the same days.
All outputs are written per batch id, so a batch replayed after a
restart overwrites its own partial output and nothing is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.feed import (KEPT, RECORD_COLUMNS, classify_lines, line_digest, mark_repeats,
                                     validation_report)
from forkline.sources.tables import REVIEW_FEED
from forkline.streaming.seen import PERIOD, day_of, remember, seen_before
from forkline.streaming.sinks import write_batch


def read_feed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder (Parquet files of ``feed_file, line_no, line``) as a stream."""
    reader = spark.readStream.schema(REVIEW_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _kept_path(out_dir: str) -> str:
    return os.path.join(out_dir, "kept")


def process_feed_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Judge one micro-batch and write its kept, quarantined and report rows."""
    digests = os.path.join(out_dir, "digests")
    lines = classify_lines(batch).persist()
    try:
        valid = lines.filter(F.col("status") == KEPT).select(line_digest().alias("line_hash"), day_of("date"))
        judged = mark_repeats(lines, seen_before(valid, batch_id, digests, "line_hash")).persist()
        kept = judged.filter(F.col("status") == KEPT)
        write_batch(kept.select(*RECORD_COLUMNS), batch_id, _kept_path(out_dir))
        write_batch(judged.filter(F.col("status") != KEPT)
                    .select("feed_file", "line_no", F.col("status").alias("reason"), "line"),
                    batch_id, os.path.join(out_dir, "quarantine"))
        report = validation_report(judged).groupBy("feed_file").agg(
            F.sum("n_lines").alias("lines_read"),
            F.sum(F.when(F.col("status") == KEPT, F.col("n_lines")).otherwise(0)).alias("lines_kept"))
        write_batch(report.withColumn("lines_rejected", F.col("lines_read") - F.col("lines_kept")),
                    batch_id, os.path.join(out_dir, "report"))
        remember(kept.withColumn(PERIOD, day_of("date")), batch_id, digests, "line_hash")
        judged.unpersist()
    finally:
        lines.unpersist()


def start_feed_ingest(feed_stream: DataFrame, out_dir: str, checkpoint_path: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Start the ingestion query; returns the ``StreamingQuery``."""
    writer = (feed_stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, bid: process_feed_batch(df, bid, out_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def kept_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records kept so far."""
    return spark.read.parquet(_kept_path(out_dir)).select(*RECORD_COLUMNS)


def ingest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines read, kept and rejected per landing file, over all batches."""
    rep = spark.read.parquet(os.path.join(out_dir, "report"))
    return rep.groupBy("feed_file").agg(*[F.sum(c).alias(c) for c in ("lines_read", "lines_kept", "lines_rejected")])
