"""Continuous service metrics over the request log.

The log is read as a file stream. The ids of counted lines are stored by the hour of
their calls, so a repeated line counts once whenever it comes. Each trigger writes the
counts of its new calls per event-time window; counts add up, so a reader sums
them over all triggers and a call counts in its window however late it arrives.
A trigger reads its own lines and the ids of their hours only, whatever the length of the history.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators import service
from forkline.sources.tables import REQUEST_LOG
from forkline.streaming.seen import PERIOD, hour_of, new_rows, remember
from forkline.streaming.sinks import read_batches, write_batch

VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mean_latency": service.mean_latency,
    "latency_quantiles": service.latency_quantiles,
    "request_rate": service.request_rate,
    "error_rate": service.error_rate,
    "service_metrics": service.service_metrics,
}


def read_log_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log folder as a stream of new Parquet files."""
    reader = spark.readStream.schema(REQUEST_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def count_batch(lines: DataFrame, batch_id: int, sink_path: str) -> None:
    """Write the window counts of the calls that no earlier batch counted."""
    ids = os.path.join(sink_path, "_ids")
    lines = lines.withColumn(PERIOD, hour_of("event_ts"))
    calls = new_rows(lines, batch_id, ids, "log_id").persist()
    try:
        write_batch(service.window_aggregates(calls), batch_id, sink_path)
        remember(calls, batch_id, ids, "log_id")
    finally:
        calls.unpersist()


def start_metrics_stream(log_stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True,
                         processing_time: str | None = None):
    """Start counting calls per window into ``sink_path``, from which every view can be read.

    Returns the running ``StreamingQuery``. ``available_now`` processes what
    is there and stops (a scheduled batch run); otherwise the query keeps
    running on ``processing_time`` triggers.
    """
    writer = (service.recommend_lines(log_stream).writeStream
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda lines, batch_id: count_batch(lines, batch_id, sink_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_metrics(spark: SparkSession, view: str, sink_path: str) -> DataFrame:
    """A view of all calls counted so far."""
    parts = read_batches(spark, sink_path, service.WINDOW_COUNTS)
    keys = ["window_start", "window_end"]
    total = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])
    return VIEWS[view](total)


def run_metrics_view(spark: SparkSession, source_dir: str, view: str, sink_path: str,
                     checkpoint_path: str, file_glob: str | None = None) -> DataFrame:
    """Process every available log file and return ``view`` of all calls counted so far."""
    start_metrics_stream(read_log_stream(spark, source_dir, file_glob), sink_path, checkpoint_path).awaitTermination()
    return read_metrics(spark, view, sink_path)
