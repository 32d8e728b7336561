"""Declared schemas of the input tables and their readers.

Every job reads its inputs with an explicit schema, so a file with an
unexpected layout fails at the scan instead of deep inside a job, and no
job pays for schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forkline.session import is_folder

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

REVIEW_FEED = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

USER_FACTORS = T.StructType([
    T.StructField("userCol", T.LongType()),
    T.StructField("features", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

ITEM_FACTORS = T.StructType([
    T.StructField("itemCol", T.LongType()),
    T.StructField("features", T.StringType()),
    T.StructField("business_id", T.StringType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("handler", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("deployment", T.StringType()),
    T.StructField("instance", T.StringType()),
])

SCORED_REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "review_feed": REVIEW_FEED,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "rec_requests": REC_REQUESTS,
    "request_log": REQUEST_LOG,
    "scored_reviews": SCORED_REVIEWS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder, and the names of the files in it, from which a stream reads table ``name``.

    A file stream watches folders. A table written as a folder of files is one itself; a table in a single file
    is picked by name from the folder of all tables.
    """
    path = table_path(data_dir, name)
    return (path, None) if is_folder(spark, path) else (data_dir, os.path.basename(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema (raw dumps of the catalogue or reviews)."""
    return spark.read.schema(schema).json(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """Read header CSV files, with a declared schema when one is given."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*columns) if columns else df
