"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept, as a table with the
columns of ``documents``, and returns those that it keeps. Every result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.llm.common import tokenizer_file
from forkline.llm.decontamination import drop_contaminated, read_benchmark
from forkline.llm.near_duplicates import drop_near_duplicates
from forkline.llm.personal_data import redact_documents
from forkline.llm.quality_rules import clean_documents
from forkline.llm.sentencepiece_codec import MODEL, encode_pieces
from forkline.session import materialize_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that lose too much by it."""
    return clean_documents(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_pieces(docs, tokenizer_file(MODEL))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
