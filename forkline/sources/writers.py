"""Sinks: split files, the vocabulary document, factor exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, partitioned by ``by`` when given."""
    writer = df.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as header CSV (arrays must be flattened first)."""
    df.write.mode("overwrite").option("header", "true").csv(path)


# Spark's defaults trim values, take a backslash for an escape and end a row at any line end.
EXACT_CSV = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true", "multiLine": "true",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": ""}


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as quoted header CSV that ``read_exact_csv`` reads back; only empty texts become null."""
    df.write.mode("overwrite").options(**EXACT_CSV).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``write_exact_csv`` wrote, whatever commas, quotes and line ends the values hold."""
    return spark.read.options(**EXACT_CSV).schema(schema).csv(path)


def write_splits_csv(df: DataFrame, out_dir: str, split_col: str = "split") -> None:
    """Header CSV per split value, in ``out_dir/<split_col>=<value>/``, in one pass.

    A split without rows gets no folder.
    """
    df.write.mode("overwrite").partitionBy(split_col).option("header", "true").csv(out_dir)


def write_vocabulary(vocab: DataFrame, path: str, prefix: str = "category_") -> None:
    """Write the vocabulary as one JSON object.

    Keys: ``category_to_idx`` (label to index), ``n_categories`` and
    ``category_columns`` (the wide column names in index order).
    """
    doc = vocab.agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("category", "idx"))))
        .alias("category_to_idx"),
        F.count(F.lit(1)).cast("int").alias("n_categories"),
        F.transform(F.sort_array(F.collect_list("idx")), lambda i: F.concat(F.lit(prefix), i.cast("string")))
        .alias("category_columns"))
    doc.coalesce(1).write.mode("overwrite").json(path)


def write_factors(factors: DataFrame, path: str, id_col: str, idx_col: str,
                  vector_col: str = "vector") -> None:
    """Export factors as header CSV with the vector joined by commas."""
    out = factors.select(F.col(idx_col), F.array_join(F.col(vector_col).cast("array<string>"), ",")
                         .alias("features"), F.col(id_col))
    write_csv(out, path)
