"""A Parquet table that takes row-level changes without being written anew.

The table's folder holds numbered entries: ``version=<n>`` has all rows, ``changes=<n>`` only rows that are new or replace
earlier ones with the same key. Readers take the newest version and lay the changes after it on top. An entry
counts once Spark has marked it as complete, so a write that was cut off changes nothing. After
``CHANGES_PER_VERSION`` changes all rows are written once more, which keeps reading cheap.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.session import path_exists

CHANGES_PER_VERSION = 20
_ENTRY = re.compile(r"(version|changes)=(\d+)$")


def _entries(spark: SparkSession, root: str) -> dict[int, str]:
    """The kind of each entry, complete or not, by number."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not path_exists(spark, root):
        return {}
    listed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    found = filter(None, (_ENTRY.match(status.getPath().getName()) for status in listed))
    return {int(match[2]): match[1] for match in found}


def _path(root: str, kind: str, number: int) -> str:
    return os.path.join(root, f"{kind}={number}")


def _complete(spark: SparkSession, root: str) -> dict[int, str]:
    return {n: kind for n, kind in _entries(spark, root).items() if path_exists(spark, os.path.join(_path(root, kind, n), "_SUCCESS"))}


def table_versions(spark: SparkSession, root: str) -> tuple[int | None, int]:
    """The number of the newest complete entry, and the first number not yet used."""
    return max(_complete(spark, root), default=None), max(_entries(spark, root), default=-1) + 1


def _changes(spark: SparkSession, root: str) -> tuple[int, list[int]]:
    """The newest complete version and the complete changes after it."""
    entries = _complete(spark, root)
    version = max(n for n, kind in entries.items() if kind == "version")
    return version, sorted(n for n in entries if n > version)


def current_table(spark: SparkSession, root: str, key: str = "review_id") -> DataFrame:
    """All rows as they are now."""
    version, later = _changes(spark, root)
    rows = spark.read.parquet(_path(root, "version", version))
    if not later:
        return rows
    changes = spark.read.option("basePath", root).parquet(*(_path(root, "changes", n) for n in later))
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "changes").alias("_row")).select("_row.*")
    return rows.join(newest.select(key), key, "left_anti").select(*rows.columns).unionByName(newest)


def commit_version(df: DataFrame, root: str) -> None:
    """Make ``df`` the whole content of the table."""
    df.write.parquet(_path(root, "version", table_versions(df.sparkSession, root)[1]))


def commit_changes(df: DataFrame, root: str, key: str = "review_id") -> None:
    """Add the rows of ``df``, which replace those with the same ``key``. Only now and then all rows are written."""
    spark = df.sparkSession
    df.write.parquet(_path(root, "changes", table_versions(spark, root)[1]))
    if len(_changes(spark, root)[1]) >= CHANGES_PER_VERSION:
        commit_version(current_table(spark, root, key), root)
