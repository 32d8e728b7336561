"""Helpers that several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class WordTable:
    """Ids of words, encoded a block at a time and kept as bytes for later blocks.

    A word is forgotten once some ``limit`` others were met since it last came,
    one over ``longest`` characters at once, so a task holds a bounded table of
    the frequent words.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 1 << 18, longest: int = 64):
        self.encode, self.limit, self.longest = encode, limit, longest
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids_of(self, block: Iterable[list[str]]) -> dict[str, bytes]:
        """A table with all words of the lists in ``block``."""
        words = set().union(*block)
        recent, older = self.recent.get, self.older.get
        table = {word: ids for word in words if (ids := recent(word) or older(word)) is not None}
        new = list(words.difference(table))
        table.update(zip(new, self.encode(new), strict=True))
        self.recent.update(table)
        for word in new:
            if len(word) > self.longest:
                del self.recent[word]
        if len(self.recent) > self.limit:
            self.older, self.recent = self.recent, {}
        return table


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Columns of the ``documents`` table; ``doc_id`` and ``text`` by default."""
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select(*(columns or ("doc_id", "text")))


def free_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def hex_sha256(text) -> F.Column:
    return F.sha2(F.encode(text, "utf-8"), 256)
