"""Token ids in ORC files, ready for readers that work stripe by stripe.

Each row holds a document's id and its token ids, an end id last. Rows are
written in ascending order of ``doc_id``, so every stripe covers a narrow range
of ids; row indexes and a Bloom filter on ``doc_id`` let a reader skip stripes
that cannot hold a wanted document. ORC stores the ids run-length encoded at
their own bit width.

Null texts are encoded as empty ones, which hold the end id alone. Rows with a
null ``doc_id`` come first; rows that share a ``doc_id`` lie side by side.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from forkline.llm import byte_bpe
from forkline.llm.common import read_documents, tokenizer_file
from forkline.session import materialize_table, work_path

END_ID = 0
STRIPE_BYTES = 16 << 20
ROW_INDEX_STRIDE = 1000


def token_ids(text: Column, tokenizer: str, end_id: int = END_ID) -> Column:
    """Ids of a text column by the tokenizer file ``tokenizer``, ``end_id`` last."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        end = np.array([end_id], np.uint32)
        parts, ends = [], [0]
        for ids in byte_bpe.codec(tokenizer).encode(t.as_py() or "" for t in texts):
            parts += [ids, end]
            ends.append(ends[-1] + len(ids) + 1)
        values = np.concatenate([*parts, end[:0]]).view(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return encode(text)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write ``doc_id`` and ``ids`` of all documents to a new folder of ORC files, in order of ``doc_id``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.select("doc_id", token_ids(F.col("text"), tokenizer, end_id).alias("ids")).write
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.create.index", "true")
     .option("orc.row.index.stride", ROW_INDEX_STRIDE).option("orc.bloom.filter.columns", "doc_id")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of a folder of token files; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id bigint, ids array<int>").orc(path)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian 32-bit integers."""
    values = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
    ends = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Place of each document in the concatenation of all files: ``start``, ``n_tokens`` and a checksum.

    Files are in order of ``doc_id``, so a running sum within each file on top
    of the total of earlier files gives every start without a global sort.
    """
    rows = materialize_table(read_token_files(spark, path).select(
        "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.size("ids").cast("long").alias("n_tokens"),
        ids_crc32("ids").alias("ids_crc32")), "token_counts")
    before = F.sum("total").over(Window.orderBy(F.asc_nulls_first("first_id"), "file")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first_id"))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("block", "row")
                                     .rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(files, "file").select(
        "doc_id", (F.col("before") + F.coalesce(earlier, F.lit(0))).alias("start"), "n_tokens", "ids_crc32")


def export_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents and return what the files hold of each."""
    path = work_path(spark, "token_files")
    write_token_files(read_documents(spark, data_dir), path, tokenizer_file(byte_bpe.MODEL, tokenizer_dir))
    return token_offsets(spark, path)
