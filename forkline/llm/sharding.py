"""Shards of equal size from a consistent-hash ring with bounded loads.

The ring has ``CELLS`` cells. Each document falls into one by a hash of its id,
each shard owns the cells up to its ``POINTS`` virtual nodes. No shard takes more
than its share of all rows, so counts differ by one at most: rows that find
their shard full go on clockwise to the next one with room. Most rows stay where
the ring puts them, also when the table or the number of shards changes a little.

Only the number of rows in each cell reaches the driver, at most ``CELLS`` numbers
whatever the size of the table. It lays out which ranks of a cell go to which
shard; the rows are ranked within their cells by the cluster.

Null texts have no bytes. Rows with a null ``doc_id`` are placed by a checksum of
their text. Repeated rows are placed one by one.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.llm.common import read_documents

SHARDS = 24
CELLS = 1 << 16
POINTS = 128
ROW_BYTES = 8


def ring(shards: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of all virtual nodes in clockwise order."""
    def cell(shard: int, point: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "little") % CELLS

    return sorted((cell(shard, point), shard) for shard in range(shards) for point in range(POINTS))


def lay_out(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first rank, last rank, shard, first slot)`` for all rows, given the rows in each cell."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    nodes = ring(shards)
    plan, waiting = [], []

    def place(cell: int, rank: int, end: int, shard: int) -> int:
        taken = min(end - rank, room[shard] - used[shard])
        if taken:
            plan.append((cell, rank, rank + taken - 1, shard, used[shard]))
            used[shard] += taken
        return rank + taken

    for cell in sorted(counts):
        owner = nodes[bisect_left(nodes, (cell, -1)) % len(nodes)][1]
        rank = place(cell, 0, counts[cell], owner)
        if rank < counts[cell]:
            waiting.append((cell, rank))
    nodes = [node for node in nodes if used[node[1]] < room[node[1]]]
    for cell, rank in waiting:
        while rank < counts[cell]:
            shard = nodes[bisect_left(nodes, (cell, -1)) % len(nodes)][1]
            rank = place(cell, rank, counts[cell], shard)
            if used[shard] == room[shard]:
                nodes = [node for node in nodes if node[1] != shard]
    return plan


def text_size(text: Column) -> Column:
    """Bytes of a stored row: its text in UTF-8 and a fixed part."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard."""
    rows = docs.select("doc_id", text_size(F.col("text")).alias("size"),
                       F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"))
    rows = rows.withColumn("_spot", F.xxhash64(F.coalesce("doc_id", "text_crc32")))
    rows = rows.withColumn("_cell", F.shiftrightunsigned("_spot", 48).cast("int"))
    keys = docs.select(F.xxhash64(F.coalesce("doc_id", F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8"))))
                       .alias("_spot"))
    counts = keys.groupBy(F.shiftrightunsigned("_spot", 48).cast("int").alias("cell")).count()
    plan = docs.sparkSession.createDataFrame(
        lay_out({row["cell"]: row["count"] for row in counts.collect()}, shards),
        "_cell int, _first long, _last long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_spot", "doc_id", "text_crc32")) - 1
    ranked = rows.withColumn("_rank", rank)
    # The plan has a row for each cell and for each time that a cell goes on to another shard.
    placed = ranked.join(F.broadcast(plan), (ranked["_cell"] == plan["_cell"])
                         & F.col("_rank").between(F.col("_first"), F.col("_last")))
    return placed.select("doc_id", "size", "text_crc32", "shard",
                         (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    return assign_shards(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
