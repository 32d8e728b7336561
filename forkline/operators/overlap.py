"""Items whose members overlap most, without listing pairs of items per member.

Items are dealt into blocks. A member's list of items goes once to every block that one of them is in, where the
lists of each item's members are counted together. Where a block has all its lists in one task, only the best ``k``
partners of each item leave it. Lists of larger blocks are spread over several tasks, whose counts are then summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.factorization import dense_ids
from forkline.operators.ranking import top_k_per_group
from forkline.session import materialize_table

# Entries of member lists that one task counts.
TASK_ENTRIES = 2_000_000

_COUNTS = "item int, other int, size long, other_size long, n_common long"


def _expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _count_block(lists: pa.Table, k: int) -> pa.Table:
    """Members that each item of a block shares with any other item; the best ``k`` only if no other task adds to them."""
    block, blocks, tasks = (lists.column(c)[0].as_py() for c in ("block", "blocks", "tasks"))
    column = lists.column("items").combine_chunks()
    entries = column.flatten()
    items, sizes = (entries.field(i).to_numpy(zero_copy_only=False) for i in range(2))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    own = np.flatnonzero(items % blocks == block)
    own = own[np.argsort(items[own], kind="stable")]
    member = np.searchsorted(starts, own, side="right") - 1
    bounds = np.append(np.flatnonzero(np.diff(items[own], prepend=-1)), len(own))
    parts = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        item, size = items[own[first]], sizes[own[first]]
        places = _expand(starts[member[first:last]], lengths[member[first:last]])
        others, where, common = np.unique(items[places], return_index=True, return_counts=True)
        other_sizes = sizes[places][where]
        kept = np.flatnonzero(others != item)
        if tasks == 1:
            similarity = common[kept] / (size + other_sizes[kept] - common[kept])
            kept = kept[np.argsort(-similarity, kind="stable")[:k]]
        parts.append((np.full(len(kept), item), others[kept], np.full(len(kept), size), other_sizes[kept], common[kept]))
    columns = [np.concatenate(c) for c in zip(*parts)]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["item", "other", "size", "other_size", "n_common"])


def most_overlapping(members: DataFrame, member: str, item: str, k: int = 10, task_entries: int = TASK_ENTRIES) -> DataFrame:
    """``item, rank, other, n_common, similarity``: the ``k`` items that share most members with each item.

    Similarity is the number of members of both items divided by that of either. Equal ones are ranked by the other
    item's id. Repeated rows of ``members`` count once, rows without a member or an item not at all.
    """
    pairs = materialize_table(members.select(F.col(member).alias("member"), F.col(item).alias("id")).dropna().distinct(), "members")
    ids = materialize_table(dense_ids(pairs, "id", "item"), "items")
    sizes = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("size")).join(ids, "id")
    blocks = 4 * int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = pairs.join(sizes, "id").groupBy("member").agg(F.collect_list(F.struct("item", "size")).alias("items")).filter(F.size("items") > 1)
    touched = F.array_distinct(F.transform("items", lambda entry: entry["item"] % blocks))
    dealt = materialize_table(lists.select("member", "items", F.explode(touched).alias("block")), "member_lists")
    # One row for each block.
    tasks = dealt.groupBy("block").agg(F.ceil(F.sum(F.size("items")) / task_entries).cast("int").alias("tasks"))
    counted = (dealt.join(F.broadcast(tasks), "block")
               .select("block", "items", "tasks", F.lit(blocks).alias("blocks"), F.pmod(F.xxhash64("member"), "tasks").alias("task"))
               .groupBy("block", "task").applyInArrow(lambda lists: _count_block(lists, k), _COUNTS))
    common = F.sum("n_common")
    summed = counted.groupBy("item", "other").agg(common.alias("n_common"), (
        common / (F.first("size") + F.first("other_size") - common)).alias("similarity"))
    top = top_k_per_group(summed, ["item"], [F.col("similarity").desc(), F.col("other")], k)
    return (top.join(ids.withColumnRenamed("id", "_id"), "item")
            .join(ids.select(F.col("id").alias("_other"), F.col("item").alias("other")), "other")
            .select(F.col("_id").alias("item"), F.col("rank").cast("int"), F.col("_other").alias("other"), "n_common", "similarity"))
