"""Skew-proof ranking.

An unpartitioned window runs in one task, and a window partitioned by a
key puts the whole of a hot key (one user, one business) into one task.
Both break at scale. The helpers here rank by range-partitioning on the
full sort key instead: Spark samples the key to pick partition bounds, so a
hot key is spread across many partitions, each partition is sorted on its
own, and only one small row per partition comes back to the driver to turn
local positions into global ones.

The sort key must be unique (add an id column as the last key). The
placement is written once to the shared work folder, so every later use
sees the same positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.session import materialize_table

# Groups larger than this are ranked across many tasks instead of by a
# window that would sort the whole group in one task.
HOT_GROUP_ROWS = 1_000_000

# monotonically_increasing_id() puts the partition index above bit 33 and
# the row position inside the partition below it.
_POSITION_BITS = 33


def range_partitions(df: DataFrame, bytes_per_partition: int = 128 * 1024 * 1024) -> int:
    """Partitions for a range shuffle of ``df``: one per ``bytes_per_partition`` of
    the tables it reads and at least the session's shuffle parallelism. (The
    estimate of a whole plan multiplies the sizes of joined tables.) Nothing is executed; an unknown estimate
    (for example of a checkpointed plan) falls back to the shuffle parallelism.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unknown = int(spark.conf.get("spark.sql.defaultSizeInBytes", str(2 ** 63 - 1)))
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    except Exception:
        return base
    if size >= unknown:
        return base
    return max(base, size // bytes_per_partition + 1)


def _order_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order: list[str | Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in ``order``.

    ``order`` must be unique over the rows.
    """
    n = num_partitions or range_partitions(df)
    cols = _order_columns(order)
    # Range bounds come from a sample whose rows depend on shuffle fetch
    # order, so the placement is materialised once; both uses below (and any
    # recomputation after a lost executor) then see the same partitions.
    placed = materialize_table(df.repartitionByRange(n, *cols)
                         .sortWithinPartitions(*cols)
                         .withColumn("_gr_pid", F.spark_partition_id())
                         .withColumn("_gr_pos", F.monotonically_increasing_id()
                                     .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    # Rows per range partition, turned into each partition's first global
    # position. The table has one row per partition, a bound that does not
    # grow with the data, so it is broadcast.
    counts = placed.groupBy("_gr_pid").agg(F.count(F.lit(1)).alias("_gr_c"))
    before = Window.orderBy("_gr_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_gr_pid", F.coalesce(F.sum("_gr_c").over(before), F.lit(0)).alias("_gr_off"))
    ranked = placed.join(F.broadcast(offsets), "_gr_pid")
    return ranked.withColumn(rank_col, F.col("_gr_off") + F.col("_gr_pos") + 1).drop("_gr_pid", "_gr_pos", "_gr_off")


def _rank_by_range(df: DataFrame, keys: list[str], order: list[str | Column], rank_col: str,
                   count_col: str, num_partitions: int | None) -> DataFrame:
    ranked = global_rank(df, [*keys, *order], "_g", num_partitions)
    first = ranked.groupBy(*keys).agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias(count_col))
    out = ranked.join(first, keys).withColumn(rank_col, F.col("_g") - F.col("_first") + 1)
    return out.drop("_g", "_first")


def rank_within(df: DataFrame, keys: list[str], order: list[str | Column],
                rank_col: str = "rn", count_col: str | None = "n",
                max_group_rows: int = HOT_GROUP_ROWS, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based rank inside each ``keys`` group by ``order``).

    With ``count_col`` the group's row count is added too. ``keys + order``
    must be unique. Group sizes come first from a grouped count (combined
    map-side). Groups of at most ``max_group_rows`` rows are ranked by an
    ordinary window, which sorts each group inside one task; larger groups,
    if any, are ranked by the range-partitioned global rank, which spreads
    them over many tasks.
    """
    n_col = count_col or "_n"
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.filter(F.col("_size") > max_group_rows).select(*keys)
    w = Window.partitionBy(*keys).orderBy(*_order_columns(order))

    def by_window(rows: DataFrame) -> DataFrame:
        return (rows.withColumn(rank_col, F.row_number().over(w))
                .withColumn(n_col, F.count(F.lit(1)).over(Window.partitionBy(*keys))))

    if hot.isEmpty():
        out = by_window(df)
    else:
        # Every hot key holds more than ``max_group_rows`` rows, so there are
        # at most rows / max_group_rows of them: a proven bound for broadcast.
        hot = F.broadcast(materialize_table(hot))
        cold_rows = df.join(hot, keys, "left_anti")
        hot_rows = df.join(hot, keys, "left_semi")
        out = by_window(cold_rows).unionByName(
            _rank_by_range(hot_rows, keys, order, rank_col, n_col, num_partitions))
    out = out.withColumn(n_col, F.col(n_col).cast("long"))
    return out if count_col else out.drop(n_col)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int | Column,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered from 1.

    Meant for inputs already cut to a few rows per group (partial top-k per
    block), where a plain window is cheap; with a literal ``k`` Spark adds a
    map-side group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    kcol = F.lit(k) if isinstance(k, int) else k
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= kcol)
