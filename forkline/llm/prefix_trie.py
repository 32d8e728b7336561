"""The tree of openings that conversations share, to encode and cache each shared opening once.

Every distinct sequence of first turns is a node; conversations that start with it are its members. A node
is known by a 128-bit digest: the exclusive or of one digest for each turn and its place. So the digest
of an opening comes from running sums, and that of its parent by taking the last turn out again.

Sums over subtrees are made in shards. Each shard holds whole paths of some conversations and gives their distinct
digests gapless slots by a minimal perfect hash (``NodeTable``). Values are scattered into flat arrays by slot and
added to the parents' slots from the deepest nodes up; the sums of all shards are then added. Each node's own
value is counted in one shard only, that of its smallest member. Paths are cut into bands of turns, so
that one very long conversation is spread out too; what a band adds up is handed to the end of the band above.

Null roles and texts count as empty. Turns without a ``conv_id`` belong to no conversation and are left out. Equal turn
numbers are ordered by role, then by a digest of the text; null comes first. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.llm.words import mix
from forkline.operators.ranking import rank_within
from forkline.session import materialize, materialize_table

BAND = 1 << 16
SHARD_ROWS = 1 << 20
# Ids of members that are joined to one piece of text before hashing.
IDS_PER_PIECE = 1 << 16
# Nodes with more children than this are few enough to be sent to every task.
MANY_CHILDREN = 100_000
SPACES = r"[^\x20\x09-\x0D]+"


class NodeTable:
    """Gapless slots for distinct 128-bit digests, by a minimal perfect hash.

    Each level hashes the keys left over into twice as many places; keys alone in their place stay there.
    A key's slot is the number of taken places before its own. The digests are kept by slot, so that a
    digest from outside the table is told apart.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.taken, level = [], 0
        left_high, left_low = high, low
        while len(left_high):
            places = self._places(left_high, left_low, level, 2 * len(left_high))
            self.taken.append(np.bincount(places, minlength=2 * len(left_high)) == 1)
            alone = self.taken[-1][places]
            left_high, left_low, level = left_high[~alone], left_low[~alone], level + 1
        ends = np.cumsum([0, *map(np.count_nonzero, self.taken)])
        self.ranks = [np.cumsum(taken) - 1 + before for taken, before in zip(self.taken, ends)]
        self.high, self.low = np.zeros(len(high), np.uint64), np.zeros(len(low), np.uint64)
        slots = self._slots(high, low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(high ^ mix(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots = np.full(len(high), -1)
        left = np.arange(len(high))
        for level, (taken, ranks) in enumerate(zip(self.taken, self.ranks)):
            places = self._places(high[left], low[left], level, len(taken))
            found = taken[places]
            slots[left[found]] = ranks[places[found]]
            left = left[~found]
        return slots

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slots of digests; -1 for those that the table does not hold."""
        slots = self._slots(high, low)
        if len(self.high):
            slots[(self.high[slots] != high) | (self.low[slots] != low)] = -1
        return slots


def _subtree_sums(batches: Iterable[pa.RecordBatch], band: int) -> Iterator[pa.RecordBatch]:
    """Sums of ``n_leaves`` and ``saved_tokens`` over the subtrees of one shard's nodes."""
    batches = list(batches)
    if not sum(batch.num_rows for batch in batches):
        return
    table = pa.Table.from_batches(batches)
    high, low, parent_high, parent_low = (table[c].to_numpy().view(np.uint64) for c in ("a", "b", "parent_a", "parent_b"))
    depth = table["depth"].to_numpy()
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    rows = order[new]  # one row for each distinct digest
    nodes = NodeTable(high[rows], low[rows])
    slots = nodes.find(high[rows], low[rows])
    parent = np.full(len(rows), -1)
    level = np.zeros(len(rows), np.int64)
    level[slots] = depth[rows]
    parent[slots] = nodes.find(parent_high[rows], parent_low[rows])
    parent[(level == 0) | ((level > 1) & ((level - 1) % band == 0))] = -1
    sums = np.zeros((len(rows), 2), np.int64)
    owned = np.flatnonzero(table["is_value"].to_numpy(zero_copy_only=False))
    values = np.stack([table["n_leaves"].to_numpy()[owned], table["saved_tokens"].to_numpy()[owned]], axis=1)
    np.add.at(sums, nodes.find(high[owned], low[owned]), values)
    deepest_first = np.argsort(-level, kind="stable")
    for same_depth in np.split(deepest_first, np.flatnonzero(np.diff(level[deepest_first])) + 1):
        inner = same_depth[parent[same_depth] >= 0]
        np.add.at(sums, parent[inner], sums[inner])
    full = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_pydict({"a": nodes.high[full].view(np.int64), "b": nodes.low[full].view(np.int64),
                                      "n_leaves": sums[full, 0], "saved_tokens": sums[full, 1]})


def _hash_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined pieces; rows are sorted by node and piece."""
    node, digest, out = None, None, ([], [], [])

    def close() -> None:
        for column, value in zip(out, (*node, digest.hexdigest())):
            column.append(value)

    for batch in batches:
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                close()
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                                          pa.array(out[2], pa.string())], names=["a", "b", "ends_sha256"])
        out = ([], [], [])
    if node:
        close()
        yield pa.RecordBatch.from_pydict({"a": out[0], "b": out[1], "ends_sha256": out[2]})


def _band_of(depth: str, band: int) -> Column:
    return F.floor(F.greatest(F.col(depth) - 1, F.lit(0)) / band)


def _paths(turns: DataFrame, conversations: DataFrame | None, band: int) -> tuple[DataFrame, dict]:
    """A row for each conversation and opening of it, the empty one included, and what was counted on the way."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(F.lit(0), role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(SPACES)).alias("words"))
    ranked = rank_within(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "a", "b"], "depth", "length")
    ranked = ranked.select("conv_id", F.col("depth").cast("long"), "length", "words", F.xxhash64("depth", "a").alias("turn_a"),
                           F.xxhash64("depth", "b").alias("turn_b")).withColumn("band", _band_of("depth", band))
    ranked, seen = materialize(ranked, F.coalesce(F.max("length"), F.lit(0)).alias("longest"), name="turns")
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    paths = ranked.withColumns({c: F.bit_xor(f"turn_{c}").over(so_far) for c in "ab"})
    if seen["longest"] > band:
        bands = ranked.filter(F.col("length") > band).groupBy("conv_id", "band").agg(
            *(F.bit_xor(f"turn_{c}").alias(f"all_{c}") for c in "ab"))
        before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
        bands = bands.select("conv_id", "band", *(F.bit_xor(f"all_{c}").over(before).alias(f"before_{c}") for c in "ab"))
        paths = paths.join(bands, ["conv_id", "band"], "left").withColumns(
            {c: F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in "ab"})
    paths = paths.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("turn_a")).alias("parent_a"),
                         F.col("b").bitwiseXOR(F.col("turn_b")).alias("parent_b"), "words",
                         (F.col("depth") == F.col("length")).alias("is_end"))

    def roots(ids: DataFrame, is_end: bool) -> DataFrame:
        zero = F.lit(0).cast("long")
        return ids.select("conv_id", zero.alias("depth"), *(zero.alias(c) for c in ("a", "b", "parent_a", "parent_b")),
                          F.lit(0).alias("words"), F.lit(is_end).alias("is_end"))

    started = ranked.filter("depth = 1").select("conv_id")
    paths = paths.unionByName(roots(started, False))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        paths = paths.unionByName(roots(ids.join(started, "conv_id", "left_anti"), True))
    paths, counted = materialize(paths, F.count(F.lit(1)).alias("rows"), name="paths")
    return paths, {**seen, **counted}


def _handed_up(values: DataFrame, paths: DataFrame, band: int) -> DataFrame:
    """What the bands of long conversations add to the last node of the band above."""
    names = ("n_leaves", "saved_tokens")
    below = Window.partitionBy("conv_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, 0)
    sums = values.groupBy("conv_id", _band_of("depth", band).alias("band")).agg(*(F.sum(c).alias(c) for c in names))
    tops = paths.filter((F.col("depth") > 1) & ((F.col("depth") - 1) % band == 0)).select(
        "conv_id", (F.col("depth") - 1).alias("depth"), _band_of("depth", band).alias("band"))
    tops = tops.join(sums, ["conv_id", "band"], "left").select(
        "conv_id", "depth", *(F.sum(F.coalesce(c, F.lit(0))).over(below).alias(c) for c in names))
    keys = paths.select("conv_id", "depth", "a", "b", "parent_a", "parent_b")
    return keys.join(tops, ["conv_id", "depth"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ``conv_id`` that have no turns. Columns: ``conv_id``, the smallest
    member; ``depth``, the number of turns; ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``,
    nodes without children in the subtree; ``saved_tokens``, words that need no second encoding if each node of
    the subtree is encoded once; ``ends_sha256``, a digest of the members that end here. Without
    conversations there are no nodes. Tasks follow at most ``band`` turns of a conversation in a row.
    """
    paths, counts = _paths(turns, conversations, band)
    nodes = materialize_table(paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), *(F.min(c).alias(c) for c in ("depth", "parent_a", "parent_b", "words")),
        F.count(F.lit(1)).alias("n_convs"), F.count_if("is_end").alias("n_ends")), "nodes")
    keys = ["conv_id", "depth", "a", "b", "parent_a", "parent_b"]
    values = nodes.select(*keys, (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    if counts["longest"] > band:
        values = values.unionByName(_handed_up(values, paths, band))
    nothing = F.lit(0).cast("long")
    rows = paths.select(*keys, nothing.alias("n_leaves"), nothing.alias("saved_tokens"), F.lit(False).alias("is_value"))
    rows = rows.unionByName(values.withColumn("is_value", F.lit(True)))
    spark = turns.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * counts["rows"] // SHARD_ROWS + 1)
    sums = (rows.repartition(shards, "conv_id", _band_of("depth", band))
            .mapInArrow(lambda shard: _subtree_sums(shard, band), "a long, b long, n_leaves long, saved_tokens long"))

    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = paths.filter("is_end").groupBy("a", "b", piece.alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
            .mapInArrow(_hash_pieces, "a long, b long, ends_sha256 string"))
    children = nodes.filter("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parts = nodes
    for part in (sums, ends, children):
        parts = parts.unionByName(part, allowMissingColumns=True)
    found = materialize_table(parts.groupBy("a", "b").agg(
        *(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_a", "parent_b", "n_convs", "ends_sha256")),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))), "nodes")
    return _with_parents(found).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``. Parents of very many nodes go to every task; there is at most one for each
    ``MANY_CHILDREN`` nodes."""
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), "n_children",
                           F.col("conv_id").alias("parent_conv_id"))
    many = F.col("n_children") > MANY_CHILDREN
    on = ["parent_a", "parent_b"]
    inner = nodes.filter("depth > 0")
    hot = parents.filter(many).drop("n_children")
    rest = inner.join(F.broadcast(hot), on, "left_anti").join(parents.filter(~many).drop("n_children"), on)
    root = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return root.unionByName(rest).unionByName(inner.join(F.broadcast(hot), on))
