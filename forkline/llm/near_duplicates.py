"""Near-duplicate documents by SetSketch registers and exact confirmation.

A document is the set of its distinct runs of ``size`` lower-cased words; with
fewer words, the whole sequence is one run. Two documents are linked when their
sets share at least ``percent`` percent of their union, and linked documents,
directly or through others, form a class.

1. Documents with equal sets are joined at once; each distinct set goes on once.
2. A sketch holds the smallest exponential hash of the set in each of some
   hundred registers, rounded down on an exponential scale. Equal registers in
   one band of a few bring sets together; the number of bands is such that a
   pair at the threshold is missed once in a million.
3. Sets that bands connect form a cluster, which is dealt out in blocks of
   bounded size. Within each pair of blocks, sets that are not connected yet are
   compared: first by the likelihood of their joint registers, which rules out
   pairs far below the threshold, then on their full sets.

No step lists all pairs of a group: blocks return links of a spanning forest.

Null and empty texts have no runs and are linked with nothing. Documents are told
apart by their sets, so repeated rows and ids are allowed: they get the same
class, named by its smallest ``doc_id``; a class without any id has a null name.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.common import free_name, read_documents
from forkline.llm.components import component_roots
from forkline.llm.words import blocks, mix, shingle_set, text_bytes, word_runs
from forkline.session import materialize, materialize_table

SIZE = 5
PERCENT = 80
MISSED = 1e-6
BLOCK_SHINGLES = 1 << 19

BASE = 1.02
RATE = 20.0
# A pair is ruled out when the registers are so many times e less likely at the
# threshold than at the best estimate: less than one in a hundred million.
RULED_OUT = 18.0


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and registers in each, for a threshold in percent."""
    similarity = percent / 100
    rows = max(1, int(math.log(0.32) / math.log(similarity))) if similarity < 1 else 1
    return math.ceil(math.log(MISSED) / math.log(max(1 - similarity ** rows, 1e-9))), rows


class SetSketch:
    """Registers of sets of 64-bit hashes."""

    def __init__(self, registers: int):
        rng = np.random.default_rng(77)
        self.factors = rng.integers(0, 1 << 63, registers, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = rng.integers(0, 1 << 64, registers, dtype=np.uint64)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), ~np.uint64(0))
        for start in range(0, len(shingles), 512):
            part = shingles[start:start + 512, None] * self.factors
            part += self.offsets
            np.minimum(least, part.min(0), out=least)
        return least

    def registers(self, minima: np.ndarray) -> np.ndarray:
        smallest = -np.log1p(-(minima.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
        return np.clip(np.floor(1 - np.log(smallest) / math.log(BASE)), 0, 65535).astype(np.uint16)


def _greater(x: np.ndarray) -> np.ndarray:
    """Chance that a register of one set exceeds the other's, ``x`` being its own share of the union."""
    return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / math.log(BASE)


def may_reach(one: np.ndarray, size_one: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which of ``others`` may be as similar to ``one`` as asked, by the joint likelihood of the registers."""
    above, below = (one > others).sum(1)[:, None], (one < others).sum(1)[:, None]
    equal = len(one) - above - below
    share = (size_one / (size_one + sizes))[:, None]
    most = (np.minimum(size_one, sizes) / np.maximum(size_one, sizes))[:, None]
    grid = np.hstack((np.linspace(0, 1, 21) * most, np.minimum(similarity, most)))
    up, down = _greater(share - (1 - share) * grid), _greater(1 - share - share * grid)
    likely = above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    reached = np.where(grid >= np.minimum(similarity, most) - 1e-9, likely, -np.inf).max(1)
    return (reached >= likely.max(1) - RULED_OUT) & (most[:, 0] >= similarity - 1e-9)


def linked_pairs(keys: list[bytes], sets: list[np.ndarray], registers: np.ndarray, percent: int,
                 side: np.ndarray | None = None) -> list[tuple]:
    """Links of a spanning forest over all pairs of sets that share ``percent`` percent of their union.

    With ``side``, only pairs of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    coded = np.split(codes, ends[:-1])
    group, links = np.arange(len(sets)), []
    marked = np.zeros(int(codes.max()) + 1, bool)
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(group[rest] != group[i]) & (True if side is None else side[rest] != side[i])]
        if len(rest):
            rest = rest[may_reach(registers[i], sizes[i], registers[rest], sizes[rest], percent / 100)]
        if not len(rest):
            continue
        marked[coded[i]] = True
        starts = np.cumsum(sizes[rest]) - sizes[rest]
        common = np.add.reduceat(marked[np.concatenate([coded[j] for j in rest])], starts, dtype=np.int64)
        marked[coded[i]] = False
        for j in rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]:
            if group[j] != group[i]:
                links.append((keys[i], keys[j]))
                group[group == group[j]] = group[i]
    return links


def set_key(shingles: np.ndarray) -> bytes | None:
    """A digest of a set; null for the empty one."""
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The set of each text."""
    for block in blocks(text_bytes(t.as_py()) for t in texts):
        words = word_runs(block)
        for first, last in zip(words.first[:-1], words.first[1:]):
            yield shingle_set(words.hashes[first:last], size)


def with_set_keys(docs: DataFrame, size: int, text: str = "text", key: str = "set_key") -> DataFrame:
    """``docs`` with a digest of each text's set."""

    @F.arrow_udf("binary")
    def build(texts: pa.Array) -> pa.Array:
        return pa.array(map(set_key, shingle_sets(texts, size)), pa.binary())

    return docs.withColumn(key, build(F.col(text)))


def with_sets(docs: DataFrame, size: int, percent: int, sketch: bool, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``set``: its size and key, its registers, and its bands or else the set itself."""
    bands, rows = band_shape(percent)
    kind = f"n: bigint, key: binary, registers: binary, {'bands: array<bigint>' if sketch else 'shingles: binary'}"

    @F.arrow_udf(f"struct<{kind}>")
    def build(texts: pa.Array) -> pa.Array:
        sketcher = SetSketch(bands * rows)
        sizes, keys, more, minima = [], [], [], []
        for shingles in shingle_sets(texts, size):
            sizes.append(len(shingles))
            keys.append(set_key(shingles))
            minima.append(sketcher.minima(shingles))
            more.append(None if sketch else shingles.tobytes())
        registers = sketcher.registers(np.array(minima).reshape(-1, bands * rows))
        columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                   pa.array([r.tobytes() for r in registers], pa.binary())]
        if sketch:
            parts = registers.reshape(-1, bands, rows).astype(np.uint64)
            found = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
            for k in range(rows):
                found = mix(found * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
            columns.append(pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * bands, pa.int32()),
                                                    pa.array(found.ravel().view(np.int64))))
        else:
            columns.append(pa.array(more, pa.binary()))
        return pa.StructArray.from_arrays(columns, ["n", "key", "registers", "bands" if sketch else "shingles"])

    # Called non-deterministic, it is not run a second time for filters on the set.
    return docs.withColumn("set", build.asNondeterministic()(F.col(text)))


def _confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between sets of the same cluster.

    ``clusters`` has ``key``, ``first_id``, ``n`` and ``cluster``. A cluster of
    many shingles is dealt out in blocks, each compared with itself and with
    every other; small clusters share a task.
    """
    totals = clusters.groupBy("cluster").agg(F.sum("n").alias("total"))
    totals, seen = materialize(totals, F.sum("total").alias("all"), name="clusters")
    units = max(1, (seen["all"] or 0) // BLOCK_SHINGLES * 2)
    members = clusters.join(totals, "cluster").select(
        "key", "cluster", F.col("first_id").alias("_id"),
        F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    texts = docs.select("doc_id", "text").join(members, F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = with_sets(texts, size, percent, sketch=False).filter("set.key = key")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("one"), F.greatest(own, other).alias("two")))
    dealt = sets.select("cluster", "key", "set.registers", "set.shingles", "blocks", own.alias("own"), F.explode(pairs).alias("pair"))
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(units))).otherwise(
        F.xxhash64("cluster", "pair"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for (_, one, two), part in rows.groupby(["cluster", "one", "two"]):
            part = part.drop_duplicates("key")
            if len(part) > 1:
                links += linked_pairs(part["key"].tolist(), [np.frombuffer(s, np.uint64) for s in part["shingles"]],
                                      np.stack([np.frombuffer(r, np.uint16) for r in part["registers"]]), percent,
                                      part["own"].to_numpy() if one != two else None)
        return pd.DataFrame(links, columns=["a", "b"])

    return dealt.select(unit.alias("unit"), "cluster", "pair.one", "pair.two", "own", "key", "registers",
                        "shingles").groupBy("unit").applyInPandas(link, "a binary, b binary")


def near_duplicate_classes(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``set_key`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` of the class, ``set_key`` a
    digest of the set (null without words) and ``class_key`` the smallest one of
    the class.
    """
    rows = materialize_table(with_sets(docs.select("doc_id", "text"), size, percent, sketch=True)
                             .select("doc_id", "set.n", "set.key", "set.bands"), "sketches")
    distinct = materialize_table(rows.filter("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("bands").alias("bands")), "sets")
    banded = distinct.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("b"), F.max("key").alias("_last")).filter("b < _last")
    near = component_roots(banded.join(shared.select("band", "b"), "band").select(F.col("key").alias("a"), "b"))
    clusters = distinct.select("key", "first_id", "n").join(
        near.select(F.col("node").alias("key"), F.col("root").alias("cluster")), "key")
    classes = component_roots(_confirmed_links(docs, clusters, size, percent))
    named = distinct.select("key", "first_id").join(
        classes.select(F.col("node").alias("key"), "root"), "key", "left").select(
        "key", "first_id", F.coalesce("root", "key").alias("class_key"))
    names = named.groupBy("class_key").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "class_key").select("key", "class_key", "component_id")
    return rows.select("doc_id", "n", "key").join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("key").alias("set_key"), "class_key",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest ``doc_id``; all columns stay.

    Texts without words are in no class and stay. Of rows of a class that repeat
    the smallest id, and of equal rows without words, one stays.
    """
    classes = near_duplicate_classes(docs, size, percent)
    kept = classes.filter(F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("set_key").isNotNull())
    key, first, same = (free_name(docs, name) for name in ("_key", "_first", "_row"))
    kept = kept.groupBy("class_key").agg(F.min(F.struct("set_key", "doc_id")).alias(first)).select(first)
    keyed = with_set_keys(docs, size, key=key)
    found = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col(f"{first}.doc_id"))
                       & (F.col(key) == F.col(f"{first}.set_key")), "left")
    found = found.filter(F.col(key).isNull() | F.col(first).isNotNull())
    # As JSON, columns of any type can be compared.
    row = F.coalesce(key, F.xxhash64(F.to_json(F.struct(*docs.columns))).cast("string").cast("binary"))
    return found.withColumn(same, row).dropDuplicates([same]).select(*docs.columns)


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document by runs of three words and a similarity of 85 percent."""
    classes = near_duplicate_classes(read_documents(spark, data_dir), size=3, percent=85)
    return classes.select("doc_id", "n_shingles", "component_id",
                          F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
