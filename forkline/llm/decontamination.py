"""Documents that hold passages of a benchmark, found by spaced seeds.

Each mask of ``MASKS`` picks some words of a short stretch and ignores the others, so
a passage is still found where words were replaced. The hashes that the masks
give at every word of the documents are joined with those of the benchmark. Each
hit names a document, an item and the distance between their words; at that distance
all words of the item are compared. The overlap counts when at least ``NEEDED``
words out of ``WINDOW`` in a row are equal. The masks leave none out: whichever words
of such a stretch differ, one of them fits somewhere on equal words only.

Words are compared in lower case. Null and empty texts hold no passage. Items with
fewer than ``NEEDED`` words must occur whole and unchanged; those with fewer than
``SHORTEST`` are not looked for, as ordinary texts hold them by chance. Rows that repeat an id are told
apart by their texts; equal rows give one result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.common import free_name, read_documents
from forkline.session import materialize, materialize_table

MASKS = ((0, 2, 3, 6, 7, 8), (0, 1, 2, 7, 9, 10))
NEEDED = 13
WINDOW = 16
SHORTEST = 5
# Finds the start of items with fewer than NEEDED words.
SHORT_MASK = tuple(range(SHORTEST))
# Hashes of a benchmark that fit into every task (16 bytes each, with their places).
BROADCAST_HASHES = 1_000_000


def _seeds(words: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    """``mask``, ``place`` and ``hash`` of all stretches of an array of word hashes."""
    def of(number: int, mask: tuple[int, ...]) -> Column:
        places = F.when(F.size(words) > mask[-1], F.sequence(F.lit(0), F.size(words) - 1 - mask[-1]))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: F.xxhash64(
            F.lit(number), *(F.get(words, i + offset) for offset in mask)))

    return F.array(*(of(number, mask) for number, mask in enumerate(masks)))


def _word_hashes() -> Column:
    words = F.filter(F.split(F.lower("text"), r"[ \t-\r]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _hashed(table: DataFrame, masks: tuple[tuple[int, ...], ...], *keys: str) -> DataFrame:
    """A row for each mask and word of the texts: the keys, ``mask``, ``place`` and ``hash``."""
    hashed = table.select(*keys, _word_hashes().alias("_words"))
    by_mask = hashed.select(*keys, F.posexplode(_seeds(F.col("_words"), masks)).alias("mask", "_hashes"))
    return by_mask.select(*keys, "mask", F.posexplode("_hashes").alias("place", "hash"))


def _equal_words(words: Column, item: Column, distance: Column) -> Column:
    """Places in ``item`` of the words that equal those of the text and belong to a stretch with enough of them."""
    needed = F.least(F.size(item), F.lit(NEEDED))
    equal = F.filter(F.sequence(F.lit(0), F.size(item) - 1), lambda i: F.get(words, i + distance) == F.get(item, i))

    def in_passages(places: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(places) - needed), lambda i: F.get(
            places, i + needed - 1) - F.get(places, i) < WINDOW)
        return F.array_distinct(F.flatten(F.transform(first, lambda i: F.slice(places, i + 1, needed))))

    return F.get(F.transform(F.array(equal), in_passages), F.lit(0))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id``, ``first_word`` in the text and ``n_equal`` words of each overlap."""
    items = benchmark.select("item_id", "text", F.xxhash64("text").alias("_item")).distinct()
    sized = items.withColumn("_long", F.size(_word_hashes()) >= NEEDED)
    is_short = F.col("mask") == len(MASKS)
    seeds = _hashed(sized, (*MASKS, SHORT_MASK), "_item", "_long").filter(
        F.when(is_short, ~F.col("_long") & (F.col("place") == 0)).otherwise(F.col("_long")))
    seeds, seen = materialize(seeds.select("_item", "hash", F.col("mask").alias("_mask"), F.col("place").alias("_place")),
                              F.count(F.lit(1)).alias("n"), F.max("_mask").alias("mask"), name="benchmark_seeds")
    masks = (*MASKS, SHORT_MASK) if seen["mask"] == len(MASKS) else MASKS
    if seen["n"] <= BROADCAST_HASHES:
        seeds = F.broadcast(seeds)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hits = _hashed(texts, masks, "doc_id", "text_hash").join(seeds, "hash").filter(F.col("mask") == F.col("_mask"))
    hits = materialize_table(hits.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("_item", (F.col("place") - F.col("_place")).alias("distance"))).alias("_hits")),
        "benchmark_hits")
    found = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select(
        "doc_id", "text_hash", _word_hashes().alias("_words"), F.explode("_hits").alias("_hit"))
    found = found.join(items.select("item_id", "_item", _word_hashes().alias("_item_words")),
                       F.col("_hit._item") == F.col("_item"))
    equal = _equal_words(F.col("_words"), F.col("_item_words"), F.col("_hit.distance"))
    return found.select("doc_id", "text_hash", "item_id", "_hit.distance", equal.alias("_equal")).filter(
        F.size("_equal") > 0).select("doc_id", "text_hash", "item_id", (F.col("distance") + F.get(
            "_equal", F.lit(0))).alias("first_word"), F.size("_equal").alias("n_equal")).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that overlap the benchmark; all columns stay."""
    match_id, match_hash = free_name(docs, "_id"), free_name(docs, "_hash")
    found = benchmark_overlaps(docs, benchmark).select(
        F.col("doc_id").alias(match_id), F.col("text_hash").alias(match_hash)).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(match_id))
                     & (F.xxhash64("text") == F.col(match_hash)), "left_anti")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document and benchmark item that overlap, with the place and number of equal words."""
    return benchmark_overlaps(read_documents(spark, data_dir), read_benchmark(spark, data_dir)).drop("text_hash")
