"""The best documents for each item of a query set, by a search turned round.

The items are indexed, not the documents: the index lists for each term the items that hold it, and goes to every
task. Documents stream through it once. Each one's term counts are added up to a score for every item
that shares a term, and each item keeps a heap of its best documents. The heaps of all tasks are then merged. So no
pair of document and item leaves a task unless it is among the best there.

Terms are runs of digits, letters and characters beyond ASCII, with A to Z in lower case. Scores follow BM25 in
whole numbers, so they do not depend on the order of additions. Query sets of any size are searched in blocks
of at most ``BLOCK_TERMS`` terms.

Null and empty texts hold no terms, are found by nothing and find nothing. Equal scores are ordered by ``doc_id``, null
last. Rows of documents that repeat are ranked one by one; equal items are searched once.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forkline.llm.common import read_documents
from forkline.llm.words import blocks, term_hashes, term_runs, text_bytes
from forkline.operators.ranking import top_k_per_group
from forkline.session import materialize

TOP = 10
BLOCK_TERMS = 1 << 18
# Additions to scores, and scores held, at a time.
STEP = 1 << 20
UNIT = 1_000_000_000


class ItemIndex:
    """For each term of a block of items, the items that hold it, once for each time."""

    def __init__(self, terms_of_items: list[list[int]]):
        items = np.repeat(np.arange(len(terms_of_items)), [len(terms) for terms in terms_of_items])
        hashes = np.array([h for terms in terms_of_items for h in terms], np.uint64)
        self.terms, term_of = np.unique(hashes, return_inverse=True)
        self.items = items[np.argsort(term_of, kind="stable")]
        self.sizes = np.bincount(term_of, minlength=len(self.terms))
        self.first = np.cumsum(self.sizes) - self.sizes
        self.n_items = len(terms_of_items)


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[Row], ItemIndex]]:
    """The items with terms, in blocks that fit into a task."""
    rows, terms = [], []
    for row in items.distinct().toLocalIterator():
        found = term_hashes(row["text"])
        if rows and sum(map(len, terms)) + len(found) > BLOCK_TERMS:
            yield rows, ItemIndex(terms)
            rows, terms = [], []
        if found:
            rows.append(row)
            terms.append(found)
    if rows:
        yield rows, ItemIndex(terms)


def _term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """``doc_id``, ``n_terms`` of the text, and the numbers and counts of those that the index holds."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(text_bytes(t.as_py()) for t in batch["text"]):
                words = term_runs(block)
                near = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
                places = np.flatnonzero(index.terms[near] == words.hashes)
                owner = np.searchsorted(words.first, places, "right") - 1
                pairs, counts = np.unique(owner * len(index.terms) + near[places], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(block) + 1) * len(index.terms)).astype(np.int32)
                lists = (pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32)))
                         for values in (pairs % len(index.terms), counts))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(block)), pa.array(np.diff(words.first)), *lists],
                                                 names=["doc_id", "n_terms", "terms", "counts"])
                done += len(block)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _best(counts: DataFrame, index: ItemIndex, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score`` of the ``top`` documents of each item in every task."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple]] = [[] for _ in range(index.n_items)]
        least = np.ones(index.n_items, np.int64)
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            length = 25 + 75 * batch["n_terms"].to_numpy() * n_docs // n_terms
            terms, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
            gain = weights[terms] * (UNIT * count // (1000 * count + 8 * length[owner]))
            work = np.cumsum(index.n_items + np.bincount(owner, index.sizes[terms], len(ids)).astype(np.int64))
            for docs in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(work // STEP)) + 1):
                low, high = np.searchsorted(owner, (docs[0], docs[-1] + 1))
                sizes = index.sizes[terms[low:high]]
                pair = np.repeat(np.arange(low, high), sizes)
                step = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                items = index.items[index.first[terms[pair]] + step]
                scores = np.zeros((len(docs), index.n_items), np.int64)
                np.add.at(scores.reshape(-1), (owner[pair] - docs[0]) * index.n_items + items, gain[pair])
                doc, item = np.nonzero(scores >= least)
                for d, i, score in zip(doc.tolist(), item.tolist(), scores[doc, item].tolist()):
                    doc_id = ids[docs[0] + d]
                    entry = (score, doc_id is not None, -(doc_id or 0))
                    if len(heaps[i]) < top:
                        heappush(heaps[i], entry)
                    else:
                        heappushpop(heaps[i], entry)
                least = np.array([heap[0][0] if len(heap) == top else 1 for heap in heaps])
        rows = [(i, -minus if known else None, score) for i, heap in enumerate(heaps) for score, known, minus in heap]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.int64()) for k in range(3)],
                                         names=["item", "doc_id", "score"])

    return counts.filter(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents (``doc_id``, ``text``) for each item
    (``item_id``, ``text``)."""
    spark = docs.sparkSession
    items = items.select("item_id", "text")
    key = items.schema["item_id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")]
    for rows, index in _item_blocks(items):
        counts, total = materialize(_term_counts(docs, index), F.count_if(F.col("n_terms") > 0).alias("docs"),
                                    F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms"), name="term_counts")
        if not total["docs"]:
            break
        # One row for each term of the index.
        holding = np.zeros(len(index.terms), np.int64)
        for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for n in holding.tolist()])
        best = top_k_per_group(_best(counts, index, weights, total["docs"], total["terms"], top), ["item"],
                               [F.desc("score"), F.col("doc_id").asc_nulls_last()], top)
        names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(rows)], f"item long, item_id {key}")
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each item of the benchmark."""
    return search_documents(read_documents(spark, data_dir), spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
