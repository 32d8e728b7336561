"""License notices in texts, found by an exact set-similarity join with templates.

A template is a notice; its set are its distinct words. Texts are cut into blocks of twice the template's length, each
half overlapping the next. A block matches when it holds at least ``CONTAINED`` percent of the template's
words, in any order, so notices are found across line ends and with some words changed. Phrases are templates that must
occur word for word.

Words are ordered by the number of documents that hold them, rarest first. A block that matches must hold one of
the template's first few words in that order (prefix filter), so only blocks around those are looked at. They are
passed over if they have too few template words at all (length filter) or from that word on (positional filter).
What is left is compared in full, so no matching block is lost.

Words are runs of digits, letters and characters beyond ASCII, in lower case. Null and empty texts hold no
notice. Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.common import read_documents
from forkline.llm.words import Runs, blocks, term_hashes, term_runs, text_bytes

# So notices of up to ten words must be held whole, version numbers included.
CONTAINED = 90

# Phrases that name a license by themselves.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License Version 2"),
    ("cc-by-nc", "CC BY NC"),
)

# The notices by which well-known licenses are applied to a work.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights "
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl-2", "under the GNU General Public License version 2"),
    ("gpl-3", "under the GNU General Public License version 3"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
            "Software Foundation"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-attribution", "licensed under a Creative Commons Attribution 4.0 International License"),
)

FOUND = "array<struct<label: string, is_phrase: boolean, first_word: bigint, last_word: bigint, share: double>>"
_FOUND_TYPE = pa.struct([("label", pa.string()), ("is_phrase", pa.bool_()), ("first_word", pa.int64()),
                         ("last_word", pa.int64()), ("share", pa.float64())])


@dataclass
class Template:
    """The words of a notice as ranks in the global order, and those a matching block must hold."""

    label: str
    is_phrase: bool
    words: np.ndarray
    needed: int = 0
    ranks: np.ndarray = field(default=None)

    def __post_init__(self):
        self.ranks = np.unique(self.words)
        self.needed = len(self.ranks) if self.is_phrase else -(-CONTAINED * len(self.ranks) // 100)

    @property
    def prefix(self) -> np.ndarray:
        return self.ranks[:len(self.ranks) - self.needed + 1]


class TemplateIndex:
    """Templates with their words in the global order; ``documents`` has the number of documents for word hashes."""

    def __init__(self, phrases: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str]],
                 documents: dict[int, int] | None = None):
        texts = [*((label, True, term_hashes(text)) for label, text in phrases),
                 *((label, False, term_hashes(text)) for label, text in notices)]
        self.hashes = np.unique(np.array([h for *_, hashes in texts for h in hashes], np.uint64))
        count = documents or {}
        rarest_first = sorted(range(len(self.hashes)), key=lambda i: (count.get(int(self.hashes[i]), 0), i))
        self.ranks = np.empty(len(self.hashes), np.int64)
        self.ranks[rarest_first] = np.arange(len(self.hashes))
        self.templates = [Template(label, is_phrase, self.ranks[np.searchsorted(self.hashes, np.array(hashes, np.uint64))])
                          for label, is_phrase, hashes in texts if hashes]

    def known_words(self, words: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Places of template words among ``words``, and their ranks."""
        near = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        places = np.flatnonzero(self.hashes[near] == words.hashes)
        return places, self.ranks[near[places]]

    def scan(self, words: Runs) -> Iterator[tuple[int, Template, int, int, float]]:
        """``(text, template, first word, last word, share)`` of all matches in a block of texts."""
        places, ranks = self.known_words(words)
        by_rank = np.argsort(ranks, kind="stable")
        bounds = np.searchsorted(ranks[by_rank], np.arange(len(self.hashes) + 1))
        at = lambda rank: places[by_rank[bounds[rank]:bounds[rank + 1]]]
        for template in self.templates:
            hits = np.concatenate([at(rank) for rank in template.prefix])
            if not len(hits):
                continue
            matches = self._phrases(template, hits, words, places, ranks) if template.is_phrase else self._blocks(
                template, hits, words, places, ranks)
            for first, last, share in matches:
                text = int(np.searchsorted(words.first, first, "right")) - 1
                start = int(words.first[text])
                yield text, template, first - start, last - start, share

    @staticmethod
    def _phrases(template: Template, hits, words: Runs, places, ranks) -> Iterator[tuple[int, int, float]]:
        length = len(template.words)
        starts = hits - int(template.words.argmin())
        text_ends = words.first[np.searchsorted(words.first, hits, "right")]
        text_starts = words.first[np.searchsorted(words.first, hits, "right") - 1]
        starts = starts[(starts >= text_starts) & (starts + length <= text_ends)]
        for step, rank in enumerate(template.words):
            near = np.minimum(np.searchsorted(places, starts + step), len(places) - 1)
            starts = starts[(places[near] == starts + step) & (ranks[near] == rank)]
        # A phrase may hold its rarest word twice.
        yield from ((start, start + length - 1, 1.0) for start in np.unique(starts).tolist())

    @staticmethod
    def _blocks(template: Template, hits, words: Runs, places, ranks) -> Iterator[tuple[int, int, float]]:
        length = len(template.words)
        text = np.searchsorted(words.first, hits, "right") - 1
        starts = hits - (hits - words.first[text]) % length
        before = starts - length >= words.first[text]
        starts, own = np.unique(np.concatenate((starts, starts[before] - length)), return_index=True)
        ends = np.minimum(starts + 2 * length, words.first[np.concatenate((text, text[before]))[own] + 1])
        low, high = np.searchsorted(places, starts), np.searchsorted(places, ends)
        for k in np.flatnonzero(high - low >= template.needed).tolist():
            held = np.unique(ranks[low[k]:high[k]])
            common = np.searchsorted(held, template.ranks[np.isin(template.ranks[:len(template.prefix)], held).argmax()])
            if len(held) - common < template.needed:
                continue
            share = np.isin(template.ranks, held, assume_unique=True).sum()
            if share >= template.needed:
                yield int(starts[k]), int(ends[k]) - 1, float(share / len(template.ranks))


def _document_counts(docs: DataFrame, index: TemplateIndex, text: str) -> dict[int, int]:
    """The number of documents that hold each word of the templates; at most one row for each such word."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.hashes), np.int64)
        for batch in batches:
            for block in blocks(text_bytes(t.as_py()) for t in batch[0]):
                words = term_runs(block)
                places, ranks = index.known_words(words)
                owner = np.searchsorted(words.first, places, "right") - 1
                total += np.bincount(np.unique(owner * len(total) + ranks) % len(total), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"rank": np.arange(len(total)), "documents": total})

    rows = docs.select(text).mapInArrow(count, "rank long, documents long").groupBy("rank").agg(F.sum("documents").alias("n"))
    hash_of = dict(zip(index.ranks.tolist(), index.hashes.tolist()))
    return {hash_of[row["rank"]]: row["n"] for row in rows.collect()}


def find_licenses(docs: DataFrame, phrases: Iterable[tuple[str, str]] = PHRASES,
                  notices: Iterable[tuple[str, str]] = NOTICES, text: str = "text", out: str = "licenses") -> DataFrame:
    """``docs`` with the struct ``out``: ``n_words`` and ``found``, all phrases and blocks that match a template.

    A column of that name is replaced. ``share`` is the part of the template's words that the block holds.
    """
    phrases, notices = tuple(phrases), tuple(notices)
    index = TemplateIndex(phrases, notices, _document_counts(docs, TemplateIndex(phrases, notices), text))

    @F.arrow_udf(f"struct<n_words: bigint, found: {FOUND}>")
    def scan(texts: pa.Array) -> pa.Array:
        n_words, found = [], []
        for block in blocks(text_bytes(t.as_py()) for t in texts):
            words = term_runs(block)
            matches = [[] for _ in block]
            for number, template, first, last, share in index.scan(words):
                matches[number].append((template.label, template.is_phrase, first, last, share))
            n_words.append(np.diff(words.first))
            found += ([dict(zip(_FOUND_TYPE.names, match)) for match in text] for text in matches)
        counts = pa.array(np.concatenate(n_words) if n_words else [], pa.int64())
        return pa.StructArray.from_arrays([counts, pa.array(found, pa.list_(_FOUND_TYPE))], names=["n_words", "found"])

    return docs.withColumn(out, scan.asNondeterministic()(F.col(text)))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named licenses of each document, and where its phrases stand."""
    found = F.col("licenses.found")
    places = F.filter(found, lambda match: match.is_phrase)
    starts = F.transform(places, lambda match: match.first_word)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses.n_words", F.size(places).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(places).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda match: match.share)), F.lit(0.0)).alias("score"))
