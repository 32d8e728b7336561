"""Shared openings, license notices and ranked search against direct computation, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from forkline.llm import license_scan, prefix_trie, ranked_search
from forkline.llm.words import term_runs, text_bytes

RNG = random.Random(5)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str | None) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(_lower(text))


# Made-up chat turns, with nulls, ties, repeated rows, a turnless and a very long conversation.
# Whoever speaks twice at one turn says the same thing.
SAID = {"user": "hi", "bot": "two words", None: None}
TURNS = [(c, RNG.choice([None, 0, 1, 2, 3]), role, SAID[role], "x")
         for c in range(60) for role in RNG.choices(list(SAID), k=RNG.randrange(1, 5))]
TURNS += [(c, t, "user", f"line {t if c < 73 else -t}", "x") for c in (70, 71, 72, 73) for t in range(12 + c % 3)] + TURNS[:5]
TURNS += [(None, 0, "user", "no conversation", "x")]
TURNLESS = [(900,), (5,), (None,), (900,)]


def _nodes() -> list[tuple]:
    members = defaultdict(list)
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in TURNS:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, rows in sorted({**turns, 900: []}.items()):
        path = [row[2:] for row in sorted(rows)]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append((conv_id, depth == len(path)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * words
    return sorted((ids[0][0], len(node), members[node[:-1]][0][0] if node else -1, len(ids), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(str(i) for i, end in ids if end).encode()).hexdigest())
                  for node, ids in members.items())


@pytest.mark.parametrize("band, many, piece", [(1 << 16, 100_000, 1 << 16), (3, 2, 4)])
def test_prefix_nodes_equal_a_plain_tree(spark, monkeypatch, band, many, piece):
    monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", many)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", piece)
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, a string")
    nodes = prefix_trie.prefix_nodes(turns, spark.createDataFrame(TURNLESS, "conv_id long"), band).collect()
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in nodes) == _nodes()
    assert prefix_trie.prefix_nodes(turns.filter("false")).count() == 0


def test_slots_are_gapless_and_know_strangers():
    keys = np.random.default_rng(3).integers(0, 1 << 63, (2, 5000), dtype=np.uint64)
    keys[0, :2500] = keys[0, 2500:]  # told apart by the second half alone
    table = prefix_trie.NodeTable(*keys)
    assert sorted(table.find(*keys)) == list(range(5000))
    assert (table.find(keys[0], keys[1] + np.uint64(1)) == -1).all()
    assert not len(prefix_trie.NodeTable(keys[0, :0], keys[1, :0]).find(keys[0, :0], keys[1, :0]))


MIT = dict(license_scan.NOTICES)["mit"]
TEXTS = [None, "", "no license", "Under the\nMIT-license; under the MIT license!", f"{'word ' * 500}{MIT}{' word' * 40}",
         MIT.replace(" ", "\n"), MIT.replace("free of charge", "gratis").upper(), " ".join(MIT.split()[:20]),
         "Licensed under the GNU General Public License, version 3.", "GNU GENERAL public license under the version 2",
         "cc by nc cc by nc", "the license is under review, version 3 of the general rules", "漢字 CC BY-NC 4.0 é", "cc by\x00nc"]


def _blocks_by_comparison(text: str | None) -> set[tuple]:
    """Each block of each notice's size, compared with the notice in full."""
    words, found = _terms(text), set()
    for label, notice in license_scan.NOTICES:
        size, wanted = len(_terms(notice)), set(_terms(notice))
        for start in range(0, len(words), size):
            held = len(wanted & set(words[start:start + 2 * size]))
            if 100 * held >= license_scan.CONTAINED * len(wanted):
                found.add((label, start, min(start + 2 * size, len(words)) - 1, held / len(wanted)))
    for label, phrase in license_scan.PHRASES:
        size = len(_terms(phrase))
        found |= {(label, n, n + size - 1, 1.0) for n in range(len(words)) if words[n:n + size] == _terms(phrase)}
    return found


def test_license_blocks_equal_a_comparison_of_all_blocks(spark):
    vocabulary = _terms(MIT)
    mixed = [" ".join(RNG.choice(vocabulary) for _ in range(RNG.randrange(400))) for _ in range(40)]
    rows = [(n, text, 0) for n, text in enumerate(TEXTS + mixed)] + [(3, TEXTS[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses int").repartition(3)
    found = license_scan.find_licenses(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.licenses.n_words == len(_terms(row.text))
        assert {(m.label, m.first_word, m.last_word, m.share) for m in row.licenses.found} == _blocks_by_comparison(row.text)
    labels = {row.doc_id: {m.label for m in row.licenses.found} for row in found}
    assert [labels[n] for n in (2, 3, 4, 5, 6, 7, 8, 9, 11)] == [
        set(), {"mit"}, {"mit"}, {"mit"}, {"mit"}, set(), {"gpl-3"}, {"gpl-2"}, set()]
    assert license_scan.find_licenses(docs.filter("false")).count() == 0


def test_terms_are_those_of_the_pattern():
    texts = [*TEXTS, "".join(map(chr, range(1, 400)))]
    assert np.diff(term_runs([text_bytes(text) for text in texts]).first).tolist() == [len(_terms(text)) for text in texts]


@pytest.mark.parametrize("block_terms, step", [(1 << 18, 1 << 20), (12, 7)])
def test_ranked_search_equals_scoring_all_pairs(spark, monkeypatch, block_terms, step):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    words = ["the", "The", "river", "stone", "é", "漢字", "x1", "wall", "of", "7"]
    texts = [" ".join(RNG.choices(words, range(10, 0, -1), k=RNG.randrange(40))) for _ in range(120)]
    rows = [*enumerate(texts), (None, texts[0]), (500, None), (501, " ,;"), (502, texts[3]), (503, texts[3]), (503, texts[3])]
    items = [(1, "the river stone"), (2, "the the 漢字 wall"), (3, None), (4, "unknown"), (1, "the river stone"), (5, "É é X1 of"),
             (None, "7")]
    found = ranked_search.search_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
                                           spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in rows if _terms(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    want = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counts:
            length = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in _terms(text))
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        want += [(item_id or 0, rank, None if none else doc_id, -score)
                 for rank, (score, none, doc_id) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(((r.item_id or 0, *r[1:]) for r in found), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    nothing = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame(items, "item_id long, text string")
    assert ranked_search.search_documents(nothing, some).count() == 0
    assert ranked_search.search_documents(nothing, some.filter("false")).count() == 0
