"""Corpus operators against direct computation, library tokenizers and round trips, on small made-up rows.

Personal data, credentials and damaged texts below are invented for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkline.llm import (byte_bpe, decontamination, near_duplicates, personal_data, quality_rules, sentencepiece_codec,
                          sharding, token_files, token_tree, url_filter)
from forkline.llm.common import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = random.Random(11)
VOCABULARY = ["the", "of", "and", "Über", "naïve", "x1", "river", "stone,", "light.", "漢字", "a", "to", "in", "wall"]


def _prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) + str(RNG.randrange(40)) for _ in range(n))


LONG = _prose(3000)
BASE = _prose(200).split()


def _edited(changes: int) -> str:
    words = list(BASE)
    for _ in range(changes):
        words[RNG.randrange(len(words))] = f"new{RNG.randrange(9999)}"
    return " ".join(words)


TEXTS = [None, "", " \n\t", "one", "Two words", LONG, LONG, "é\x00 ퟿ <|endoftext|> </s> ▁ x", "a\nb\na\nb\n",
         *(_edited(RNG.choice([0, 1, 2, 4, 8])) for _ in range(60)), *(_prose(60) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a null id, a repeated row and columns whose names clash with those that operators add."""
    rows = [(i, text, "x", 0) for i, text in enumerate(TEXTS)] + [(None, "no id here", "x", 0), (5, LONG, "x", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.filter("false")


def test_piece_encoding_equals_the_library(spark, docs, no_docs):
    path = tokenizer_file(sentencepiece_codec.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    out = sentencepiece_codec.encode_pieces(docs.withColumn("ids", F.lit("replaced")), path, decoded="text_again")
    out = out.withColumn("back", sentencepiece_codec.decoded_text(F.col("ids"), path))
    assert out.columns == [*docs.columns, "ids", "text_again", "back"]
    for row in out.collect():
        ids = library.encode(row.text or "", add_eos=True)
        assert (row.ids, row.text_again, row.back) == (ids, library.decode(ids), library.decode(ids))
    assert sentencepiece_codec.encode_pieces(no_docs, path).count() == 0


def test_token_files_hold_the_ids_of_the_library(spark, docs, no_docs, tmp_path):
    path = tokenizer_file(byte_bpe.MODEL)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    want = sorted((-1 if r.doc_id is None else r.doc_id,
                   library.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    got = token_files.token_offsets(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start = 0
    for row, (doc_id, ids) in zip(got, want, strict=True):
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (-1 if row.doc_id is None else row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (
            doc_id, start, len(ids), crc)
        start += len(ids)
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path)
    assert token_files.token_offsets(spark, str(tmp_path / "none")).count() == 0


def test_token_files_are_counted_in_the_order_they_hold(spark, tmp_path):
    """Rows that share an id, and files that readers cut into several blocks."""
    path = tokenizer_file(byte_bpe.MODEL)
    rows = [(n // 5, _prose(RNG.randrange(60))) for n in range(400)]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path / "ids"), path)
    start, want = 0, []
    files = [orc.read_table(name).to_pylist() for name in (tmp_path / "ids").glob("*.orc")]
    for row in sorted(filter(None, files), key=lambda part: part[0]["doc_id"]):
        for doc in row:
            want.append((doc["doc_id"], start, len(doc["ids"]), zlib.crc32(np.array(doc["ids"], "<u4").tobytes())))
            start += len(doc["ids"])
    assert sorted(map(tuple, token_files.token_offsets(spark, str(tmp_path / "ids")).collect())) == want


def test_edited_counts_equal_a_new_encoding(spark, docs):
    codec = byte_bpe.codec(tokenizer_file(byte_bpe.MODEL))
    edits = F.when(F.col("doc_id") % 7 != 3, F.expr(
        "array(struct(3, 2, ' it''s'), struct(1500, 400, '\n\n '), "
        "struct(90000, 5, 'end'), struct(cast(null as int), 1, 'x'))").cast(token_tree.EDITS))
    path = tokenizer_file(byte_bpe.MODEL)
    out = token_tree.apply_edits(token_tree.with_token_trees(docs, path).withColumn("edits", edits), path)
    for row in out.collect():
        assert row.tree.tokens[1] == sum(map(len, codec.encode([row.text or ""])))
        assert row.tree.chars[1] == len(row.text or "")


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicate_classes_equal_a_comparison_of_all_pairs(docs, no_docs, size, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)  # several blocks in the large class
    sets = {}
    for row in docs.collect():
        words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in row.text or ""))
        runs = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets[row.doc_id] = runs
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = {i: new if r == old else r for i, r in root.items()}
    least = {}
    for i, r in root.items():
        least[r] = min(filter(lambda x: x is not None, (least.get(r), i)), default=None)
    got = near_duplicates.near_duplicate_classes(docs, size, percent).collect()
    assert len(got) == docs.count()
    for row in got:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), least[root[row.doc_id]])
    kept = near_duplicates.drop_near_duplicates(docs, size, percent)
    assert kept.columns == docs.columns
    with_words = [r.doc_id for r in kept.collect() if (r.text or "").strip()]
    assert len(with_words) == len({root[i] for i in sets if sets[i]})
    assert near_duplicates.near_duplicate_classes(no_docs, size, percent).count() == 0


def test_shards_are_even_and_move_few_rows():
    counts = {cell: RNG.randrange(5) for cell in range(0, sharding.CELLS, 7)}
    homes = []
    for shards in (24, 25):
        slots, home = {}, {}
        for cell, first, last, shard, slot in sharding.lay_out(counts, shards):
            for rank in range(first, last + 1):
                home[cell, rank] = shard
                slots.setdefault(shard, []).append(slot + rank - first)
        assert len(home) == sum(counts.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        homes.append(home)
    moved = sum(homes[0][row] != shard for row, shard in homes[1].items())
    assert moved < 0.3 * len(homes[0])


def test_every_document_gets_a_slot(docs, no_docs):
    rows = sharding.assign_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    assert sorted(Counter(r.shard for r in rows).values())[0] >= len(rows) // 5
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert sharding.assign_shards(no_docs, 5).count() == 0


def test_url_rules_choose_the_longest(spark):
    want = {"https://Shop.EXAMPLE.com/en/1?x": ("example.com/en/", "block"),
            "http://www.example.com/en/": ("www.example.com/en/", "allow"), "http://a.net/es/x": ("net/es/", "block"),
            "http://a.net/x.com/": (None, "allow"), "http://notcom/": (None, "allow"), "http://x.com/": ("com/", "allow"),
            "mailto:x": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
            "http://" + "a" * 5000 + ".com/": ("com/", "allow")}
    pages = spark.createDataFrame([(u,) for u in want], "url string")
    assert {r.url: (r.url_rule.rule, r.url_rule.verdict) for r in url_filter.judge_urls(pages).collect()} == want


def test_quality_counts_and_cleaning(spark, docs, no_docs):
    for row in quality_rules.judge_documents(docs).collect():
        text, counts = row.text or "", row.quality
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert counts[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                              len(lines) - len(set(lines)), len(repeated))
    body = "\n".join(f"{_prose(9)}, and so on." for _ in range(12))
    noisy = spark.createDataFrame([(1, f"Home | Shop | Help\n{body}\nAll rights reserved."), (2, "BUY *** NOW ***\n" * 30)],
                                  "doc_id bigint, text string")
    assert [tuple(r) for r in quality_rules.clean_documents(noisy).collect()] == [(1, body)]
    assert quality_rules.clean_documents(no_docs).count() == 0


def test_good_lines_of_any_script_pass():
    """Sentences and menus made up for this test."""
    good = ["वह रोज़ सुबह नदी के किनारे टहलने जाता है।", "يذهب كل صباح إلى النهر ليمشي قليلا", "the river runs beneath the wall",
            "And nobody has heard it fall", "Save 10% now.", "We met A & B there", "他每天早上去河边散步。 然后 回家"]
    bad = ["Home Products About Contact", "home | shop | help", "news > sport > local", "BUY *** NOW"]
    failed = quality_rules.judge_block(["\n".join(good).encode(), "\n".join(bad).encode()])[1]
    assert [len(lines) for lines in failed] == [0, len(bad)]


def test_clashing_names_and_maps_pass_through_every_filter(spark):
    text = _prose(80)
    rows = [(1, text, {"a": 1}, 7, 8, 9), (2, text, {"a": 2}, 7, 8, 9), (3, None, {"a": 3}, 7, 8, 9), (3, None, {"a": 3}, 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key map<string,int>, _id int, _hash int, _row int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted((r[0], r[2]["a"], *r[3:]) for r in kept.collect()) == [(1, 1, 7, 8, 9), (3, 3, 7, 8, 9)]
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [3, 3]


def test_personal_spans_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        return {"email": True, "ip": kind == "ip" and max(map(int, found.split("."))) <= 255,
                "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    for _ in range(5000):
        text = "".join(RNG.choice("0123456789111..... --+()@a.b%c") for _ in range(RNG.randrange(70)))
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_data.personal_spans(text) if s[0] in patterns] == want
    text = 'IBAN: GB82 WEST 1234 5698 7654 32, http://joe:pw@x.org token = "0123456789abcdef"'
    assert personal_data.redacted(text) == 'IBAN: <iban>, http://<email> token = "<secret>"'.replace(
        "http://<email>", personal_data.redacted("http://joe:pw@x.org"))
    assert personal_data.redacted(None) is None and personal_data.personal_spans("") == []


@pytest.mark.parametrize("before, secret, after", [
    ("token = ", "aB3_" * 250, " end"), ('secret: "', "x!9$" * 250, '"'), ("api_key='", "k#7" * 100, "'"),
    ("Token: ", ".".join(["eyJhbGci" * 5, "c2FtcGxl" * 40, "bm90LXJlYWw"]), ". Next"),
    ('apiKey: "', "made-up-3", '"'), ("aws_secret_access_key = ", "MadeUp/" * 5 + "x", ""), ('SECRET_KEY="', "made-up-4", '"'),
    ("İİ api-key=", "0123456789abcdefmadeup", "&x=1"), ("Authorization: Bearer ", "madeup.madeup.madeup-madeup", "\n"),
    ('{"user": "joe", "password": "', "made-up-1", '", "id": 5}'), ("{'api_key' : '", "made-up-2", "'}")])
def test_secrets_are_found_whole(before, secret, after):
    """The credentials are made up for this test."""
    assert personal_data.redacted(before + secret + after) == f"{before}<secret>{after}"


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    item = " ".join(f"w{i}" for i in range(30))
    other = [f"v{i}" for i in range(200)]
    replaced = item.upper().split()
    replaced[8] = replaced[19] = "changed"
    rows = [(1, " ".join(other[:50] + item.split() + other[50:])), (2, " ".join(other + replaced)), (3, " ".join(other)),
            (4, " ".join(item.split()[:9] + other)), (5, None), (6, ""), (None, item), (1, "another text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id bigint, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 7, 50), (2, 7, 200), (None, 7, 0)}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]


def test_short_passages_are_found_whichever_words_were_replaced(spark):
    """All ways to replace 3 of 16 words; a fourth one is too many."""
    item = [f"w{i}" for i in range(16)]
    replaced = [*itertools.combinations(range(16), 3), (1, 5, 9, 13), (0, 1, 2, 3)]
    rows = [(n, " ".join(["before", *(f"x{i}" if i in places else w for i, w in enumerate(item)), "after"]))
            for n, places in enumerate(replaced)]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                               spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string"))
    first = [next(i for i in range(16) if i not in places) + 1 for places in replaced]
    assert sorted((r.doc_id, r.first_word, r.n_equal) for r in found.collect()) == [(n, first[n], 13) for n in range(560)]


def test_short_items_are_found_whole(spark):
    items = {n: " ".join(f"i{n}w{k}" for k in range(n)) for n in (4, 5, 9, 12)}
    rows = [(n, f"before it {text.upper()} after") for n, text in items.items()]
    rows += [(100 + n, f"before it {text[:-1]}x after") for n, text in items.items()]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                               spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_equal) for r in found.collect()) == [
        (n, n, 2, n) for n in (5, 9, 12)]


class PlainContexts:
    """The words after each context of rare words, kept and smoothed one by one."""

    def __init__(self, texts: list[list[str]]) -> None:
        self.after: dict[tuple, Counter] = {}
        for words in texts:
            for i, word in enumerate(words):
                for k in range(min(i, 6) + 1):
                    self.after.setdefault(tuple(words[i - k:i]), Counter())[word] += 1
        self.kept = {()}
        for context in sorted(self.after, key=len):
            if context and context[1:] in self.kept:
                counts = self.after[context]
                total = sum(counts.values())
                gain = sum(n * math.log(n / total / self.expected(w, context[1:])) for w, n in counts.items())
                if total >= 2 and gain > 3 * len(counts):
                    self.kept.add(context)

    def expected(self, word: str, context: tuple) -> float:
        while context not in self.kept:
            context = context[1:]
        counts = self.after.get(context, Counter())
        total = sum(counts.values())
        if not context:
            return counts[word] / max(1, total)
        return (counts[word] + len(counts) * self.expected(word, context[1:])) / (total + len(counts))
