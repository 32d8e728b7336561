"""Line-first cleaning: bad lines go first, then documents that lost too much.

Each line that holds a word is judged alone. It fails when it is

* markup: three characters or more, and a fifteenth of all, are symbols of ``#*$%&|<>``,
* shouting: most of its letters are capitals, over four words or more,
* navigation: three words or more without any of ``. , ; : ! ?``, parted by ``|`` or ``>`` or most of them with a
  capital first; so verse, and sentences of scripts with other marks, pass,
* boilerplate: it holds a licence, cookie, copyright or script notice,
* a repeat of an earlier line of the same text.

A document is rejected when its failed lines hold more than ``MAX_LOST`` percent
of its word characters, when it has fewer than ``MIN_WORDS`` words, or when over
half of its words lie in three-word runs that occur again in the same text.

Null and empty texts have no words and are rejected. Each row is judged alone,
so repeated rows get equal verdicts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.common import free_name, read_documents
from forkline.llm.words import IS_SPACE, block_data, blocks, mix, runs, text_bytes, window_hashes

MIN_WORDS = 50
MAX_REPEATED = 50
MAX_LOST = 50
WINDOW = 3
SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = b".,;:!?"
SEPARATORS = b"|>"
BOILERPLATE = (b"all rights reserved", b"cookie policy", b"creative commons", b"enable javascript",
               b"general public license", b"licensed under", b"lorem ipsum", b"privacy policy",
               b"terms of service", b"terms of use", b"use of cookies")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_MARK = np.isin(np.arange(256), list(SENTENCE_MARKS))
_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
_CODE = np.arange(256)
_IS_CAPITAL = (_CODE >= 65) & (_CODE <= 90)
_IS_SMALL = (_CODE >= 97) & (_CODE <= 122)
_IS_CHARACTER = ~IS_SPACE & (_CODE & 0xC0 != 0x80)


def _per_run(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[ends] - total[starts]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, later


def judge_block(block: list[bytes]) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Counts of each text, and the ``(start, end)`` places of its failed lines in the text."""
    data, text_ends = block_data(block)
    text_starts = np.concatenate(([0], text_ends[:-1] + 1))
    words = runs(data, text_ends, IS_SPACE[data])
    lines = runs(data, text_ends, data == 10)
    owner = np.repeat(np.arange(len(block)), np.diff(words.first))
    line_owner = np.repeat(np.arange(len(block)), np.diff(lines.first))

    windows = window_hashes(words.hashes, WINDOW)
    inside = owner[:len(windows)] == owner[WINDOW - 1:][:len(windows)]
    again = np.zeros(len(windows), bool)
    again[inside] = _repeats(mix(windows[inside] + owner[:len(windows)][inside].astype(np.uint64)))[0]
    repeated = np.zeros(len(owner), bool)
    for k in range(WINDOW):
        repeated[k:k + len(windows)] |= again

    characters = _per_run(_IS_CHARACTER[data], lines.starts, lines.ends)
    n_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    full = n_words > 0
    duplicate = np.zeros(len(full), bool)
    duplicate[full] = _repeats(mix(lines.hashes[full] + line_owner[full].astype(np.uint64)))[1]
    capitals, small, symbols, marks, separators = (
        _per_run(table[data], lines.starts, lines.ends)
        for table in (_IS_CAPITAL, _IS_SMALL, _IS_SYMBOL, _IS_MARK, _IS_SEPARATOR))
    begins = np.zeros(len(data), bool)
    begins[words.starts] = _IS_CAPITAL[data[words.starts]]
    titled = 2 * _per_run(begins, lines.starts, lines.ends) > n_words
    notice = np.zeros(len(full), bool)
    lowered = data.tobytes().lower()
    for phrase in BOILERPLATE:
        place = lowered.find(phrase)
        while place >= 0:
            line = np.searchsorted(lines.starts, place, "right") - 1
            notice[line] = True
            place = lowered.find(phrase, int(lines.ends[line]))
    failed = full & (duplicate | notice | ((symbols >= 3) & (15 * symbols >= characters)) | ((n_words >= 4) & (capitals > small))
                     | ((n_words >= 3) & (marks == 0) & ((separators > 0) | titled)))

    per_text = lambda where, weights=None: np.bincount(where, weights, len(block)).astype(np.int64)
    counts = {
        "n_words": np.diff(words.first),
        "word_chars": _per_run(_IS_CHARACTER[data], text_starts, text_ends),
        "n_symbols": _per_run(_IS_SYMBOL[data], text_starts, text_ends),
        "n_dup_lines": per_text(line_owner[duplicate]),
        "n_repeat_words": per_text(owner[repeated]),
        "lost_chars": per_text(line_owner[failed], characters[failed]),
    }
    places = np.stack((lines.starts, lines.ends), 1) - text_starts[line_owner][:, None]
    bad = np.flatnonzero(failed)
    return counts, np.split(places[bad], np.searchsorted(line_owner[bad], np.arange(1, len(block))))


def _without(text: bytes, failed: np.ndarray) -> str:
    """The lines of a text that did not fail."""
    parts, place = [], 0
    for start, end in failed.tolist():
        parts.append(text[place:start])
        place = end + 1
    return b"".join([*parts, text[place:]]).decode("utf-8", "surrogatepass").removesuffix("\n" if place else "")


def judge_documents(docs: DataFrame, text: str = "text", verdict: str = "quality", clean: bool = False) -> DataFrame:
    """``docs`` with a struct of the counts, ``base_failed`` and ``kept``; with ``clean``, its field ``text`` has
    the lines that passed."""
    fields = [*((name, pa.int64()) for name in COUNTS), *([("text", pa.string())] if clean else [])]
    ddl = ", ".join(f"{name}: {'string' if name == 'text' else 'bigint'}" for name, _ in fields)

    @F.arrow_udf(f"struct<{ddl}>")
    def judge(texts: pa.Array) -> pa.Array:
        columns: dict[str, list] = {name: [] for name, _ in fields}
        for block in blocks(text_bytes(t.as_py(), lower=False) for t in texts):
            counts, failed = judge_block(block)
            for name, values in counts.items():
                columns[name].append(pa.array(values, pa.int64()))
            if clean:
                columns["text"].append(pa.array([_without(t, f) for t, f in zip(block, failed)], pa.string()))
        return pa.StructArray.from_arrays([pa.concat_arrays(columns[name]) for name, _ in fields], fields=[
            pa.field(*field) for field in fields])

    # Called non-deterministic, it is not run a second time for filters on the verdict.
    judged = docs.withColumn(verdict, judge.asNondeterministic()(F.col(text)))
    of = lambda name: F.col(f"{verdict}.{name}")
    base_failed = (of("n_words") < MIN_WORDS) | (100 * of("n_repeat_words") > MAX_REPEATED * of("n_words"))
    kept = ~base_failed & (100 * of("lost_chars") <= MAX_LOST * of("word_chars"))
    return judged.withColumn(verdict, F.col(verdict).withField("base_failed", base_failed).withField("kept", kept))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, without their failed lines; ``n_chars``, where there is one, follows the text."""
    verdict = free_name(docs, "_quality")
    judged = judge_documents(docs, verdict=verdict, clean=True).filter(F.col(f"{verdict}.kept"))
    changed = {"text": F.col(f"{verdict}.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(changed["text"]).cast(docs.schema["n_chars"].dataType)
    return judged.withColumns(changed).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of each document."""
    judged = judge_documents(read_documents(spark, data_dir))
    return judged.select("doc_id", *(f"quality.{name}" for name in (*COUNTS[:5], "base_failed", "kept", "lost_chars")))
