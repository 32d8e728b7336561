"""URL rules with wildcards, all matched at once by a bit-parallel automaton.

A rule such as ``block example.com/en/`` names a host, its subdomains included,
and the start of a path. It becomes the wildcard pattern ``*.example.com/en/**``
over ``.`` + host + path, where ``*`` stands for any run without a slash and
``**`` for any run. The states of all patterns lie side by side in a few 64-bit
words; one shift and one mask per character move every pattern of every URL of a
batch a step further (Shift-And). Of the rules that fit, the longest one decides.

A null URL, or one without ``://``, has an empty host and path and fits no rule.
URLs that fit no rule are allowed. Each row is judged alone.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = ("allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/", "block net/fr/")
DEFAULT_VERDICT = "allow"
_PARTS = "://([^/?#]*)([^?#]*)"


class WildcardAutomaton:
    """Simulates patterns of plain characters, ``*`` and ``**`` over many texts at once."""

    def __init__(self, patterns: list[str]):
        tokens = [p.replace("**", "\0").encode() for p in patterns]
        states = sum(len(t) - t.count(b"*") - t.count(b"\0") + 1 for t in tokens)
        self.words = (states + 63) // 64
        step, stay = np.zeros((256, self.words), np.uint64), np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        self.accept: list[tuple[int, np.uint64]] = []
        state = 0
        for token in tokens:
            self.begin[state // 64] |= np.uint64(1 << state % 64)
            for byte in token:
                if byte in b"*\0":
                    kept = [c for c in range(256) if byte == 0 or c != ord("/")]
                    stay[kept, state // 64] |= np.uint64(1 << state % 64)
                else:
                    state += 1
                    step[byte, state // 64] |= np.uint64(1 << state % 64)
            self.accept.append((state // 64, np.uint64(1 << state % 64)))
            state += 1
        self.step, self.stay = step, stay

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """For each text and pattern, whether the pattern fits the whole text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        longest_first = lengths[order]
        active = np.tile(self.begin, (len(texts), 1))
        running = np.searchsorted(-longest_first, -np.arange(1, int(lengths.max(initial=0)) + 1), "right")
        for place, count in enumerate(running.tolist()):
            now, byte = active[:count], data[starts[:count] + place]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:count] = (moved & self.step[byte]) | (now & self.stay[byte])
        out = np.empty((len(texts), len(self.accept)), bool)
        for k, (word, bit) in enumerate(self.accept):
            out[order, k] = active[:, word] & bit != 0
        return out


@lru_cache(8)
def _automaton(rules: tuple[str, ...]) -> WildcardAutomaton:
    return WildcardAutomaton([f"*.{rule}**" for rule in rules])


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A to Z in lower case, and path of a URL; empty where it has none."""
    known = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(known, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(known, _PARTS, 2))


def judge_urls(pages: DataFrame, rules: tuple[str, ...] = RULES, default: str = DEFAULT_VERDICT,
               url: str = "url") -> DataFrame:
    """``pages`` with the struct ``url_rule``: ``host``, ``path``, the ``rule`` that decides and its ``verdict``."""
    by_length = sorted((tuple(rule.split(" ", 1)) for rule in rules), key=lambda r: -len(r[1]))
    patterns = tuple(site for _, site in by_length)

    @F.arrow_udf("int")
    def deciding(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        fits = _automaton(patterns).matches([f".{h}{p}".encode("utf-8", "surrogatepass")
                                             for h, p in zip(hosts.to_pylist(), paths.to_pylist())])
        return pa.array(np.where(fits.any(1), fits.argmax(1), -1), pa.int32())

    host, path = url_parts(F.col(url))
    of_rule = lambda values: F.array(*map(F.lit, values))
    rule = F.col("_deciding")
    return pages.withColumn("_deciding", deciding(host, path)).withColumn("url_rule", F.struct(
        host.alias("host"), path.alias("path"),
        F.when(rule >= 0, F.get(of_rule(patterns), rule)).alias("rule"),
        F.when(rule >= 0, F.get(of_rule([v for v, _ in by_length]), rule)).otherwise(default).alias("verdict"),
    )).drop("_deciding")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "url_rule.*")
