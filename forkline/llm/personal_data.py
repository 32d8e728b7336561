"""Personal data and credentials in texts, found by expanding anchors.

One Aho-Corasick pass over a text stops at the few places that can belong to
personal data: at-signs, plus signs, digits, schemes of web addresses and cue
words such as ``iban`` or ``token``. At each, a small parser expands to both
sides and validates what it finds (number ranges, check digits).

Kinds, in the order in which spans are listed: ``email``, ``ip``, ``card`` (13
to 19 digits with a valid Luhn digit), ``phone`` (international form), ``iban``
(after its cue, with valid check digits), ``login`` (user and password in a web
address) and ``secret`` (a quoted or long value assigned to a cue word). Spans of
one kind never overlap; positions count code points and the end is exclusive.

Null and empty texts have no spans. Equal texts have equal spans.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.common import read_documents

KINDS = ("email", "ip", "card", "phone", "iban", "login", "secret")
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP_REST = re.compile(r"\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD_REST = re.compile(r"(?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?i:iban)[\x20:#-]{0,3}([A-Za-z]{2}[0-9]{2}(?:\x20?[A-Za-z0-9]){11,30})")
_LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
# Names go on after the cue, as in secret_access_key; a header names its scheme before the value.
_SECRET = re.compile(r"(?i:password|passwd|secret|token|api[_-]?key|authorization)[A-Za-z0-9_-]{0,40}[\"']?"
                     r"\x20{0,3}[=:]\x20{0,3}(?i:(?:bearer|basic)\x20+)?"
                     r"(?:\"([^\"\s]{8,})\"|'([^'\s]{8,})'|([A-Za-z0-9_/+.-]{19,}[A-Za-z0-9_/+-]))")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _iban_length(code: str) -> int:
    """Length of the longest prefix with 15 or more characters whose check digits hold, else 0."""
    compact = [(c, i + 1) for i, c in enumerate(code) if c != " "]
    for n in range(len(compact), 14, -1):
        text = "".join(c for c, _ in compact[:n])
        if int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1:
            return compact[n - 1][1]
    return 0


class _Finder:
    """Spans of one text; ``done`` holds where the last match of each kind ended."""

    def __init__(self, text: str):
        self.text = text
        self.done = dict.fromkeys((*KINDS, "digits"), 0)
        self.spans: list[tuple[int, int, int]] = []

    def add(self, kind: str, start: int, end: int, valid: bool = True) -> None:
        self.done[kind] = end
        if valid:
            self.spans.append((KINDS.index(kind), start, end))

    def at(self, place: int) -> None:
        start = place
        while start > self.done["email"] and self.text[start - 1] in _LOCAL:
            start -= 1
        if start < place and (domain := _DOMAIN.match(self.text, place + 1)):
            self.add("email", start, domain.end())

    def digit(self, place: int) -> None:
        """A number starts: at the first digit of a run, or where the last match of a kind ended in it."""
        if place < self.done["digits"]:
            return
        end = self.done["digits"] = _DIGITS.match(self.text, place).end()
        if (start := max(place, self.done["ip"])) < end and (rest := _IP_REST.match(self.text, end)):
            parts = (self.text[start:end], *rest.groups())
            self.add("ip", start, rest.end(), all(int(p.lstrip("0")[:4] or 0) <= 255 for p in parts))
        if (start := max(place, self.done["card"])) < end and (rest := _CARD_REST.match(self.text, start + 1)):
            digits = self.text[start:rest.end()].replace(" ", "").replace("-", "")
            self.add("card", start, rest.end(), 13 <= len(digits) <= 19 and _luhn(digits))

    def plus(self, place: int) -> None:
        if place >= self.done["phone"] and (number := _PHONE.match(self.text, place)):
            self.add("phone", place, number.end(), 9 <= sum(c.isdigit() for c in number[0]) <= 15)

    def iban(self, place: int) -> None:
        if place >= self.done["iban"] and (code := _IBAN.match(self.text, place)) and (n := _iban_length(code[1])):
            self.add("iban", code.start(1), code.start(1) + n)

    def login(self, place: int) -> None:
        if place >= self.done["login"] and (user := _LOGIN.match(self.text, place)):
            self.add("login", *user.span(1))

    def secret(self, place: int) -> None:
        if place >= self.done["secret"] and (value := _SECRET.match(self.text, place)):
            self.add("secret", *value.span(value.lastindex))


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    """Anchor text to the parser it calls and its length."""
    automaton = ahocorasick.Automaton()
    cues = {"@": _Finder.at, "+": _Finder.plus, "://": _Finder.login} | dict.fromkeys("0123456789", _Finder.digit)
    cues |= {"iban": _Finder.iban} | dict.fromkeys(
        ("password", "passwd", "secret", "token", "api_key", "api-key", "apikey", "authorization"), _Finder.secret)
    for cue, parser in cues.items():
        automaton.add_word(cue, (parser, len(cue) - 1))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all spans of a text, by kind and then by start."""
    if not text:
        return []
    finder = _Finder(text)
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals turn into two characters
        lowered = text.translate(_LOWER)
    for end, (parser, before) in _anchors().iter(lowered):
        parser(finder, end - before)
    return [(KINDS[kind], start, end) for kind, start, end in sorted(finder.spans)]


def with_personal_spans(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with one more column: an array of ``kind``, ``start`` and ``end`` per text."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(t)]
                         for t in texts.to_pylist()], SPANS_TYPE)

    return docs.withColumn(spans, find(F.col(text)))


def redacted(text: str | None) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans take the first one's."""
    def join(groups: list, span: tuple[str, int, int]) -> list:
        kind, start, end = span
        if groups and start < groups[-1][2]:
            groups[-1][2] = max(end, groups[-1][2])
        else:
            groups.append([kind, start, end])
        return groups

    if not (found := personal_spans(text)):
        return text
    parts, place = [], 0
    for kind, start, end in reduce(join, sorted(found, key=lambda s: (s[1], -s[2])), []):
        parts += [text[place:start], f"<{kind}>"]
        place = end
    return "".join(parts) + text[place:]


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in their texts replaced by its kind; all columns stay."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(t) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text, redact(F.col(text)))


def _digest_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of the four base kinds, and all spans."""
    found = with_personal_spans(read_documents(spark, data_dir))
    base = KINDS[:4]
    of = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(_digest_text(of(*base)), 256).alias("base_sha256"),
                        _digest_text(F.col("spans")).alias("spans"))
