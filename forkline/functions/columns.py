"""Column expressions shared by the jobs.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks a business as a restaurant or food seller, matched as a
# case-insensitive substring of its categories ("Seafood" passes).
RESTAURANT_PATTERN = "(?i)(food|restaurant)"

# Layout of review dates.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Unicode white space stripped around tokens (trim() alone leaves tabs).
_EDGE_SPACE = r"^[\s ]+|[\s ]+$"

_UNIT = float(2 ** 53)


def strip_ws(col: Column) -> Column:
    """Strip leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_restaurant(categories: Column) -> Column:
    """True when the categories text names food or a restaurant; null is false."""
    return F.coalesce(categories.rlike(RESTAURANT_PATTERN), F.lit(False))


def parse_review_date(col: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text into a zone-less timestamp."""
    return F.when(col.rlike(DATE_PATTERN), col.try_cast("timestamp_ntz"))


def json_object(text: Column) -> Column:
    """The JSON object that ``text`` consists of, as a variant; null for anything else.

    The parser stops after the first value, so text that goes on is found by
    parsing it once more inside a list and inside an object.
    """
    value = F.try_parse_json(text)
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def seeded_unit(key: Column, seed: int) -> Column:
    """A pseudo-random double in [0, 1) drawn from ``key`` and ``seed``.

    It depends only on the key's value, never on row order or partitioning,
    so a rerun on a repartitioned input makes the same draws.
    """
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(2 ** 53).cast("long")).cast("double") / F.lit(_UNIT)


def round_half_even(col: Column) -> Column:
    """Round to whole numbers with ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(col, 0)


def dot(a: Column, b: Column, dim: int | None = None) -> Column:
    """Dot product of two numeric arrays, in double.

    With a known ``dim`` the sum is unrolled into plain arithmetic, which
    whole-stage code generation compiles; otherwise it is a higher-order
    ``aggregate`` over ``zip_with`` (null when the lengths differ).
    """
    if dim is not None:
        terms = [a[i].cast("double") * b[i].cast("double") for i in range(dim)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return F.when((F.size(a) == dim) & (F.size(b) == dim), total)
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def parse_decimal_vector(text: Column, dim: int) -> Column:
    """Comma-separated decimals to ``array<float>``; null when unusable.

    A vector is usable when it has exactly ``dim`` tokens and each, stripped
    of white space, is a finite decimal number. Anything else (blank text,
    ``nan``, ``x``, an empty token, an overflowing value, a wrong length)
    gives null. One anchored pattern checks the whole text, so the test
    compiles to plain code instead of a per-token loop.
    """
    ws = r"[\s\u00A0]*"
    token = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    pattern = f"^{ws}{token}{ws}(,{ws}{token}{ws}){{{dim - 1}}}$"
    vec = F.split(F.regexp_replace(text, r"[\s\u00A0]+", ""), ",").try_cast("array<float>")
    inf = F.lit(float("inf")).cast("float")
    ok = text.rlike(pattern) & ~F.array_contains(vec, inf) & ~F.array_contains(vec, -inf)
    return F.when(F.coalesce(ok, F.lit(False)), vec)


def status_class(status: Column) -> Column:
    """``2xx``, ``4xx``, ... from an HTTP status code."""
    return F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))
