"""Validation of the raw review feed (JSON Lines) and merging it into the review table.

Each line is parsed once into a variant; field types are checked on the
variant, so a number where text is expected is caught instead of being
coerced to a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import json_object, parse_review_date

KEPT, MALFORMED, MISSING, BAD_TEXT, REPEAT = "kept", "malformed", "missing_field", "bad_text", "repeat"
REQUIRED = ("review_id", "user_id", "business_id", "date")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

RECORD_COLUMNS = ["feed_file", "line_no", "review_id", "user_id", "business_id", "stars",
                  "useful", "funny", "cool", "text", "date"]


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _is_text(v: Column, name: str, allow_empty: bool = False) -> Column:
    field = _field(v, name)
    ok = F.schema_of_variant(field) == "STRING"
    if not allow_empty:
        ok = ok & (F.try_variant_get(field, "$", "string") != "")
    return F.coalesce(ok, F.lit(False))


def _number(v: Column, name: str) -> Column:
    kind = F.schema_of_variant(_field(v, name))
    numeric = kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, f"$.{name}", "double"))


def _integer(v: Column, name: str) -> Column:
    kind = F.schema_of_variant(_field(v, name))
    return F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(v, f"$.{name}", "long"))


def classify_lines(feed: DataFrame) -> DataFrame:
    """Feed rows with ``status`` (all but ``repeat``) and the parsed record columns."""
    v = json_object(F.col("line"))
    parsed = feed.select("feed_file", "line_no", "line", v.alias("_v"))
    v = F.col("_v")
    is_object = v.isNotNull()
    has_fields = F.lit(True)
    for name in REQUIRED:
        has_fields = has_fields & _is_text(v, name)
    status = (F.when(~is_object, F.lit(MALFORMED)).when(~has_fields, F.lit(MISSING))
              .when(~_is_text(v, "text"), F.lit(BAD_TEXT)).otherwise(F.lit(KEPT)))
    def text(name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "string")

    return parsed.select(
        "feed_file", "line_no", "line", status.alias("status"),
        text("review_id").alias("review_id"), text("user_id").alias("user_id"),
        text("business_id").alias("business_id"), _number(v, "stars").alias("stars"),
        _integer(v, "useful").alias("useful"), _integer(v, "funny").alias("funny"),
        _integer(v, "cool").alias("cool"), text("text").alias("text"),
        parse_review_date(text("date")).alias("date"))


def line_digest(col: str = "line") -> Column:
    """SHA-256 of the line text: the key that finds repeated lines."""
    return F.sha2(F.col(col), 256)


def mark_repeats(lines: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Turn ``kept`` lines into ``repeat`` when an earlier line has the same text.

    Earlier means a smaller ``(feed_file, line_no)`` in ``lines``, or any line
    in ``seen`` (digests kept before). The first occurrence per digest comes
    from a grouped ``min``, combined map-side, so a line repeated very often
    never gathers in one task.
    """
    valid = lines.filter(F.col("status") == KEPT).withColumn("line_hash", line_digest())
    first = valid.groupBy("line_hash").agg(F.min(F.struct("feed_file", "line_no")).alias("_first"))
    if seen is not None:
        first = first.join(seen.select("line_hash"), "line_hash", "left_anti")
    winners = first.select("line_hash", F.col("_first.feed_file").alias("feed_file"),
                           F.col("_first.line_no").alias("line_no"), F.lit(True).alias("_win"))
    marked = valid.join(winners, ["line_hash", "feed_file", "line_no"], "left")
    marked = marked.withColumn("status", F.when(F.col("_win"), F.lit(KEPT)).otherwise(F.lit(REPEAT))).drop("_win")
    others = lines.filter(F.col("status") != KEPT).withColumn("line_hash", F.lit(None).cast("string"))
    return marked.unionByName(others)


def validation_report(judged: DataFrame) -> DataFrame:
    """Lines per landing file and status."""
    return judged.groupBy("feed_file", "status").agg(F.count(F.lit(1)).alias("n_lines"))


def merge_reviews(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Latest version of every review.

    ``reviews`` is the table (``date`` already parsed); ``records`` are valid
    feed records. A feed record beats the table row; among feed records the
    latest date wins, then the later file, then the larger line number. The
    winner supplies every column, nulls included.
    """
    cols = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
    table_rows = reviews.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("feed_file"),
                                F.lit(None).cast("long").alias("line_no"))
    feed_rows = records.select(*cols, F.lit(1).alias("_src"), "feed_file", "line_no")
    both = table_rows.unionByName(feed_rows)
    order = F.struct("_src", F.col("date").alias("_d"), F.col("feed_file").alias("_f"), F.col("line_no").alias("_l"))
    best = both.groupBy("review_id").agg(F.max_by(F.struct(*cols[1:]), order).alias("_r"))
    return best.select("review_id", *[F.col("_r")[c].alias(c) for c in cols[1:]])
