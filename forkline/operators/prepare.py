"""Catalogue filtering and the standard rating layout of the review log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import is_restaurant, parse_review_date


def filter_restaurants(businesses: DataFrame, cols: tuple[str, ...] = ("business_id", "city")) -> DataFrame:
    """Businesses that are restaurants or sell food (null categories fail)."""
    return businesses.filter(is_restaurant(F.col("categories"))).select(*cols)


def unique_reviews(reviews: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``.

    Rows that share a ``review_id`` are whole-row copies, so any one stands for
    all; a key-only shuffle is far cheaper than comparing full rows with text.
    Projecting ``cols`` first keeps wide text out of the shuffle.
    """
    if cols is not None:
        reviews = reviews.select(*cols)
    return reviews.dropDuplicates(["review_id"])


def restaurant_reviews(businesses: DataFrame, reviews: DataFrame,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Reviews of restaurants in the rating layout.

    Columns ``review_id, user_id, business_id, rating, date`` (+ ``extra``):
    rating is the star value as double (null kept), date the parsed
    timestamp. The catalogue side of the semi-join is a dimension; AQE turns
    it into a broadcast when its measured size allows, which also avoids a
    skewed shuffle on a hot business.
    """
    keep = filter_restaurants(businesses, ("business_id",))
    base = reviews.select("review_id", "user_id", "business_id", "stars", "date", *extra)
    rows = base.join(keep, "business_id", "left_semi")
    rows = unique_reviews(rows)
    return rows.select(
        "review_id", "user_id", "business_id",
        F.col("stars").cast("double").alias("rating"),
        parse_review_date(F.col("date")).alias("date"),
        *extra,
    )


def dedup_repeat_ratings(df: DataFrame, keys: tuple[str, ...] = ("user_id", "business_id", "stars"),
                         order: tuple[str, ...] = ("date", "review_id")) -> DataFrame:
    """Keep the first row by ``order`` for each ``keys`` combination.

    A user who rated one business twice with different stars keeps both.
    ``min`` of a struct is an aggregate with a map-side combine, so a key
    with many repeats never lands whole in one task.
    """
    missing = [c for c in (*keys, *order) if c not in df.columns]
    if missing:
        raise ValueError(f"missing key columns: {missing}")
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *[c for c in others if c not in order]))
                                   .alias("_first"))
    return picked.select(*keys, "_first.*").select(*df.columns)


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a table become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def expand_vector(df: DataFrame, col: str, prefix: str, width: int | None = None) -> DataFrame:
    """One column per vector position (``prefix0``, ``prefix1``, ...), up to the longest vector.

    Short vectors, nulls and NaN entries give 0.0. The width comes from one
    ``max(size)`` pass unless it is given.
    """
    n = width if width is not None else (df.agg(F.max(F.size(col))).first()[0] or 0)

    def at(i: int):
        v = F.get(F.col(col), i).cast("double")
        return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)).alias(f"{prefix}{i}")
    return df.select(*[c for c in df.columns if c != col], *[at(i) for i in range(n)])
