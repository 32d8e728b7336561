"""Exported latent-factor tables: parsing, cleaning and health counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import parse_decimal_vector

log = logging.getLogger(__name__)

RANK = 10

# (kind, id column, index column) of the two factor tables.
USER_SIDE = ("user", "user_id", "userCol")
ITEM_SIDE = ("item", "business_id", "itemCol")


def parse_factors(df: DataFrame, id_col: str, idx_col: str, dim: int = RANK) -> DataFrame:
    """``(id, idx, vector)`` for every row; ``vector`` is null when the row is unusable."""
    return df.select(F.col(id_col).alias("id"), F.col(idx_col).cast("long").alias("idx"),
                     parse_decimal_vector(F.col("features"), dim).alias("vector"))


def usable_factors(df: DataFrame, id_col: str, idx_col: str, dim: int = RANK) -> DataFrame:
    """One clean vector per id: the usable row with the smallest index.

    Columns ``id, idx, vector``. The pick is a ``min`` over a struct, which
    combines map-side, so an id repeated many times costs nothing extra.
    """
    parsed = parse_factors(df, id_col, idx_col, dim).filter(F.col("vector").isNotNull())
    return (parsed.groupBy("id").agg(F.min(F.struct("idx", "vector")).alias("_b"))
            .select("id", "_b.idx", "_b.vector"))


def load_factor_vectors(user_factors: DataFrame, item_factors: DataFrame, dim: int = RANK,
                        check: bool = True, report: dict | None = None) -> DataFrame:
    """Both factor tables as ``kind, id, idx, vector`` (kinds ``user`` and ``item``).

    With ``check`` the row counts are computed (one pass per table): a table
    with no usable row raises, and rows read and rejected go to the log and
    to ``report``.
    """
    parts = []
    for (kind, id_col, idx_col), df in ((USER_SIDE, user_factors), (ITEM_SIDE, item_factors)):
        if check:
            counts = (parse_factors(df, id_col, idx_col, dim)
                      .agg(F.count(F.lit(1)).alias("read"),
                           F.count("vector").alias("usable")).first())
            rejected = counts["read"] - counts["usable"]
            log.info("%s factors: %d rows read, %d rejected", kind, counts["read"], rejected)
            if report is not None:
                report[kind] = {"read": counts["read"], "rejected": rejected}
            if counts["usable"] == 0:
                raise ValueError(f"{kind} factor table has no usable row")
        parts.append(usable_factors(df, id_col, idx_col, dim).select(F.lit(kind).alias("kind"), "*"))
    return parts[0].unionByName(parts[1])


def factor_summary(user_factors: DataFrame, item_factors: DataFrame, dim: int = RANK) -> DataFrame:
    """Per kind: all rows, usable rows, ids with a usable row, ids with several, bad rows."""
    parts = []
    for (kind, id_col, idx_col), df in ((USER_SIDE, user_factors), (ITEM_SIDE, item_factors)):
        per_id = (parse_factors(df, id_col, idx_col, dim)
                  .groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.count("vector").alias("usable")))
        parts.append(per_id.agg(
            F.sum("rows").alias("n_rows"),
            F.sum("usable").alias("n_usable"),
            F.count_if(F.col("usable") > 0).alias("n_ids"),
            F.count_if(F.col("usable") > 1).alias("n_repeated_ids"),
        ).select(F.lit(kind).alias("kind"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("n_rows", "n_usable", "n_ids", "n_repeated_ids")],
                 (F.coalesce(F.col("n_rows"), F.lit(0)) - F.coalesce(F.col("n_usable"), F.lit(0)))
                 .cast("long").alias("n_bad")))
    return parts[0].unionByName(parts[1])
