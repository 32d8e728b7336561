"""Train / validation / test splits.

Per-user splits rank each user's rows with the skew-proof ranking of
``forkline.operators.ranking``; every split adds a ``split`` column with
``train``, ``validation`` and ``test`` (``production`` for the temporal
split) and keeps the input columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import seeded_unit
from forkline.operators.ranking import global_rank, rank_within

TRAIN, VALIDATION, TEST, PRODUCTION = "train", "validation", "test", "production"


def warm_start(df: DataFrame, on: tuple[str, ...] = ("business_id",), split: str = "split") -> DataFrame:
    """Drop hold-out rows whose ``on`` values never occur in training rows.

    Each column in ``on`` is tested on its own (a user and a business must
    each have training rows, not the pair).
    """
    train = df.filter(F.col(split) == TRAIN)
    out = df
    for col in on:
        seen = train.select(col).distinct()
        holdout = out.filter(F.col(split) != TRAIN).join(seen, col, "left_semi")
        out = out.filter(F.col(split) == TRAIN).unionByName(holdout)
    return out


def split_chronological(df: DataFrame, train: float = 0.6, val: float = 0.2,
                        user: str = "user_id", order: tuple[str, ...] = ("date", "review_id"),
                        min_rows: int = 3) -> DataFrame:
    """Per user by time: ``max(floor(train*n),1)`` train rows, ``max(floor(val*n),1)``
    validation rows and the rest test. Users with fewer than ``min_rows`` rows
    are dropped. When the minimums would leave no test row, validation gives
    one back (never the case at 0.6 / 0.2 with three or more rows).
    """
    ranked = rank_within(df, [user], list(order), "_rn", "_n").filter(F.col("_n") >= min_rows)
    n = F.col("_n")
    n_train = F.greatest(F.floor(n * F.lit(train)), F.lit(1))
    n_val = F.greatest(F.floor(n * F.lit(val)), F.lit(1))
    n_val = F.when(n_train + n_val >= n, F.greatest(n - n_train - 1, F.lit(0))).otherwise(n_val)
    rn = F.col("_rn")
    label = (F.when(rn <= n_train, F.lit(TRAIN))
             .when(rn <= n_train + n_val, F.lit(VALIDATION))
             .otherwise(F.lit(TEST)))
    return ranked.withColumn("split", label).drop("_rn", "_n")


def split_temporal(df: DataFrame, train_end: float = 0.7, val_end: float = 0.85,
                   user: str = "user_id", order: tuple[str, ...] = ("date", "review_id"),
                   min_rows: int = 3) -> DataFrame:
    """Per user by time: train while ``rn <= floor(0.7n)``, validation while
    ``rn <= floor(0.85n)``, production after. Cut points are computed in
    binary doubles (90 rows train on 62). No minimum per part.
    """
    ranked = rank_within(df, [user], list(order), "_rn", "_n").filter(F.col("_n") >= min_rows)
    n = F.col("_n").cast("double")
    rn = F.col("_rn")
    label = (F.when(rn <= F.floor(n * F.lit(train_end)), F.lit(TRAIN))
             .when(rn <= F.floor(n * F.lit(val_end)), F.lit(VALIDATION))
             .otherwise(F.lit(PRODUCTION)))
    return ranked.withColumn("split", label).drop("_rn", "_n")


def split_random_per_user(df: DataFrame, train: float = 0.6, val: float = 0.2, seed: int = 42,
                          user: str = "user_id", key: str = "review_id") -> DataFrame:
    """Per user in a seeded pseudo-random order of ``key``: train while
    ``rn <= floor(train*n)``, validation while ``rn <= floor((train+val)*n)``,
    test after. The order depends only on key values and the seed.
    """
    draw = df.withColumn("_u", seeded_unit(F.col(key), seed))
    ranked = rank_within(draw, [user], ["_u", key], "_rn", "_n")
    n = F.col("_n").cast("double")
    rn = F.col("_rn")
    label = (F.when(rn <= F.floor(n * F.lit(train)), F.lit(TRAIN))
             .when(rn <= F.floor(n * F.lit(train + val)), F.lit(VALIDATION))
             .otherwise(F.lit(TEST)))
    return ranked.withColumn("split", label).drop("_rn", "_n", "_u")


def split_bernoulli(df: DataFrame, train: float = 0.8, seed: int = 42, key: str = "review_id",
                    labels: tuple[str, str] = (TRAIN, TEST)) -> DataFrame:
    """An independent seeded draw per row: train with probability ``train``.

    A map-only step: no shuffle, and the same rows land in the same split
    whatever the partitioning.
    """
    return df.withColumn("split", F.when(seeded_unit(F.col(key), seed) < F.lit(train), F.lit(labels[0]))
                         .otherwise(F.lit(labels[1])))


def split_exact(df: DataFrame, holdout: float = 0.3, test_share: float = 0.5, seed: int = 42,
                key: str = "review_id") -> DataFrame:
    """Global seeded shuffle with exact sizes.

    ``h = ceil(holdout * N)`` rows are held out, ``ceil(test_share * h)`` of
    them test and the rest validation; the other ``N - h`` rows are train
    (11 rows give 7 / 2 / 2). The order comes from a seeded hash of ``key``,
    ranked with the range-partitioned global rank.
    """
    draw = F.struct(seeded_unit(F.col(key), seed).alias("u"), F.col(key).alias("key"))
    total = df.count()
    h = math.ceil(total * holdout)
    n_test = math.ceil(h * test_share)
    # Only the keys are ranked; the rows are compared with the last key of each part.
    ranked = global_rank(df.select(draw.alias("_draw")), ["_draw"], "_order")
    last = {r["_order"]: r["_draw"] for r in ranked.filter(F.col("_order").isin(n_test, h)).collect()}

    def up_to(position: int) -> Column:
        if position not in last:
            return F.lit(False)
        return draw <= F.struct(F.lit(last[position]["u"]).alias("u"), F.lit(last[position]["key"]).alias("key"))

    return df.withColumn("split", F.when(up_to(n_test), F.lit(TEST)).when(up_to(h), F.lit(VALIDATION))
                         .otherwise(F.lit(TRAIN)))


def split_report(kept: DataFrame, dropped: DataFrame | None = None,
                 splits: tuple[str, ...] = (TRAIN, VALIDATION, TEST),
                 user: str = "user_id", item: str = "business_id") -> DataFrame:
    """Rows, distinct users and distinct items per split.

    ``dropped`` (rows removed by the warm-start check) is reported as the
    split ``dropped``. Every named split gets a row, zeros when empty.
    """
    parts = kept.select("split", user, item)
    names = list(splits)
    if dropped is not None:
        parts = parts.unionByName(dropped.select(F.lit("dropped").alias("split"), user, item))
        names.append("dropped")
    counts = parts.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(user).alias("n_users"),
        F.count_distinct(item).alias("n_businesses"))
    spark = kept.sparkSession
    frame = spark.createDataFrame([(s,) for s in names], "split string")
    return (frame.join(counts, "split", "left")
            .select("split", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("n_rows", "n_users", "n_businesses")]))
