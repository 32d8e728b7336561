"""Latent vectors for users that an exported factor model does not know yet.

The business vectors stay as they are. A user's vector is then the solution of a small
regularised least-squares problem, which needs only sums over the user's ratings. The sums are grouped
aggregates, combined before the shuffle, so a user with millions of ratings is no burden on one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.factorization import dense_ids
from forkline.sources.factors import RANK

REGULARISATION = 0.01


def _solve(batches: Iterable[pa.RecordBatch], rank: int, regularisation: float) -> Iterator[pa.RecordBatch]:
    """The vectors of a batch of users from the sums ``products`` (upper triangle) and ``weighted``."""
    rows, cols = np.triu_indices(rank)
    for batch in batches:
        n = batch["n_ratings"].to_numpy()
        squares = np.zeros((len(n), rank, rank))
        products = batch["products"].flatten().to_numpy().reshape(len(n), len(rows))
        squares[:, rows, cols] = squares[:, cols, rows] = products
        squares += regularisation * n[:, None, None] * np.eye(rank)
        weighted = batch["weighted"].flatten().to_numpy().reshape(len(n), rank, 1)
        vectors = np.linalg.solve(squares, weighted)[:, :, 0]
        lists = pa.ListArray.from_arrays(np.arange(0, len(n) * rank + 1, rank, dtype=np.int32), vectors.ravel())
        yield pa.RecordBatch.from_arrays([batch["user_id"], batch["n_ratings"], lists],
                                         names=["user_id", "n_ratings", "vector"])


def fold_in_users(ratings: DataFrame, users: DataFrame, items: DataFrame, rank: int = RANK,
                  regularisation: float = REGULARISATION) -> DataFrame:
    """``user_id, n_ratings, vector`` of all users in ``ratings`` (``user_id, business_id, rating``) without one in ``users``.

    With ``n`` ratings, the vector minimises the squared error plus ``regularisation * n`` times its squared length.
    Ratings that are null or NaN, or of businesses without a vector in ``items``, do not count; users without any
    other rating get no vector.
    """
    known = items.select(F.col("id").alias("business_id"), F.col("vector").cast("array<double>").alias("v"))
    rows = (ratings.filter(F.col("rating").isNotNull() & ~F.isnan("rating")).select("user_id", "business_id", "rating")
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti").join(known, "business_id"))
    v = F.col("v")
    products = [F.sum(v[i] * v[j]) for i in range(rank) for j in range(i, rank)]
    weighted = [F.sum(v[i] * F.col("rating")) for i in range(rank)]
    sums = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.array(*products).alias("products"),
                                       F.array(*weighted).alias("weighted"))
    return sums.mapInArrow(lambda batches: _solve(batches, rank, regularisation),
                           "user_id string, n_ratings long, vector array<double>")


def with_unused_index(users: DataFrame, factors: DataFrame) -> DataFrame:
    """``users`` with a ``userCol`` each that no row of the table ``factors`` has."""
    last = factors.agg(F.coalesce(F.max("userCol"), F.lit(-1))).first()[0]
    ids = dense_ids(users, "user_id", "_index")
    return users.join(ids, "user_id").withColumn("userCol", F.col("_index").cast("long") + F.lit(last + 1)).drop("_index")
