"""Explicit-feedback matrix factorisation with Spark ML's ALS.

ALS needs dense integer ids; they come from the range-partitioned id
mapping, so no id is assigned by one task. Factors leave the model as
``array<float>`` columns and go back to their original ids by joins.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.ranking import global_rank
from forkline.session import checkpoint_root


@dataclass(frozen=True)
class AlsParams:
    """ALS settings; the defaults are the production preset."""
    rank: int = 10
    max_iter: int = 15
    reg_param: float = 0.1
    nonnegative: bool = True
    seed: int = 42
    checkpoint_interval: int = 5

    def as_dict(self) -> dict:
        return asdict(self)


def dense_ids(values: DataFrame, col: str, out: str) -> DataFrame:
    """``col -> out``: 0-based indexes of the distinct values in code-point order."""
    distinct = values.select(col).distinct()
    ranked = global_rank(distinct, [F.col(col).cast("binary")], "_r")
    return ranked.select(col, (F.col("_r") - 1).cast("int").alias(out))


def encode_ratings(rows: DataFrame, user_map: DataFrame, item_map: DataFrame,
                   user: str = "user_id", item: str = "business_id", rating: str = "rating") -> DataFrame:
    """``(userCol int, itemCol int, rating float)`` plus the original columns; unmapped ids drop out."""
    return (rows.join(user_map, user).join(item_map, item)
            .withColumn("rating", F.col(rating).cast("float")))


def fit_als(ratings: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit ALS on ``userCol, itemCol, rating``; cold-start predictions are dropped.

    ALS checkpoints its factor lineage every ``checkpoint_interval``
    iterations into the shared checkpoint folder.
    """
    checkpoint_root(ratings.sparkSession)
    als = ALS(rank=params.rank, maxIter=params.max_iter, regParam=params.reg_param,
              nonnegative=params.nonnegative, seed=params.seed, userCol="userCol", itemCol="itemCol",
              ratingCol="rating", coldStartStrategy="drop", implicitPrefs=False,
              checkpointInterval=params.checkpoint_interval)
    return als.fit(ratings)


def decode_factors(model: ALSModel, user_map: DataFrame, item_map: DataFrame,
                   user: str = "user_id", item: str = "business_id") -> DataFrame:
    """``kind, id, vector`` for every user and item of the model."""
    users = (model.userFactors.join(user_map, model.userFactors["id"] == user_map["userCol"])
             .select(F.lit("user").alias("kind"), F.col(user).alias("id"),
                     F.col("features").cast("array<float>").alias("vector")))
    items = (model.itemFactors.join(item_map, model.itemFactors["id"] == item_map["itemCol"])
             .select(F.lit("item").alias("kind"), F.col(item).alias("id"),
                     F.col("features").cast("array<float>").alias("vector")))
    return users.unionByName(items)


def evaluate_predictions(pred: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_scored, mse, rmse, mae, r2`` over rows with a finite prediction."""
    scored = pred.filter(F.col(prediction).isNotNull() & ~F.isnan(prediction))
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sum(err * err).alias("_sse"),
                     F.sum(F.abs(err)).alias("_sae"), F.var_pop(label).alias("_v"))
    sst = F.col("_v") * F.col("n_scored")
    return agg.select(F.col("n_scored").cast("long"), (F.col("_sse") / F.col("n_scored")).alias("mse"),
                      F.sqrt(F.col("_sse") / F.col("n_scored")).alias("rmse"),
                      (F.col("_sae") / F.col("n_scored")).alias("mae"),
                      F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))
