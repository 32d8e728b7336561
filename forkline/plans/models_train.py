"""Model-training jobs: matrix factorisation of the ratings.

The fitted model, the factor exports and a run record are written to an
output folder; each job returns its result table.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.factorization import (AlsParams, decode_factors, dense_ids, encode_ratings,
                                              evaluate_predictions, fit_als)
from forkline.operators.fold_in import fold_in_users, with_unused_index
from forkline.operators.retrieval import predict_pairs
from forkline.operators.splits import TEST, TRAIN, VALIDATION, split_bernoulli, warm_start
from forkline.plans.common import factor_vectors, rated_restaurant_reviews, table
from forkline.plans.datasets import build_interaction_dataset
from forkline.session import materialize_table, work_path
from forkline.sources.factors import ITEM_SIDE, USER_SIDE
from forkline.sources.merged_table import commit_version, current_table
from forkline.sources.writers import write_factors

log = logging.getLogger(__name__)


def fit_als_on(rows: DataFrame, params: AlsParams, model_dir: str | None = None) -> DataFrame:
    """Fit ALS on every row (``user_id, business_id, rating``); returns ``kind, id, vector``."""
    ratings = rows.filter(F.col("rating").isNotNull()).select("user_id", "business_id", "rating")
    user_map = materialize_table(dense_ids(ratings, "user_id", "userCol"))
    item_map = materialize_table(dense_ids(ratings, "business_id", "itemCol"))
    encoded = materialize_table(encode_ratings(ratings, user_map, item_map)
                                .select("userCol", "itemCol", "rating"))
    model = fit_als(encoded, params)
    if model_dir:
        model.write().overwrite().save(model_dir)
    return decode_factors(model, user_map, item_map)


def fit_als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative rank-10 factors of every user and business of the rated restaurant reviews."""
    out = work_path(spark, "als")
    factors = fit_als_on(rated_restaurant_reviews(spark, data_dir), AlsParams(), os.path.join(out, "model"))
    return materialize_table(factors)


def train_factor_model(rows: DataFrame, out_dir: str | None = None, params: AlsParams = AlsParams(),
                       holdout: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit ALS on about 80% of the interaction rows and evaluate on the warm rest.

    Held-out rows are kept only when their user and, separately, their
    business have training rows. Predictions are factor dot products,
    unclipped; unscored rows are dropped. Returns one run row; with
    ``out_dir`` the model, both factor tables (CSV, original ids) and the
    run record (JSON) are written.
    """
    ratings = rows.select("review_id", "user_id", "business_id", F.col("stars").alias("rating"))
    user_map = materialize_table(dense_ids(ratings, "user_id", "userCol"))
    item_map = materialize_table(dense_ids(ratings, "business_id", "itemCol"))
    encoded = encode_ratings(ratings, user_map, item_map)
    split = split_bernoulli(encoded, 1.0 - holdout, seed, labels=(TRAIN, "test"))
    split = materialize_table(warm_start(split, ("user_id", "business_id")))
    train = split.filter(F.col("split") == TRAIN).select("userCol", "itemCol", "rating")
    test = split.filter(F.col("split") == "test").select("userCol", "itemCol", "rating")
    model = fit_als(train, params)
    metrics = evaluate_predictions(model.transform(test))
    counts = split.groupBy().agg(F.count_if(F.col("split") == TRAIN).alias("n_train"),
                                 F.count_if(F.col("split") == "test").alias("n_test"))
    row_m = metrics.first().asDict()
    row_c = counts.first().asDict()
    record = {"rank": params.rank, "max_iter": params.max_iter, "reg_param": params.reg_param,
              "n_train": int(row_c["n_train"]), "n_test": int(row_c["n_test"]), **row_m}
    log.info("factor model run: %s", record)
    spark = rows.sparkSession
    run = spark.createDataFrame([record], "rank int, max_iter int, reg_param double, n_train bigint, "
                                          "n_test bigint, n_scored bigint, mse double, rmse double, "
                                          "mae double, r2 double")
    if out_dir:
        model.write().overwrite().save(os.path.join(out_dir, "model"))
        factors = decode_factors(model, user_map, item_map)
        write_factors(factors.filter(F.col("kind") == "user").withColumnRenamed("id", "user_id")
                      .join(user_map, "user_id"), os.path.join(out_dir, "user_factors"), "user_id", "userCol")
        write_factors(factors.filter(F.col("kind") == "item").withColumnRenamed("id", "business_id")
                      .join(item_map, "business_id"), os.path.join(out_dir, "item_factors"),
                      "business_id", "itemCol")
        run.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "run"))
    return run


def train_factor_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS on the interaction dataset with a random hold-out; model, factors and run written."""
    rows = build_interaction_dataset(spark, data_dir).select("review_id", "user_id", "business_id", "stars")
    return train_factor_model(rows, work_path(spark, "factor_model"))



def tables_in_service(spark: SparkSession, service_dir: str) -> str:
    """The folder whose factor tables the service reads at the moment."""
    return current_table(spark, service_dir).first()["folder"]


def put_in_service(spark: SparkSession, service_dir: str, folder: str) -> None:
    """Let the service read the factor tables in ``folder`` from now on.

    Both tables change at once, when the new entry is complete; a run that stops before leaves the old ones in service.
    """
    commit_version(spark.createDataFrame([(folder,)], "folder string").coalesce(1), service_dir)


def write_factor_tables(factors: DataFrame, out_dir: str) -> None:
    """``user_factors`` and ``item_factors`` with original ids, in the layout of the exported tables."""
    for kind, id_col, idx_col in (USER_SIDE, ITEM_SIDE):
        rows = factors.filter(F.col("kind") == kind).select(F.col("id").alias(id_col), "vector")
        write_factors(rows.join(dense_ids(rows, id_col, idx_col), id_col), os.path.join(out_dir, f"{kind}_factors"), id_col, idx_col)


def retrain_factor_model(ratings: DataFrame, users: DataFrame, items: DataFrame, holdout_from: str, out_dir: str,
                         service_dir: str | None = None, params: AlsParams = AlsParams()) -> DataFrame:
    """Fit a new factor model, compare it with the one in service on later reviews, and promote it if it is better.

    ``ratings`` (``user_id, business_id, stars, date``) before ``holdout_from`` train; of the others those
    count whose user and business both models know. ``users`` and ``items`` are the vectors in service. Returns one
    row: counts, errors and ``promoted``. The model and this record are written to ``out_dir``. A better model's
    factor tables are written there too and, with ``service_dir``, put in service; otherwise nothing changes there.
    """
    spark = ratings.sparkSession
    rows = materialize_table(ratings.select("user_id", "business_id", F.col("stars").cast("double").alias("rating"),
                                            (F.col("date") < F.lit(holdout_from).cast("timestamp_ntz")).alias("trains")), "ratings")
    train, later = rows.filter("trains"), rows.filter("NOT coalesce(trains, false)")
    names = ["n_train", "n_holdout", "n_compared", "train_rmse", "candidate_rmse", "current_rmse", "promoted"]
    result = dict.fromkeys(names) | {"n_train": train.count(), "n_holdout": later.count(), "n_compared": 0, "promoted": False}

    def error(prediction: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction) - F.col("rating")) ** 2))

    if result["n_train"]:
        factors = materialize_table(fit_als_on(train, params, os.path.join(out_dir, "model")), "factors")
        new_users, new_items = (factors.filter(F.col("kind") == kind).select("id", "vector") for kind in ("user", "item"))
        result["train_rmse"] = predict_pairs(train, new_users, new_items).agg(error("prediction")).first()[0]
        both = predict_pairs(later, new_users, new_items).withColumnRenamed("prediction", "candidate")
        both = predict_pairs(both, users, items).withColumnRenamed("prediction", "current")
        result["n_compared"], result["candidate_rmse"], result["current_rmse"] = both.agg(
            F.count(F.lit(1)), error("candidate"), error("current")).first()
        result["promoted"] = bool(result["n_compared"]) and result["candidate_rmse"] < result["current_rmse"]
    run = spark.createDataFrame([tuple(result.values())], "n_train bigint, n_holdout bigint, n_compared bigint, train_rmse double, "
                                                          "candidate_rmse double, current_rmse double, promoted boolean")
    log.info("retrained factor model: %s", result)
    run.select("*", *(F.lit(v).alias(k) for k, v in params.as_dict().items())).coalesce(1).write.mode("overwrite").json(
        os.path.join(out_dir, "run"))
    if result["promoted"]:
        write_factor_tables(factors, out_dir)
        if service_dir:
            put_in_service(spark, service_dir, out_dir)
    return run


TUNING_GRID = tuple(AlsParams(max_iter=iterations, reg_param=reg, nonnegative=sign)
                    for iterations in (10, 15) for reg in (0.01, 0.1) for sign in (True, False))
TUNING_SCHEMA = ("max_iter int, reg_param double, nonnegative boolean, train_rmse double, validation_rmse double, "
                 "chosen boolean, test_rmse double")


def tune_factor_model(rows: DataFrame, out_dir: str | None = None, grid: tuple[AlsParams, ...] = TUNING_GRID,
                      parallel_fits: int = 4) -> DataFrame:
    """Fit a factor model with each setting of ``grid`` on the training rows and choose by the validation error.

    ``rows`` have ``user_id, business_id, stars, split``. The test error is computed for the chosen model alone, after the
    choice. Returns one row for each setting; without validation rows none is chosen, and without training rows there
    are no errors. With ``out_dir`` the chosen model, its factor tables and this record are written.
    """
    spark = rows.sparkSession
    ratings = materialize_table(rows.select("user_id", "business_id", F.col("stars").alias("rating"), "split"), "ratings")
    train = ratings.filter(F.col("split") == TRAIN)
    user_map = materialize_table(dense_ids(train, "user_id", "userCol"), "users")
    item_map = materialize_table(dense_ids(train, "business_id", "itemCol"), "items")
    encoded = materialize_table(encode_ratings(ratings, user_map, item_map).select("userCol", "itemCol", "rating", "split"), "encoded")
    seen = encoded.filter(F.col("split") == TRAIN)

    def errors(model: ALSModel, *splits: str) -> dict[str, float]:
        scored = model.transform(encoded.filter(F.col("split").isin(*splits)))
        return dict(scored.groupBy("split").agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).collect())

    def fit(params: AlsParams) -> tuple[ALSModel, dict[str, float]]:
        model = fit_als(seen, params)
        return model, errors(model, TRAIN, VALIDATION)

    fitted = []
    if not seen.isEmpty():
        with ThreadPoolExecutor(parallel_fits) as pool:
            fitted = list(pool.map(fit, grid))
    found = [error for _, error in fitted] or [{}] * len(grid)
    judged = [i for i, error in enumerate(found) if VALIDATION in error]
    best = min(judged, key=lambda i: found[i][VALIDATION], default=None)
    test_error = errors(fitted[best][0], TEST).get(TEST) if best is not None else None
    result = spark.createDataFrame(
        [(p.max_iter, p.reg_param, p.nonnegative, error.get(TRAIN), error.get(VALIDATION), i == best, test_error if i == best else None)
         for i, (p, error) in enumerate(zip(grid, found))], TUNING_SCHEMA)
    log.info("factor models tried: %s; chosen: %s", found, None if best is None else grid[best])
    if out_dir:
        result.coalesce(1).write.json(os.path.join(out_dir, "run"))
        if best is not None:
            fitted[best][0].save(os.path.join(out_dir, "model"))
            write_factor_tables(decode_factors(fitted[best][0], user_map, item_map), out_dir)
    return result


def tune_factor_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight settings of the factor model, compared on the validation split of the interaction dataset."""
    return tune_factor_model(build_interaction_dataset(spark, data_dir), work_path(spark, "tuned_factor_model"))


def fold_in_new_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vectors for reviewers without an exported one, from their own ratings and the exported business vectors.

    With ``out_dir`` they are also written in the layout of the exported user factors, each with an unused index.
    """
    users, items = factor_vectors(spark, data_dir)
    ratings = rated_restaurant_reviews(spark, data_dir)
    found = materialize_table(fold_in_users(ratings, users, items), "new_users")
    if out_dir:
        numbered = with_unused_index(found, table(spark, data_dir, "user_factors"))
        write_factors(numbered, os.path.join(out_dir, "user_factors"), "user_id", "userCol")
    return found


def fold_in_new_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors for new reviewers, written to the work folder as user factors."""
    return fold_in_new_users(spark, data_dir, work_path(spark, "new_users"))
