"""Laws of the fitted models: factorisation and the rating network."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from forkline.operators.factorization import AlsParams
from forkline.plans import models_train as T
from forkline.plans.common import rated_restaurant_reviews
from forkline.plans.datasets import build_interaction_dataset


def _rmse_of_factors(factors, rows) -> float:
    users = factors.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("vector").alias("u"))
    items = factors.filter(F.col("kind") == "item").select(F.col("id").alias("business_id"), F.col("vector").alias("i"))
    pred = rows.join(users, "user_id").join(items, "business_id").select(
        "rating", F.aggregate(F.zip_with("u", "i", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x).alias("p"))
    return pred.agg(F.sqrt(F.avg((F.col("p") - F.col("rating")) ** 2))).first()[0]


def test_fit_als_laws(spark, small_dir):
    rows = rated_restaurant_reviews(spark, small_dir)
    a = T.fit_als_on(rows, AlsParams()).collect()
    b = {(r.kind, r.id): r.vector for r in T.fit_als_on(rows, AlsParams()).collect()}
    assert len(a) == rows.select("user_id").distinct().count() + rows.select("business_id").distinct().count()
    for r in a:
        assert len(r.vector) == 10 and all(math.isfinite(x) and x >= 0 for x in r.vector)
        assert np.allclose(r.vector, b[(r.kind, r.id)], atol=1e-3)
    std = rows.agg(F.stddev_pop("rating")).first()[0]
    factors = spark.createDataFrame([(r.kind, r.id, r.vector) for r in a], "kind string, id string, vector array<float>")
    assert _rmse_of_factors(factors, rows) < std


def test_factor_model_beats_the_mean_on_planted_ratings(spark, tmp_path):
    rng = np.random.default_rng(5)
    users, items = rng.uniform(0, 1.2, (80, 3)), rng.uniform(0, 1.2, (50, 3))
    rows = []
    for u in range(80):
        for i in rng.choice(50, 25, replace=False):
            stars = float(np.clip(np.rint(users[u] @ items[i] + 1), 1, 5))
            rows.append((f"r{u}_{i}", f"u{u}", f"b{i}", stars))
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double")
    run = T.train_factor_model(df, str(tmp_path / "out")).first()
    assert run.rmse == math.sqrt(run.mse)
    # r2 > 0 means the error is below that of the held-out mean, which no
    # other constant (the training mean included) beats.
    assert run.n_scored > 0 and run.r2 > 0
    assert (tmp_path / "out" / "user_factors").exists() and (tmp_path / "out" / "model").exists()
