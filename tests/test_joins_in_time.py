"""As-of joins, simultaneous calls and new users' vectors against direct computation, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkline.operators.asof import latest_before
from forkline.operators.fold_in import fold_in_users, with_unused_index
from forkline.operators.service import calls_at_starts
from forkline.plans.common import factor_vectors, rated_restaurant_reviews
from forkline.plans.models_train import fold_in_new_users

RNG = random.Random(8)


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_before_equals_a_comparison_of_all_pairs(spark, partitions):
    """One key holds most rows, so that it fills several partitions."""
    key = lambda: RNG.choice(["hot"] * 12 + ["a", "b", "c", None])
    states = [(key(), RNG.choice([*range(40), None]), n) for n in range(300)]
    events = [(key(), RNG.choice([*range(45), None]), n) for n in range(200)]
    found = latest_before(spark.createDataFrame(events, "k string, at int, event int"),
                          spark.createDataFrame(states, "k string, since int, state int"), ["k"], "at", "since", ["state"],
                          partitions)
    want = []
    for k, at, event in events:
        earlier = [(since, state) for other, since, state in states
                   if k is not None and at is not None and since is not None and other == k and since <= at]
        want += [(k, at, event, *max(earlier))] if earlier else []
    assert sorted(map(tuple, found.collect())) == sorted(want)
    none = spark.createDataFrame([], "k string, since int, state int")
    assert latest_before(spark.createDataFrame(events, "k string, at int, event int"), none, ["k"], "at", "since", ["state"]).count() == 0


def test_running_calls_are_carried_into_later_slices(spark):
    calls = [(RNG.choice("aab"), start, start + RNG.choice([1, 2, 5, 90])) for start in RNG.choices(range(200), k=150)]
    found = calls_at_starts(spark.createDataFrame(calls, "by string, start long, end long"), "by", "start", "end", 10)
    want = {(by, t, sum(b == by and s <= t < e for b, s, e in calls)) for by, t, _ in calls}
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_new_vectors_equal_a_direct_solution(spark, small_dir, tmp_path):
    users, items = factor_vectors(spark, small_dir)
    vectors = {r.id: np.array(r.vector, float) for r in items.collect()}
    known = {r.id for r in users.collect()}
    ratings: dict[str, list] = {}
    for r in rated_restaurant_reviews(spark, small_dir).collect():
        if r.user_id not in known and r.business_id in vectors:
            ratings.setdefault(r.user_id, []).append((vectors[r.business_id], r.rating))
    found = {r.user_id: r for r in fold_in_new_users(spark, small_dir, str(tmp_path)).collect()}
    assert set(found) == set(ratings) and ratings
    for user, rows in ratings.items():
        v, stars = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        direct = np.linalg.solve(v.T @ v + 0.01 * len(rows) * np.eye(10), v.T @ stars)
        assert found[user].n_ratings == len(rows) and np.allclose(found[user].vector, direct, atol=1e-9)
    written = spark.read.option("header", True).csv(str(tmp_path / "user_factors")).collect()
    taken = {r.userCol for r in spark.read.parquet(f"{small_dir}/user_factors.parquet").collect()}
    assert len({int(r.userCol) for r in written} - taken) == len(written) == len(found)
    assert all(np.allclose([float(x) for x in r.features.split(",")], found[r.user_id].vector) for r in written)


def test_missing_ratings_and_businesses_do_not_count(spark):
    items = spark.createDataFrame([("b", [1.0, 0.0]), ("c", [0.0, 2.0])], "id string, vector array<double>")
    users = spark.createDataFrame([("old", [1.0, 1.0])], "id string, vector array<double>")
    rows = [("new", "b", 3.0), ("new", "b", None), ("new", "x", 5.0), ("new", "c", float("nan")), ("old", "b", 1.0),
            ("lost", "x", 4.0), (None, "b", 2.0)]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    found = {r.user_id: r for r in fold_in_users(ratings, users, items, rank=2).collect()}
    assert set(found) == {"new", None} and found["new"].n_ratings == 1
    assert found["new"].vector == pytest.approx([3 / 1.01, 0.0])
    assert fold_in_users(ratings.filter("false"), users, items, rank=2).count() == 0
    no_factors = spark.createDataFrame([], "userCol long")
    assert with_unused_index(ratings.select("user_id").dropna().distinct(), no_factors).agg(F.min("userCol")).first()[0] == 0
