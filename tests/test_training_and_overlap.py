"""Choice and comparison of models, overlapping audiences, and ratings under a stream that stops and starts."""

from __future__ import annotations

import os
import shutil
from itertools import permutations

from pyspark.sql import functions as F

from forkline.operators.factorization import AlsParams
from forkline.operators.overlap import most_overlapping
from forkline.plans.datasets import build_interaction_dataset
from forkline.plans.live_ratings import LIVE_BUSINESS_RATINGS_SQL, live_business_ratings
from forkline.plans.models_train import tune_factor_model
from forkline.sources.tables import table_path

from conftest import assert_same_rows, duck


def test_overlap_is_the_same_when_a_block_is_spread_over_tasks(spark):
    members = {"a": "stuvw", "b": "stu", "c": "uvwx", "d": "x", "e": "y", "f": "stu"}
    rows = [(m, i) for i, of_item in members.items() for m in of_item] * 2 + [(None, "a"), ("s", None)]
    expected = {}
    for item, other in permutations(members, 2):
        common = len(set(members[item]) & set(members[other]))
        if common:
            expected.setdefault(item, []).append((-common / len(set(members[item]) | set(members[other])), other, common))
    expected = {(i, rank, o, n, -s) for i, found in expected.items() for rank, (s, o, n) in enumerate(sorted(found)[:2], 1)}
    frame = spark.createDataFrame(rows, "member string, item string")
    for entries in (1, 1000):
        assert {tuple(r) for r in most_overlapping(frame, "member", "item", 2, entries).collect()} == expected
    assert most_overlapping(frame.filter("false"), "member", "item").collect() == []


def test_ratings_do_not_depend_on_stops_or_on_the_order_of_files(spark, small_dir, tmp_path):
    feed = spark.read.parquet(table_path(small_dir, "review_feed"))
    files = [row[0] for row in feed.select("feed_file").distinct().orderBy(F.desc("feed_file")).collect()]
    source, out = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()
    for part in range(3):  # later days arrive first
        staged = str(tmp_path / f"part{part}")
        feed.filter(F.col("feed_file").isin(files[part::3])).coalesce(1).write.parquet(staged)
        name = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        shutil.copy(os.path.join(staged, name), source / f"{part}.parquet")
        ratings = live_business_ratings(spark, small_dir, str(source), out, max_files_per_trigger=1)
    assert_same_rows(ratings, duck(small_dir).execute(LIVE_BUSINESS_RATINGS_SQL).df(), ["business_id"])


def test_test_ratings_influence_neither_models_nor_choice(spark, sf_dir, tmp_path):
    rows = build_interaction_dataset(spark, sf_dir)
    changed = rows.withColumn("stars", F.when(F.col("split") == "test", 6 - F.col("stars")).otherwise(F.col("stars")))
    grid = (AlsParams(max_iter=3), AlsParams(max_iter=3, reg_param=0.01, nonnegative=False))
    found, other = (tune_factor_model(r, out, grid).collect() for r, out in ((rows, str(tmp_path / "tuned")), (changed, None)))
    spread = rows.filter("split = 'train'").agg(F.stddev_pop("stars")).first()[0]
    assert [r.chosen for r in found].count(True) == 1 and all(r.train_rmse < spread for r in found)
    best = min(found, key=lambda r: r.validation_rmse)
    assert best.chosen and best.test_rmse is not None and all(r.test_rmse is None for r in found if not r.chosen)
    for a, b in zip(found, other):
        assert a.chosen == b.chosen and abs(a.validation_rmse - b.validation_rmse) < 1e-4
    assert {"model", "run", "user_factors", "item_factors"} <= set(os.listdir(tmp_path / "tuned"))
    none = tune_factor_model(rows.filter("split <> 'validation'"), grid=grid[:1]).first()
    assert none.validation_rmse is None and not none.chosen
    assert tune_factor_model(rows.filter("false"), grid=grid[:1]).first().train_rmse is None
