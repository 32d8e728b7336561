"""Jobs from raw files to a new model in service, on small tables and made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from forkline.plans import models_train as T
from forkline.plans.common import table
from forkline.plans.datasets import build_interaction_dataset
from forkline.plans.feed import refresh_interaction_dataset
from forkline.operators.factorization import AlsParams
from forkline.sources.factors import usable_factors
from forkline.sources.tables import USER_FACTORS, read_csv


def _feed(spark, *records) -> object:
    lines = [r if isinstance(r, str) else json.dumps(r) for r in records]
    return spark.createDataFrame([("f1", n, line) for n, line in enumerate(lines, 1)], "feed_file string, line_no long, line string")


def test_refresh_follows_the_newest_version_of_each_review(spark, small_dir, tmp_path):
    dumps = str(tmp_path / "dumps")
    for name in ("businesses", "reviews"):
        table(spark, small_dir, name).write.option("ignoreNullFields", "false").json(f"{dumps}/{name}")
    before = {r.review_id: r for r in build_interaction_dataset(spark, small_dir).collect()}
    report: dict = {}
    same = refresh_interaction_dataset(spark, dumps, table(spark, small_dir, "review_feed").filter("false"), report=report)
    assert {r.review_id: r for r in same.collect()} == before and report["k_core_rows"]
    old = next(r for r in before.values() if r.split == "train")
    edit = {"review_id": old.review_id, "user_id": old.user_id, "business_id": old.business_id, "text": "edited",
            "date": f"{old.date:%Y-%m-%d %H:%M:%S}", "stars": 1.0 if old.stars > 1 else 2.0}
    out = str(tmp_path / "out")
    after = {r.review_id: r for r in refresh_interaction_dataset(spark, dumps, _feed(spark, edit, edit, "{broken"), out).collect()}
    assert after.pop(old.review_id).stars == edit["stars"] and before.pop(old.review_id) and after == before
    assert sorted(r.reason for r in spark.read.parquet(out + "/quarantine").collect()) == ["malformed", "repeat"]
    unrated = refresh_interaction_dataset(spark, dumps, _feed(spark, {**edit, "stars": None}))
    assert unrated.filter(F.col("review_id") == old.review_id).isEmpty()


@pytest.fixture(scope="module")
def rated(spark):
    """Ratings that follow the business alone, the last of each user's in 2025."""
    rows = [(f"u{u}", f"b{b}", float(1 + b % 5), dt.datetime(2025 if b == u % 10 else 2024, 3, 1)) for u in range(30) for b in range(10)]
    return spark.createDataFrame(rows, "user_id string, business_id string, stars double, date timestamp_ntz")


def _vectors(spark, prefix: str, n: int, value: float):
    return spark.createDataFrame([(f"{prefix}{i}", [value] * 10) for i in range(n)], "id string, vector array<float>")


def test_only_a_better_model_goes_into_service(spark, rated, tmp_path, monkeypatch):
    service, new = str(tmp_path / "service"), str(tmp_path / "new")
    T.put_in_service(spark, service, "old tables")
    users, items = _vectors(spark, "u", 29, 0.1), _vectors(spark, "b", 10, 0.1)
    args = (rated, users, items, "2025-01-01 00:00:00")
    few = AlsParams(max_iter=5)
    with monkeypatch.context() as stopped:  # the run dies when all is written but the switch
        stopped.setattr(T, "commit_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            T.retrain_factor_model(*args, new, service, few)
    assert T.tables_in_service(spark, service) == "old tables"
    run = T.retrain_factor_model(*args, new, service, few).first()
    assert (run.n_train, run.n_holdout, run.n_compared, run.promoted) == (270, 30, 29, True)
    assert run.candidate_rmse < run.current_rmse and T.tables_in_service(spark, service) == new
    written = read_csv(spark, new + "/user_factors", USER_FACTORS)
    assert usable_factors(written, "user_id", "userCol").count() == 30
    worse = T.retrain_factor_model(rated.withColumn("stars", F.when(F.year("date") < 2025, 6 - F.col("stars")).otherwise(0.1)),
                                   *args[1:], str(tmp_path / "worse"), service, few).first()
    assert not worse.promoted and T.tables_in_service(spark, service) == new
    early = T.retrain_factor_model(*args[:3], "2020-01-01 00:00:00", str(tmp_path / "early"), service, few).first()
    assert tuple(early) == (0, 300, 0, None, None, None, False)
