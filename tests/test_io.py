"""Writers and readers: what is written reads back the same."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from forkline.plans import datasets as D
from forkline.plans import models_train as T
from forkline.sources.factors import usable_factors
from forkline.sources.tables import BUSINESSES, read_csv, read_jsonl, read_table
from forkline.sources.writers import write_factors


def test_jsonl_round_trip(spark, small_dir, tmp_path):
    src = read_table(spark, small_dir, "businesses")
    src.write.json(str(tmp_path / "b"))
    back = read_jsonl(spark, str(tmp_path / "b"), BUSINESSES)
    assert sorted(back.collect()) == sorted(src.collect())


def test_interaction_outputs_round_trip(spark, small_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    report: dict = {}
    rows = D.build_interaction_dataset(spark, small_dir, out_dir, report)
    vocab_files = [f for f in os.listdir(os.path.join(out_dir, "vocabulary")) if f.endswith(".json")]
    doc = json.loads(open(os.path.join(out_dir, "vocabulary", vocab_files[0])).read())
    assert doc["n_categories"] == len(doc["category_columns"]) == len(doc["category_to_idx"])
    assert doc["category_columns"] == [f"category_{i}" for i in range(doc["n_categories"])]
    for split, n in report["rows_per_split"].items():
        folder = os.path.join(out_dir, "splits", f"split={split}")
        if n == 0:
            assert not os.path.exists(folder)
            continue
        back = read_csv(spark, folder)
        assert back.count() == n
        assert [c for c in back.columns if c.startswith("category_")] == doc["category_columns"]
        want = rows.filter(F.col("split") == split)
        got = {r.review_id: [r[c] for c in doc["category_columns"]] for r in back.collect()}
        for r in want.collect():
            assert [float(x) for x in got[r.review_id]] == r.categories


def test_factor_export_round_trip(spark, small_dir, tmp_path):
    vecs = usable_factors(read_table(spark, small_dir, "user_factors"), "user_id", "userCol")
    out = vecs.select(F.col("id").alias("user_id"), F.col("idx").alias("userCol"), "vector")
    write_factors(out, str(tmp_path / "f"), "user_id", "userCol")
    back = usable_factors(read_csv(spark, str(tmp_path / "f")), "user_id", "userCol")
    a = {r.id: r.vector for r in vecs.collect()}
    b = {r.id: r.vector for r in back.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == b[k] for k in a)


def test_saved_factor_model_loads(spark, small_dir, tmp_path):
    from pyspark.ml.recommendation import ALSModel
    from forkline.operators.factorization import AlsParams
    from forkline.plans.common import rated_restaurant_reviews
    T.fit_als_on(rated_restaurant_reviews(spark, small_dir), AlsParams(max_iter=2), str(tmp_path / "model"))
    model = ALSModel.load(str(tmp_path / "model"))
    assert model.rank == 10 and model.userFactors.count() > 0
