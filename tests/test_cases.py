"""Small hand-worked cases for the operators, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forkline.functions.columns import parse_decimal_vector
from forkline.operators import evaluation as E
from forkline.operators import service
from forkline.operators.categories import category_vocabulary, tokenize_categories
from forkline.operators.kcore import k_core
from forkline.operators.prepare import dedup_repeat_ratings, filter_restaurants
from forkline.operators.profile import correlation_matrix, rating_summary
from forkline.operators.splits import (split_chronological, split_exact, split_random_per_user,
                                       split_temporal)


def test_restaurant_filter_is_a_case_insensitive_substring(spark):
    df = spark.createDataFrame([("a", "Seafood"), ("b", "RESTAURANTS"), ("c", "Bars"), ("d", None)],
                               "business_id string, categories string").withColumn("city", F.lit("x"))
    assert sorted(r.business_id for r in filter_restaurants(df).collect()) == ["a", "b"]


def test_tokens_keep_empty_and_repeated_labels(spark):
    df = spark.createDataFrame([("Pizza, Bars ,,Pizza",), (None,), ("\tTacos\n",)], "categories string")
    got = [r.tokens for r in tokenize_categories(df).collect()]
    assert got == [["Pizza", "Bars", "", "Pizza"], [], ["Tacos"]]


def test_vocabulary_threshold_exclusion_and_order(spark):
    rows = (["Pizza"] * 10 + ["Bars"] * 9 + ["Restaurants"] * 50 + ["restaurant supply"] * 10)
    df = spark.createDataFrame([(r,) for r in rows], "categories string")
    got = {r.category: (r.idx, r.n) for r in category_vocabulary(df).collect()}
    assert got == {"Pizza": (0, 2), "restaurant supply": (1, 2)}


def test_factor_text_parsing(spark):
    df = spark.createDataFrame([("1, 2.5",), ("1,x",), ("1,",), ("  ",), (None,), ("1e400,1",), ("nan,1",)],
                               "f string")
    got = [r.v for r in df.select(parse_decimal_vector(F.col("f"), 2).alias("v")).collect()]
    assert got[0] == [1.0, 2.5]
    assert got[1:] == [None] * 6


def test_k_core_rounds(spark):
    rows = [(f"{u}{i}", u, i) for u in "abc" for i in "xyz"] + [("dx", "d", "x"), ("dy", "d", "y"), ("dw", "d", "w")]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string")
    report: list[int] = []
    kept, rounds = k_core(df, report=report)
    assert kept.count() == 9
    assert report == [11, 9, 9] and rounds == 3
    assert {r.user_id for r in kept.collect()} == {"a", "b", "c"}


def _split_sizes(df, col="split"):
    return {r[col]: r["n"] for r in df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).collect()}


@pytest.mark.parametrize("n,chrono,rand,temporal", [
    (3, (1, 1, 1), (1, 1, 1), (2, 0, 1)),
    (4, (2, 1, 1), (2, 1, 1), (2, 1, 1)),
    (5, (3, 1, 1), (3, 1, 1), (3, 1, 1)),
    (6, (3, 1, 2), (3, 1, 2), (4, 1, 1)),
    (8, (4, 1, 3), (4, 2, 2), (5, 1, 2)),
    (10, (6, 2, 2), (6, 2, 2), (7, 1, 2)),
    (90, None, None, (62, 14, 14)),
])
def test_per_user_split_sizes(spark, n, chrono, rand, temporal):
    base = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(f"r{i:03d}", "u", "b", base + dt.timedelta(days=i)) for i in range(n)],
                               "review_id string, user_id string, business_id string, date timestamp_ntz")
    def sizes(out, names):
        got = _split_sizes(out)
        return tuple(got.get(x, 0) for x in names)
    if chrono:
        assert sizes(split_chronological(df), ("train", "validation", "test")) == chrono
        assert sizes(split_random_per_user(df), ("train", "validation", "test")) == rand
    assert sizes(split_temporal(df), ("train", "validation", "production")) == temporal


def test_chronological_split_follows_time(spark):
    base = dt.datetime(2020, 1, 1)
    rows = [(f"r{i}", "u", "b", base + dt.timedelta(days=-i)) for i in range(5)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, date timestamp_ntz")
    got = {r.review_id: r.split for r in split_chronological(df).collect()}
    assert got["r4"] == "train" and got["r0"] == "test"


def test_users_with_two_rows_are_dropped(spark):
    df = spark.createDataFrame([("r1", "u", "b", dt.datetime(2020, 1, 1)), ("r2", "u", "b", dt.datetime(2020, 1, 2))],
                               "review_id string, user_id string, business_id string, date timestamp_ntz")
    assert split_chronological(df).count() == 0
    assert split_temporal(df).count() == 0


def test_exact_shuffle_split_sizes(spark):
    df = spark.range(11).select(F.col("id").cast("string").alias("review_id"))
    assert _split_sizes(split_exact(df)) == {"train": 7, "validation": 2, "test": 2}


def test_repeat_ratings_keep_one_per_star_value(spark):
    df = spark.createDataFrame([("r1", "u", "b", 5.0, dt.datetime(2020, 1, 2)), ("r2", "u", "b", 5.0, dt.datetime(2020, 1, 1)),
                                ("r3", "u", "b", 4.0, dt.datetime(2020, 1, 3))],
                               "review_id string, user_id string, business_id string, stars double, date timestamp_ntz")
    assert sorted(r.review_id for r in dedup_repeat_ratings(df).collect()) == ["r2", "r3"]


def test_rounded_accuracy_rounds_half_to_even(spark):
    pairs = spark.createDataFrame([("m", 2.5, 2.0), ("m", 3.5, 4.0), ("m", 4.4, 5.0)],
                                  "model_version string, prediction double, label double")
    row = E.rounded_accuracy(pairs, ["model_version"]).first()
    assert (row.total, row.correct) == (3, 2)


def test_rating_summary(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (5.0,), (5.0,), (None,)], "rating double")
    row = rating_summary(df).first()
    assert (row.n, row.mean, row.mode) == (4, 3.0, 1.0)
    assert row.variance == pytest.approx(16 / 3)


def test_bucket_quantiles(spark):
    agg = spark.createDataFrame([(100, 50, 90, 100)], "n long, le_0_1 long, le_0_5 long, le_1_0 long")
    row = agg.select(*[(F.lit(1000.0) * service.bucket_quantile(q, F.col("n"))).alias(f"p{int(q * 100)}")
                       for q in (0.5, 0.95, 0.99)]).first()
    assert (row.p50, row.p95, row.p99) == (pytest.approx(100), pytest.approx(750), pytest.approx(950))


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 7.0, 7.0), (None, 1.0, 7.0)],
                               "a double, b double, c double")
    got = {(r.a, r.b): r.r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "b")] == pytest.approx(got[("b", "a")])
    assert got[("a", "b")] == pytest.approx(0.9933992677987828)


def test_expand_vector_pads_short_rows(spark):
    from forkline.operators.prepare import expand_vector
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, None), (5, [float("nan"), 1.0])],
                               "id int, v array<double>")
    got = {r.id: (r.v0, r.v1) for r in expand_vector(df, "v", "v").collect()}
    assert got == {1: (1.0, 2.0), 2: (3.0, 0.0), 3: (0.0, 0.0), 4: (0.0, 0.0), 5: (0.0, 1.0)}


def test_union_tables_fills_missing_columns(spark):
    from forkline.operators.prepare import union_tables
    a = spark.createDataFrame([("u", 1.0)], "user_id string, rating double")
    b = spark.createDataFrame([("v", "x")], "user_id string, city string")
    rows = sorted(union_tables(a, b).collect(), key=lambda r: r.user_id)
    assert [(r.user_id, r.rating, r.city) for r in rows] == [("u", 1.0, None), ("v", None, "x")]


def test_work_folder_without_a_checkpoint_setting():
    from forkline import session as S

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        def __init__(self, master):
            self.master, self.applicationId, self.dirs = master, f"app-{master}", []

        def getConf(self):
            return Conf()

        def getCheckpointDir(self):
            return self.dirs[-1] if self.dirs else None

        def setCheckpointDir(self, path):
            self.dirs.append(path)

    class Session:
        def __init__(self, master):
            self.conf, self.sparkContext = Conf(), Context(master)

    local = Session("local[2]")
    first = S.checkpoint_root(local)
    assert S.checkpoint_root(local) == first and local.sparkContext.dirs == [first + "/rdd"]
    with pytest.raises(RuntimeError):
        S.checkpoint_root(Session("spark://cluster:7077"))
