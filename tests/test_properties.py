"""Properties of operators that have no single right answer, or whose fast
paths must agree with their skew-proof paths."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forkline.operators import profile
from forkline.operators.profile import exact_quantiles
from forkline.operators.ranking import global_rank, rank_within
from forkline.plans import datasets as D
from forkline.plans import monitoring as M
from forkline.plans import profiling as P

from conftest import duck


def test_range_ranking_matches_window(spark):
    df = spark.range(3000).select((F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 7)).alias("g"),
                                  ((F.col("id") * 7919) % 3001).alias("o"))
    fast = rank_within(df, ["g"], ["o"], "rn", "n")
    spread = rank_within(df, ["g"], ["o"], "rn", "n", max_group_rows=100)
    want = df.withColumn("e", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    for got in (fast, spread):
        joined = got.join(want, ["g", "o"]).collect()
        assert len(joined) == 3000
        assert all(r.rn == r.e for r in joined)
        sizes = {r.g: r.n for r in joined}
        assert sizes[0] == 2000 + sum(1 for i in range(2000, 3000) if i % 7 == 0)


def test_global_rank_is_a_permutation(spark):
    df = spark.range(500).select(((F.col("id") * 31) % 500).alias("k"))
    ranks = sorted(r["rank"] for r in global_rank(df, ["k"]).collect())
    assert ranks == list(range(1, 501))


def test_exact_quantiles_spread_path_matches_percentile(spark):
    df = spark.range(2001).select((F.col("id") % 3).alias("g"), ((F.col("id") * 37) % 1000 / 10.0).alias("v"))
    probs = {"p25": 0.25, "p50": 0.5, "p99": 0.99}
    a = {r.g: r for r in exact_quantiles(df, "v", ["g"], probs).collect()}
    b = {r.g: r for r in exact_quantiles(df, "v", ["g"], probs, max_in_memory=10).collect()}
    for g in a:
        assert a[g].n == b[g].n
        for name in probs:
            assert a[g][name] == pytest.approx(b[g][name])


def test_approximate_distinct_counts_within_five_percent(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.execute(P.APPROX_DISTINCT_USERS_BY_CITY_SQL).fetchall())
    got = {r.city: r.approx_users for r in P.approx_distinct_users_by_city_job(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    dau = dict(con.execute("SELECT CAST(ts AS DATE), count(DISTINCT user_id) FROM request_log "
                           "WHERE handler = '/recommend' AND status = 200 AND user_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day: r.approx_users for r in M.approx_daily_active_users_job(spark, sf_dir).collect()}
    assert set(got) == set(dau)
    assert all(abs(got[d] - dau[d]) <= 0.05 * dau[d] for d in dau)


def test_approximate_latency_ranks_within_one_percent(spark, sf_dir):
    con = duck(sf_dir)
    rows = con.execute("SELECT DISTINCT log_id, CAST(ts AS DATE) AS day, deployment, duration_s FROM request_log "
                       "WHERE handler = '/recommend' AND duration_s IS NOT NULL").df()
    for r in M.approx_latency_quantiles_job(spark, sf_dir).collect():
        vals = np.sort(rows[(rows.day == np.datetime64(r.day)) & (rows.deployment == r.deployment)].duration_s.to_numpy())
        n = len(vals)
        assert r.n == n
        for p, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = np.searchsorted(vals, got / 1000.0 - 1e-12, "left")
            hi = np.searchsorted(vals, got / 1000.0 + 1e-12, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_bernoulli_split_share_and_cover(spark, sf_dir):
    out = D.bernoulli_split_job(spark, sf_dir)
    rows = out.collect()
    n = len(rows)
    assert n == len({r.review_id for r in rows})
    share = sum(r.split == "train" for r in rows) / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n)
    again = {r.review_id: r.split for r in D.bernoulli_split_job(spark, sf_dir).repartition(3).collect()}
    assert again == {r.review_id: r.split for r in rows}


def test_random_user_split_counts_and_repeatability(spark, sf_dir):
    kept, _ = D.k_core_rows(spark, sf_dir)
    per_user = {r.user_id: r.n for r in kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    from forkline.operators.splits import split_random_per_user
    a = split_random_per_user(kept)
    b = split_random_per_user(kept.repartition(5))
    got = {}
    for r in a.collect():
        got.setdefault(r.user_id, {}).setdefault(r.split, 0)
        got[r.user_id][r.split] += 1
    for user, n in per_user.items():
        want_train = math.floor(n * 0.6)
        want_val = math.floor(n * 0.8) - want_train
        assert got[user].get("train", 0) == want_train
        assert got[user].get("validation", 0) == want_val
    assert sorted((r.review_id, r.split) for r in a.collect()) == sorted((r.review_id, r.split) for r in b.collect())


def test_exact_shuffle_split_sizes_on_data(spark, sf_dir):
    out = D.exact_shuffle_split_job(spark, sf_dir)
    sizes = {r.split: r.n for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    h = math.ceil(0.3 * total)
    assert sizes == {"train": total - h, "test": math.ceil(h / 2), "validation": h - math.ceil(h / 2)}


def test_sample_map_points_is_a_seeded_sample(spark, sf_dir):
    a = P.sample_map_points_job(spark, sf_dir, n=50).collect()
    b = P.sample_map_points_job(spark, sf_dir, n=50).collect()
    assert len(a) == 50 == len({r.business_id for r in a})
    assert sorted(a) == sorted(b)
    everything = P.sample_map_points_job(spark, sf_dir, n=10 ** 6).count()
    eligible = duck(sf_dir).execute("SELECT count(*) FROM businesses WHERE latitude IS NOT NULL "
                                    "AND longitude IS NOT NULL").fetchone()[0]
    assert everything == eligible


def test_resplit_keeps_original_rows_and_warm_businesses(spark, sf_dir):
    out = D.resplit_interactions_job(spark, sf_dir)
    rows = out.collect()
    assert len(rows) == len({r.review_id for r in rows})
    assert len(rows) == len({(r.user_id, r.business_id, r.stars) for r in rows})
    train_items = {r.business_id for r in rows if r.split == "train"}
    assert all(r.business_id in train_items for r in rows if r.split != "train")
    source = {r.review_id: r for r in D.build_interaction_dataset(spark, sf_dir).collect()}
    for r in rows:
        s = source[r.review_id]
        assert (s.user_id, s.business_id, s.stars, s.date) == (r.user_id, r.business_id, r.stars, r.date)


def test_resplit_fails_without_key_columns(spark):
    df = spark.createDataFrame([("r", "u", 1.0)], "review_id string, user_id string, stars double")
    with pytest.raises(ValueError):
        D.resplit_interactions(df)


def test_quantiles_of_large_groups_are_found_by_counting(spark, monkeypatch):
    monkeypatch.setattr(profile, "RANGE_PARTS", 64)
    rng = np.random.default_rng(6)
    inf = float("inf")
    groups = {"tail": np.exp(rng.normal(0, 3, 900)), "same": np.full(500, 7.0), "ties": rng.integers(0, 4, 700) * 1.0,
              "huge": np.concatenate([rng.normal(size=300), [inf] * 20, [-inf] * 20, [1e308, -1e308]]), "few": np.array([3.0, 1.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("few", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.999, "e": 1.0}
    found = {r.g: r for r in exact_quantiles(df, "v", ["g"], probs, max_in_memory=10).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        values = sorted(values)
        assert found[g].n == len(values)
        for name, p in probs.items():
            at = (len(values) - 1) * p
            low, high = values[math.floor(at)], values[math.ceil(at)]
            assert found[g][name] == pytest.approx(low if low == high else low + (high - low) * (at - math.floor(at)), rel=1e-12)
    one = exact_quantiles(df.filter("g = 'tail'"), "v", [], {"m": 0.5}, max_in_memory=10).collect()
    assert [(r.n, r.m) for r in one] == [(900, pytest.approx(np.median(groups["tail"])))]
