"""Training-data jobs: restaurant reviews to filtered, split interaction tables.

Each public function taking ``(spark, data_dir)`` is a complete job over a
folder of Parquet tables and returns its result as a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare the two.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.categories import (category_vocabulary, multi_hot, vocabulary_labels,
                                           wide_categories)
from forkline.operators.kcore import k_core
from forkline.operators.prepare import dedup_repeat_ratings, unique_reviews
from forkline.operators.ranking import global_rank
from forkline.operators.splits import (TEST, TRAIN, VALIDATION, split_bernoulli,
                                       split_chronological, split_exact, split_random_per_user,
                                       split_report, split_temporal, warm_start)
from forkline.functions.columns import parse_review_date
from forkline.plans.common import (FACTOR_VECTORS_SQL, RESTAURANT_REVIEWS_SQL, RESTAURANTS_SQL, factor_vectors,
                                   rated_restaurant_reviews, restaurants, table)
from forkline.session import materialize, materialize_table, work_path
from forkline.sources.writers import write_parquet, write_splits_csv, write_vocabulary

log = logging.getLogger(__name__)

SPLITS = (TRAIN, VALIDATION, TEST)


# ---------------------------------------------------------------- catalogue

def filter_restaurants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that are restaurants or sell food, with their city as stored."""
    return restaurants(spark, data_dir)


FILTER_RESTAURANTS_SQL = RESTAURANTS_SQL


def restaurant_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique reviews of restaurants: ``review_id, user_id, business_id, rating, date``."""
    return rated_restaurant_reviews(spark, data_dir, rated_only=False)


RESTAURANT_REVIEWS_JOB_SQL = RESTAURANT_REVIEWS_SQL


def category_vocabulary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequent category labels of restaurants with a stable index.

    The vocabulary is also written as one JSON document, to ``out_dir`` or to
    the work folder.
    """
    vocab, _ = materialize(category_vocabulary(restaurants(spark, data_dir, ("categories",))), name="vocabulary")
    write_vocabulary(vocab, os.path.join(out_dir or work_path(spark, "vocabulary"), "vocabulary"))
    return vocab


CATEGORY_TOKENS_SQL = f"""
SELECT regexp_replace(t, '^\\s+|\\s+$', '', 'g') AS category
FROM (SELECT unnest(string_split(categories, ',')) AS t FROM businesses
      WHERE business_id IN (SELECT business_id FROM ({RESTAURANTS_SQL})) AND categories IS NOT NULL)
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH c AS (SELECT category, count(*) AS cnt FROM ({CATEGORY_TOKENS_SQL}) GROUP BY category
           HAVING count(*) >= 10 AND NOT contains(category, 'Restaurant'))
SELECT category, CAST(row_number() OVER (ORDER BY CAST(category AS BLOB)) - 1 AS INTEGER) AS idx,
       cnt, CAST(count(*) OVER () AS INTEGER) AS n
FROM c
"""


def business_category_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's categories as a 0/1 vector over the vocabulary."""
    rest = restaurants(spark, data_dir, ("business_id", "city", "categories"))
    labels = vocabulary_labels(category_vocabulary(rest))
    return multi_hot(rest, labels, "categories", "vec").select("business_id", "city", "vec")


BUSINESS_CATEGORY_VECTORS_SQL = f"""
WITH v AS ({CATEGORY_VOCABULARY_SQL}),
r AS (SELECT business_id, city, categories FROM businesses
      WHERE business_id IN (SELECT business_id FROM ({RESTAURANTS_SQL}))),
t AS (SELECT business_id, regexp_replace(unnest(string_split(categories, ',')), '^\\s+|\\s+$', '', 'g') AS category
      FROM r WHERE categories IS NOT NULL),
hit AS (SELECT DISTINCT t.business_id, v.idx FROM t JOIN v USING (category))
SELECT r.business_id, r.city,
       list_transform(range(0, (SELECT count(*) FROM v)),
                      lambda i: CASE WHEN list_contains(coalesce(h.idxs, []), i) THEN 1.0 ELSE 0.0 END) AS vec
FROM r LEFT JOIN (SELECT business_id, list(idx) AS idxs FROM hit GROUP BY business_id) h USING (business_id)
"""


# ----------------------------------------------------------- review filters

def dedup_repeat_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per (user, business, stars), the earliest by (date, review_id)."""
    rows = unique_reviews(table(spark, data_dir, "reviews"),
                          ["review_id", "user_id", "business_id", "stars", "date"])
    rows = rows.filter(F.col("stars").isNotNull()).withColumn("date", parse_review_date(F.col("date")))
    return dedup_repeat_ratings(rows)


DEDUP_REPEAT_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, stars,
                  strptime(date, '%Y-%m-%d %H:%M:%S') AS date FROM reviews WHERE stars IS NOT NULL)
SELECT review_id, user_id, business_id, stars, date FROM r
QUALIFY row_number() OVER (PARTITION BY user_id, business_id, stars ORDER BY date, review_id) = 1
"""


def k_core_rows(spark: SparkSession, data_dir: str, report: list[int] | None = None) -> tuple[DataFrame, int]:
    """Rated restaurant reviews after the 3-core filter, with the rounds run."""
    rows = rated_restaurant_reviews(spark, data_dir)
    return k_core(rows, 3, 3, 10, report=report)


def k_core_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated restaurant reviews whose user and business both keep >= 3 rows."""
    report: list[int] = []
    kept, rounds = k_core_rows(spark, data_dir, report)
    log.info("k-core rows after each round: %s", report)
    return kept.withColumn("rounds", F.lit(rounds).cast("int"))


def _k_core_sql(source: str, user: str = "user_id", item: str = "business_id", rounds: int = 10) -> str:
    """Unrolled k-core rounds over ``source`` in DuckDB (a round after
    convergence changes nothing, so ten unconditional rounds are exact)."""
    ctes = [f"r0 AS MATERIALIZED ({source})"]
    for i in range(1, rounds + 1):
        ctes.append(
            f"u{i} AS MATERIALIZED (SELECT * FROM r{i-1} QUALIFY count(*) OVER (PARTITION BY {user}) >= 3), "
            f"r{i} AS MATERIALIZED (SELECT * FROM u{i} QUALIFY count(*) OVER (PARTITION BY {item}) >= 3)")
    counts = " UNION ALL ".join(f"SELECT {i} AS i, count(*) AS c FROM r{i}" for i in range(rounds + 1))
    ctes.append(f"cnt AS ({counts})")
    ctes.append("conv AS (SELECT coalesce(min(b.i), 10) AS rounds FROM cnt a JOIN cnt b ON b.i = a.i + 1 "
                "WHERE a.c = b.c)")
    return "WITH " + ", ".join(ctes) + f" SELECT r{rounds}.*, CAST((SELECT rounds FROM conv) AS INTEGER) AS rounds FROM r{rounds}"


K_CORE_FILTER_SQL = _k_core_sql(f"SELECT * FROM ({RESTAURANT_REVIEWS_SQL}) WHERE rating IS NOT NULL")


# ------------------------------------------------------------------- splits

def chronological_split_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The chronological split of the 3-core rows, before and after the business check.

    The split before the check is written once, since both results read it.
    """
    kept, _ = k_core_rows(spark, data_dir)
    before, _ = materialize(split_chronological(kept), name="chronological")
    return before, warm_start(before, ("business_id",))


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user by time 60/20/20, then hold-out rows of businesses unseen in train dropped."""
    return chronological_split_parts(spark, data_dir)[1]


_CHRONO_BEFORE_SQL = f"""
WITH k AS ({_k_core_sql(f"SELECT * FROM ({RESTAURANT_REVIEWS_SQL}) WHERE rating IS NOT NULL")}),
r AS (SELECT review_id, user_id, business_id, rating, date,
             row_number() OVER (PARTITION BY user_id ORDER BY date, review_id) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n FROM k)
SELECT review_id, user_id, business_id, rating, date,
       CASE WHEN rn <= greatest(floor(n * 0.6), 1) THEN 'train'
            WHEN rn <= greatest(floor(n * 0.6), 1) + greatest(floor(n * 0.2), 1) THEN 'validation'
            ELSE 'test' END AS split
FROM r WHERE n >= 3
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH b AS ({_CHRONO_BEFORE_SQL})
SELECT * FROM b WHERE split = 'train'
   OR business_id IN (SELECT business_id FROM b WHERE split = 'train')
"""


def split_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users and businesses per chronological split and of the rows the check dropped."""
    before, after = chronological_split_parts(spark, data_dir)
    dropped = before.join(after.select("review_id"), "review_id", "left_anti")
    return split_report(after, dropped)


SPLIT_REPORT_SQL = f"""
WITH b AS ({_CHRONO_BEFORE_SQL}),
a AS (SELECT * FROM b WHERE split = 'train' OR business_id IN (SELECT business_id FROM b WHERE split = 'train')),
d AS (SELECT 'dropped' AS split, user_id, business_id FROM b WHERE review_id NOT IN (SELECT review_id FROM a)),
u AS (SELECT split, user_id, business_id FROM a UNION ALL SELECT * FROM d),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test'), ('dropped')) t(split))
SELECT names.split, CAST(count(u.split) AS BIGINT) AS n_rows, CAST(count(DISTINCT u.user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT u.business_id) AS BIGINT) AS n_businesses
FROM names LEFT JOIN u USING (split) GROUP BY names.split
"""


def temporal_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user by time at the 70% and 85% points: train, validation, production."""
    rows = rated_restaurant_reviews(spark, data_dir, rated_only=False)
    return split_temporal(rows)


TEMPORAL_SPLIT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date, review_id) AS rn,
                  count(*) OVER (PARTITION BY user_id) AS n FROM ({RESTAURANT_REVIEWS_SQL}))
SELECT review_id, user_id, business_id, rating, date,
       CASE WHEN rn <= floor(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE)) THEN 'train'
            WHEN rn <= floor(CAST(n AS DOUBLE) * CAST(0.85 AS DOUBLE)) THEN 'validation'
            ELSE 'production' END AS split
FROM r WHERE n >= 3
"""


def random_user_split_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Per user in a seeded random order 60/20/20, then the business check."""
    kept, _ = k_core_rows(spark, data_dir)
    return warm_start(split_random_per_user(kept, 0.6, 0.2, seed), ("business_id",))


def bernoulli_split_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """About 80/20 train/test by an independent seeded draw per rated restaurant review."""
    rows = rated_restaurant_reviews(spark, data_dir)
    return split_bernoulli(rows.select("review_id"), 0.8, seed)


# ------------------------------------------------------ interaction dataset

def interaction_dataset(rest: DataFrame, rows: DataFrame, out_dir: str | None = None,
                        report: dict | None = None) -> DataFrame:
    """Chronological train / validation / test splits of restaurant reviews.

    ``rest`` are the restaurants (``business_id, city, categories``), ``rows`` their rated reviews, each once
    (``review_id, user_id, business_id, stars, date``).

    Steps: the category vocabulary; the 3-core; a 60/20/20 split per user by time; hold-out
    rows of businesses without training rows dropped; city and category
    vector attached last, so the wide columns never enter a shuffle.

    The result is written once to the work folder (rows per split observed
    on the way) and returned from there. With ``out_dir`` the vocabulary
    JSON and the header CSVs of the non-empty splits (category vector
    widened to ``category_0..N-1``) are written too. Rows left after each
    k-core round go to the log and to ``report``.
    """
    vocab = category_vocabulary(rest)
    rounds: list[int] = []
    # The vocabulary is a separate small job; it runs while the k-core rounds do.
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(vocabulary_labels, vocab)
        kept, _ = k_core(rows, 3, 3, 10, report=rounds)
        labels = pending.result()
    log.info("k-core rows after each round: %s", rounds)
    split = warm_start(split_chronological(kept), ("business_id",))
    items = multi_hot(rest, labels, "categories", "categories")
    out = (split.join(items, "business_id", "left")
           .select("review_id", "user_id", "business_id", "stars", "date", "city", "categories", "split"))
    out, counts = materialize(out, *[F.count_if(F.col("split") == s).alias(s) for s in SPLITS],
                              name="interactions")
    log.info("interaction rows per split: %s", counts)
    if report is not None:
        report.update({"k_core_rows": rounds, "n_categories": len(labels), "rows_per_split": counts})
    if out_dir:
        write_vocabulary(vocab, os.path.join(out_dir, "vocabulary"))
        write_splits_csv(wide_categories(out, len(labels)), os.path.join(out_dir, "splits"))
    return out


def build_interaction_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              report: dict | None = None) -> DataFrame:
    """``interaction_dataset`` over the catalogue and review tables of a folder."""
    return interaction_dataset(restaurants(spark, data_dir, ("business_id", "city", "categories")),
                               rated_restaurant_reviews(spark, data_dir).withColumnRenamed("rating", "stars"), out_dir, report)


def build_interaction_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction dataset, with its vocabulary and split files written to the work folder."""
    return build_interaction_dataset(spark, data_dir, work_path(spark, "interactions"))


BUILD_INTERACTION_DATASET_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}),
v AS ({CATEGORY_VOCABULARY_SQL}),
bv AS ({BUSINESS_CATEGORY_VECTORS_SQL})
SELECT s.review_id, s.user_id, s.business_id, s.rating AS stars, s.date, bv.city, bv.vec AS categories, s.split
FROM s LEFT JOIN bv USING (business_id)
"""


def resplit_interactions(rows: DataFrame, seed: int = 42, out_dir: str | None = None,
                         report: dict | None = None) -> DataFrame:
    """Re-split interaction rows: repeat ratings dropped, 3-core again, random 60/20/20 per user.

    Fails when a key column is missing. With ``out_dir`` the three splits are
    written as Parquet; per-split counts and the rows lost to the business
    check go to ``report``.
    """
    need = ["review_id", "user_id", "business_id", "stars", "date"]
    missing = [c for c in need if c not in rows.columns]
    if missing:
        raise ValueError(f"missing key columns: {missing}")
    dedup = dedup_repeat_ratings(rows.select(*need))
    kept, _ = k_core(dedup, 3, 3, 10)
    before = split_random_per_user(kept, 0.6, 0.2, seed)
    out = warm_start(before, ("business_id",))
    if out_dir or report is not None:
        before = materialize_table(before)
        out = warm_start(before, ("business_id",))
        if report is not None:
            dropped = before.join(out.select("review_id"), "review_id", "left_anti")
            report["splits"] = [r.asDict() for r in split_report(out, dropped).collect()]
        if out_dir:
            write_parquet(out, os.path.join(out_dir, "splits"), ["split"])
    return out


def resplit_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction rows re-split at random per user, splits written to the work folder."""
    rows = build_interaction_dataset(spark, data_dir)
    report: dict = {}
    out = resplit_interactions(rows, 42, work_path(spark, "resplit"), report)
    log.info("re-split rows, users and businesses per split: %s", report["splits"])
    return out


def exact_shuffle_split_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded global shuffle of the interaction rows cut at exact 70/15/15 sizes."""
    rows = build_interaction_dataset(spark, data_dir).select("review_id")
    return split_exact(rows, 0.3, 0.5, seed)


# ---------------------------------------------------------------- id maps

def build_id_mappings(rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Dense 0-based indexes of user and business ids in code-point order.

    Columns ``kind, id, idx``. The numbering is a range-partitioned global
    rank, so no single task sees all ids. With ``out_dir`` the user and item
    mappings are written as Parquet.
    """
    out = None
    for kind, col in (("user", "user_id"), ("item", "business_id")):
        ids = rows.select(F.col(col).alias("id")).distinct()
        ranked = global_rank(ids, [F.col("id").cast("binary")], "_r")
        part = ranked.select(F.lit(kind).alias("kind"), "id", (F.col("_r") - 1).alias("idx"))
        if out_dir:
            part = materialize_table(part)
            write_parquet(part.select(F.col("id").alias(col), F.col("idx").alias(f"{kind}Col")),
                          os.path.join(out_dir, f"{kind}_mapping"))
        out = part if out is None else out.unionByName(part)
    return out


def build_id_mappings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense user and item indexes of the interaction data, written as Parquet."""
    rows = build_interaction_dataset(spark, data_dir).select("user_id", "business_id")
    return build_id_mappings(rows, work_path(spark, "id_mappings"))


BUILD_ID_MAPPINGS_SQL = f"""
WITH d AS ({BUILD_INTERACTION_DATASET_SQL})
SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY CAST(user_id AS BLOB)) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM d)
UNION ALL
SELECT 'item', business_id, row_number() OVER (ORDER BY CAST(business_id AS BLOB)) - 1
FROM (SELECT DISTINCT business_id FROM d)
"""


# ------------------------------------------------------- enriched dataset

def build_enriched_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restaurant reviews with city and both latent vectors, split per user in time.

    Reviews keep null ratings; missing vectors stay null. The user's whole
    history is split at 70% / 85% into train, validation and production.
    With ``out_dir`` the result is written as Parquet partitioned by split.
    """
    rows = rated_restaurant_reviews(spark, data_dir, rated_only=False)
    split = split_temporal(rows)
    users, items = factor_vectors(spark, data_dir)
    city = restaurants(spark, data_dir)
    out = (split.join(city, "business_id", "left")
           .join(users.select(F.col("id").alias("user_id"), F.col("vector").alias("user_vector")),
                 "user_id", "left")
           .join(items.select(F.col("id").alias("business_id"), F.col("vector").alias("item_vector")),
                 "business_id", "left")
           .select("review_id", "user_id", "business_id", "rating", "date", "city",
                   "user_vector", "item_vector", "split"))
    if out_dir:
        path = os.path.join(out_dir, "enriched")
        write_parquet(out, path, ["split"])
        out = spark.read.parquet(path).select("review_id", "user_id", "business_id", "rating", "date",
                                              "city", "user_vector", "item_vector", "split")
    return out


def build_enriched_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched, time-split review table, written as Parquet by split."""
    return build_enriched_dataset(spark, data_dir, work_path(spark, "enriched"))


BUILD_ENRICHED_DATASET_SQL = f"""
WITH t AS ({TEMPORAL_SPLIT_SQL}),
v AS (SELECT kind, id, vector FROM ({FACTOR_VECTORS_SQL}))
SELECT t.review_id, t.user_id, t.business_id, t.rating, t.date, b.city,
       u.vector AS user_vector, i.vector AS item_vector, t.split
FROM t LEFT JOIN ({RESTAURANTS_SQL}) b USING (business_id)
LEFT JOIN (SELECT id, vector FROM v WHERE kind = 'user') u ON u.id = t.user_id
LEFT JOIN (SELECT id, vector FROM v WHERE kind = 'item') i ON i.id = t.business_id
"""
