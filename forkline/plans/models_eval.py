"""Model-evaluation jobs over the scored reviews.

Pairs are the latest score per review and model version joined with the
review's stars. The ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators import evaluation as E
from forkline.operators.profile import box_summary, histogram
from forkline.plans.common import table


def _pairs(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return E.scored_pairs(table(spark, data_dir, "scored_reviews"), table(spark, data_dir, "reviews"), extra)


def _valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = table(spark, data_dir, "scored_reviews")
    return scored.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction"))


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R² of each model version's latest predictions against the stars."""
    return E.regression_metrics(_pairs(spark, data_dir), ["model_version"])


def rounded_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of predictions that round (half to even) to the given stars, per version."""
    return E.rounded_accuracy(_pairs(spark, data_dir), ["model_version"])


def compare_model_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and errors of every version on the reviews all versions scored."""
    versions = table(spark, data_dir, "scored_reviews").select("model_version").distinct()
    return E.compare_variants(_pairs(spark, data_dir), versions)


def model_error_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE per model version and city of the reviewed business."""
    pairs = _pairs(spark, data_dir, ("business_id",))
    cities = table(spark, data_dir, "businesses").select("business_id", "city")
    with_city = pairs.join(cities, "business_id", "left")
    return E.regression_metrics(with_city, ["model_version", "city"]).select(
        "model_version", "city", "n", "rmse", "mae")


def prediction_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of each version's predictions, empty bins included."""
    return histogram(_valid_scores(spark, data_dir), "prediction", ["model_version"], 10)


def prediction_box_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of each version's predictions."""
    return box_summary(_valid_scores(spark, data_dir), "prediction", ["model_version"])


def prediction_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly population stability index of each version's predictions against week 0."""
    vals = _valid_scores(spark, data_dir)
    t0 = E.first_midnight(vals)
    binned = vals.select("model_version", E.week_index(F.col("scored_at"), t0).alias("week"),
                         E.fixed_bin(F.col("prediction")).alias("bin"))
    return E.population_stability(binned, ["model_version"], "week")


def quality_gate_job(spark: SparkSession, data_dir: str, rmse_limit: float = 0.75,
                     mae_limit: float = 0.6) -> DataFrame:
    """Weekly error of each version on feedback, flagged past the rmse / mae limits."""
    t0 = E.first_midnight(_valid_scores(spark, data_dir))
    pairs = _pairs(spark, data_dir).withColumn("week", E.week_index(F.col("scored_at"), t0))
    metrics = E.regression_metrics(pairs, ["model_version", "week"])
    return E.quality_gate(metrics, rmse_limit, mae_limit).select(
        "model_version", "week", "n", "rmse", "mae", "flagged")


PAIRS_SQL = """
WITH s AS (SELECT DISTINCT * FROM scored_reviews),
l AS (SELECT review_id, model_version, prediction, scored_at FROM s
      QUALIFY row_number() OVER (PARTITION BY review_id, model_version
                                 ORDER BY scored_at DESC, prediction DESC NULLS LAST) = 1),
r AS (SELECT DISTINCT review_id, stars, business_id FROM reviews)
SELECT l.review_id, l.model_version, l.scored_at, l.prediction, r.stars AS label, r.business_id
FROM l JOIN r USING (review_id)
WHERE l.prediction IS NOT NULL AND NOT isnan(l.prediction) AND r.stars IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
SELECT model_version, count(*) AS n, avg((prediction - label) ^ 2) AS mse, sqrt(avg((prediction - label) ^ 2)) AS rmse,
       avg(abs(prediction - label)) AS mae,
       CASE WHEN var_pop(label) > 0 THEN 1 - sum((prediction - label) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM ({PAIRS_SQL}) GROUP BY 1
"""

ROUNDED_ACCURACY_SQL = f"""
SELECT model_version, count(*) AS total, count(*) FILTER (WHERE round_even(prediction, 0) = label) AS correct,
       100.0 * count(*) FILTER (WHERE round_even(prediction, 0) = label) / count(*) AS accuracy
FROM ({PAIRS_SQL}) GROUP BY 1
"""

COMPARE_MODEL_VARIANTS_SQL = f"""
WITH p AS ({PAIRS_SQL}), v AS (SELECT DISTINCT model_version FROM scored_reviews),
c AS (SELECT review_id FROM p GROUP BY 1 HAVING count(DISTINCT model_version) = (SELECT count(*) FROM v)),
m AS (SELECT model_version, count(*) AS total, count(*) FILTER (WHERE round_even(prediction, 0) = label) AS correct,
             sqrt(avg((prediction - label) ^ 2)) AS rmse, avg(abs(prediction - label)) AS mae
      FROM p WHERE review_id IN (SELECT review_id FROM c) GROUP BY 1)
SELECT v.model_version, coalesce(total, 0) AS total, coalesce(correct, 0) AS correct,
       CASE WHEN coalesce(total, 0) > 0 THEN 100.0 * correct / total ELSE 0.0 END AS accuracy, rmse, mae
FROM v LEFT JOIN m USING (model_version)
"""

MODEL_ERROR_BY_CITY_SQL = f"""
SELECT model_version, b.city, count(*) AS n, sqrt(avg((prediction - label) ^ 2)) AS rmse,
       avg(abs(prediction - label)) AS mae
FROM ({PAIRS_SQL}) p LEFT JOIN businesses b USING (business_id) GROUP BY 1, 2
"""

_VALID_SQL = "SELECT * FROM scored_reviews WHERE prediction IS NOT NULL AND NOT isnan(prediction)"

PREDICTION_HISTOGRAM_SQL = f"""
WITH v AS ({_VALID_SQL}),
b AS (SELECT model_version, min(prediction) AS lo, max(prediction) AS hi FROM v GROUP BY 1),
x AS (SELECT v.model_version, CASE WHEN hi = lo THEN 1
             ELSE least(CAST(floor((prediction - lo) / ((hi - lo) / 10)) AS BIGINT) + 1, 10) END AS bin
      FROM v JOIN b USING (model_version)),
c AS (SELECT model_version, bin, count(*) AS cnt FROM x GROUP BY 1, 2),
g AS (SELECT model_version, lo, hi, unnest(range(1, 11)) AS bin FROM b)
SELECT g.model_version, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 10 AS lower,
       lo + g.bin * (hi - lo) / 10 AS upper, coalesce(cnt, 0) AS count
FROM g LEFT JOIN c USING (model_version, bin)
"""

PREDICTION_BOX_SUMMARY_SQL = f"""
WITH v AS ({_VALID_SQL}),
q AS (SELECT model_version, count(*) AS n, quantile_cont(prediction, 0.25) AS q1,
             quantile_cont(prediction, 0.5) AS median, quantile_cont(prediction, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.model_version, n, q1, median, q3, q3 - q1 AS iqr,
       min(prediction) FILTER (WHERE prediction >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(prediction) FILTER (WHERE prediction <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE prediction < q1 - 1.5 * (q3 - q1) OR prediction > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q USING (model_version) GROUP BY q.model_version, n, q1, median, q3
"""

_WEEKS_SQL = f"""
WITH v AS ({_VALID_SQL}), t AS (SELECT CAST(CAST(min(scored_at) AS DATE) AS TIMESTAMP) AS t0 FROM v)
SELECT v.*, CAST(floor((epoch_us(scored_at) - epoch_us((SELECT t0 FROM t))) / (7 * 86400 * 1000000.0)) AS INTEGER) AS week,
       CAST(least(greatest(floor(prediction / 0.5) + 1, 1), 10) AS INTEGER) AS bin
FROM v
"""

PREDICTION_DRIFT_SQL = f"""
WITH w AS ({_WEEKS_SQL}),
c AS (SELECT model_version, week, bin, count(*) AS c FROM w GROUP BY 1, 2, 3),
t AS (SELECT model_version, week, CAST(sum(c) AS BIGINT) AS n FROM c GROUP BY 1, 2),
g AS (SELECT model_version, week, n, unnest(range(1, 11)) AS bin FROM t),
s AS (SELECT g.*, greatest(coalesce(c.c, 0) / n, 0.0001) AS p FROM g LEFT JOIN c USING (model_version, week, bin)),
b AS (SELECT model_version, bin, p AS b FROM s WHERE week = 0)
SELECT s.model_version, s.week, s.n,
       CASE WHEN s.week = 0 THEN 0.0 ELSE sum((p - coalesce(b.b, 0.0001)) * ln(p / coalesce(b.b, 0.0001))) END AS psi
FROM s LEFT JOIN b USING (model_version, bin) GROUP BY 1, 2, 3
"""

QUALITY_GATE_SQL = f"""
WITH t AS (SELECT CAST(CAST(min(scored_at) AS DATE) AS TIMESTAMP) AS t0 FROM ({_VALID_SQL})),
p AS (SELECT *, CAST(floor((epoch_us(scored_at) - epoch_us((SELECT t0 FROM t))) / (7 * 86400 * 1000000.0)) AS INTEGER) AS week
      FROM ({PAIRS_SQL}))
SELECT model_version, week, count(*) AS n, sqrt(avg((prediction - label) ^ 2)) AS rmse, avg(abs(prediction - label)) AS mae,
       sqrt(avg((prediction - label) ^ 2)) > 0.75 OR avg(abs(prediction - label)) > 0.6 AS flagged
FROM p GROUP BY 1, 2
"""
