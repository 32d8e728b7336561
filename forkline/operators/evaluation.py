"""Evaluation of rating predictions: error metrics, accuracy, drift and gates.

Metrics are single-pass aggregates (sums of errors, counts, population
variance of the label), so they combine map-side and scale with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import round_half_even


def latest_scores(scored: DataFrame) -> DataFrame:
    """One score per ``(review_id, model_version)``: the latest ``scored_at``.

    Equal times with different predictions keep the larger prediction. The
    pick is a ``max`` over a struct, combined map-side.
    """
    best = scored.groupBy("review_id", "model_version").agg(
        F.max(F.struct("scored_at", "prediction")).alias("_s"))
    return best.select("review_id", "model_version", F.col("_s.scored_at").alias("scored_at"),
                       F.col("_s.prediction").alias("prediction"))


def scored_pairs(scored: DataFrame, reviews: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``review_id, model_version, scored_at, prediction, label`` (+ ``extra`` review columns).

    Pairs with a null or NaN prediction, a null label or no review are dropped.
    """
    labels = reviews.select("review_id", F.col("stars").alias("label"), *extra).dropDuplicates(["review_id"])
    pairs = latest_scores(scored).filter(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
    return pairs.join(labels, "review_id").filter(F.col("label").isNotNull())


def _error_aggs(label: str = "label", pred: str = "prediction") -> list[Column]:
    err = F.col(pred) - F.col(label)
    return [F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"), F.sum(F.abs(err)).alias("_sae"),
            F.var_pop(label).alias("_vy"),
            F.count_if(round_half_even(F.col(pred)) == F.col(label)).alias("correct")]


def regression_metrics(pairs: DataFrame, by: list[str], label: str = "label",
                       pred: str = "prediction") -> DataFrame:
    """``n, mse, rmse, mae, r2`` per group; r2 is null when the labels are constant."""
    agg = pairs.groupBy(*by).agg(*_error_aggs(label, pred))
    sst = F.col("_vy") * F.col("n")
    return agg.select(*by, F.col("n").cast("long"), (F.col("_sse") / F.col("n")).alias("mse"),
                      F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), (F.col("_sae") / F.col("n")).alias("mae"),
                      F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def rounded_accuracy(pairs: DataFrame, by: list[str], label: str = "label",
                     pred: str = "prediction") -> DataFrame:
    """Pairs whose prediction rounded half to even equals the label: ``total, correct, accuracy``."""
    agg = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("total"),
                                 F.count_if(round_half_even(F.col(pred)) == F.col(label)).alias("correct"))
    return agg.select(*by, F.col("total").cast("long"), F.col("correct").cast("long"),
                      F.when(F.col("total") > 0, F.col("correct") * 100.0 / F.col("total"))
                      .otherwise(F.lit(0.0)).alias("accuracy"))


def compare_variants(pairs: DataFrame, versions: DataFrame, label: str = "label",
                     pred: str = "prediction") -> DataFrame:
    """Accuracy and errors per version over the reviews every version scored.

    ``versions`` lists the versions (one row each); a review is in the
    common set when it has a pair for each of them. An empty common set gives
    zero counts and null errors.
    """
    n_versions = versions.agg(F.count(F.lit(1))).scalar()
    common = (pairs.groupBy("review_id").agg(F.count_distinct("model_version").alias("_k"))
              .filter(F.col("_k") == n_versions).select("review_id"))
    inside = pairs.join(common, "review_id", "left_semi")
    agg = inside.groupBy("model_version").agg(*_error_aggs(label, pred))
    out = versions.join(agg, "model_version", "left")
    total = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "model_version", total.alias("total"), F.coalesce(F.col("correct"), F.lit(0)).cast("long").alias("correct"),
        F.when(total > 0, F.col("correct") * 100.0 / total).otherwise(F.lit(0.0)).alias("accuracy"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), (F.col("_sae") / F.col("n")).alias("mae"))


def week_index(ts: Column, t0: Column) -> Column:
    """Whole weeks since ``t0`` (a midnight), counted on the zone-less wall clock."""
    micros = F.timestamp_diff("MICROSECOND", t0, ts)
    return F.floor(micros / F.lit(7 * 86400 * 1_000_000)).cast("int")


def first_midnight(values: DataFrame, ts: str = "scored_at") -> Column:
    """Scalar: midnight of the earliest ``ts`` date in ``values``."""
    return values.agg(F.to_date(F.min(ts)).cast("timestamp_ntz")).scalar()


def fixed_bin(x: Column, lo: float = 0.0, hi: float = 5.0, bins: int = 10) -> Column:
    """Bin 1..``bins`` of equal width over ``[lo, hi]``; values outside go to the end bins."""
    width = (hi - lo) / bins
    return F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins)).cast("int")


def population_stability(values: DataFrame, by: list[str], period: str, bins: int = 10,
                         floor_share: float = 1e-4) -> DataFrame:
    """PSI of each period's binned distribution against period 0, per group.

    ``values`` carries ``by``, ``period`` and an integer ``bin``. Shares below
    ``floor_share`` are raised to it. Only binned counts (at most ``bins``
    rows per group and period) are joined, never the values themselves.
    """
    counts = values.groupBy(*by, period, "bin").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy(*by, period).agg(F.sum("c").alias("n"))
    grid = totals.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    shares = (grid.join(counts, [*by, period, "bin"], "left")
              .withColumn("p", F.greatest(F.coalesce(F.col("c"), F.lit(0)) / F.col("n"), F.lit(floor_share))))
    base = shares.filter(F.col(period) == 0).select(*by, "bin", F.col("p").alias("b"))
    joined = shares.join(base, [*by, "bin"], "left").withColumn(
        "b", F.coalesce(F.col("b"), F.lit(floor_share)))
    term = (F.col("p") - F.col("b")) * F.log(F.col("p") / F.col("b"))
    return joined.groupBy(*by, period).agg(F.first("n").alias("n"), F.sum(term).alias("psi")).select(
        *by, period, F.col("n").cast("long"),
        F.when(F.col(period) == 0, F.lit(0.0)).otherwise(F.col("psi")).alias("psi"))


def quality_gate(metrics: DataFrame, rmse_limit: float = 0.75, mae_limit: float = 0.6) -> DataFrame:
    """Flag groups whose rmse or mae is past its limit."""
    return metrics.withColumn("flagged", (F.col("rmse") > rmse_limit) | (F.col("mae") > mae_limit))
