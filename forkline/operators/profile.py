"""Data profiling: the tables behind an exploration dashboard, over all rows.

Every profile is one or two aggregation passes; none samples or truncates
its input. Exact quantiles of a group too large to hold in one task are found by counting, without a sort.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.functions.columns import seeded_unit
from forkline.session import materialize_table

# Largest group whose values the exact ``percentile`` aggregate may hold in
# one task; the quantiles of bigger groups are found by counting.
IN_MEMORY_QUANTILE_ROWS = 2_000_000
# Parts in which the values around a quantile are counted at a time.
RANGE_PARTS = 4096

_FLOATS = (T.FloatType, T.DoubleType)


def _missing(field: T.StructField) -> Column:
    col = F.col(field.name)
    if isinstance(field.dataType, _FLOATS):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def overview(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null count, table rows and columns (one pass)."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)])
    n_cols = len(df.schema.fields)
    stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', _nn{i}"
                      for i, f in enumerate(df.schema.fields))
    return row.selectExpr(f"stack({n_cols}, {stack}) AS (column, data_type, non_null)", "_rows").select(
        "column", "data_type", F.col("non_null").cast("long"), F.col("_rows").cast("long").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_columns"))


def first_distinct_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct values of string column ``key`` (code-point order).

    Each partition keeps its own ``n`` smallest distinct values (Arrow
    compute inside the task), so only ``n`` values per partition are
    shuffled, never the whole column; the global answer is among them.
    """
    def smallest(batches):
        best = pa.array([], pa.string())
        for batch in batches:
            merged = pc.unique(pa.concat_arrays([best, batch.column(0).cast(pa.string()).drop_null()]))
            best = pc.take(merged, pc.sort_indices(merged)[:n])
        yield pa.RecordBatch.from_arrays([best], names=[key])
    candidates = df.select(F.col(key).cast("string").alias(key)).mapInArrow(smallest, f"{key} string")
    return candidates.distinct().orderBy(F.col(key).cast("binary")).limit(n)


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count (null, or NaN in float columns) and percent per column, one pass."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"'{f.name}', _m{i}" for i, f in enumerate(fields))
    out = row.selectExpr(f"stack({len(fields)}, {stack}) AS (column, missing)", "_rows")
    return out.select("column", F.col("missing").cast("long"),
                      F.when(F.col("_rows") > 0, F.col("missing") * 100.0 / F.col("_rows"))
                      .otherwise(F.lit(0.0)).alias("percent"))


def duplicate_count(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct whole rows and their difference; nulls compare equal.

    Whole rows are reduced to a 128-bit digest of their values first, so the
    shuffle moves 16 bytes per row rather than every column (a collision
    needs two 64-bit hashes to agree at once).
    """
    cols = [F.col(c) for c in df.columns]
    # The hashes skip nulls, so the null flags are hashed as well.
    packed = [*cols, *(c.isNull() for c in cols)]
    digest = df.select(F.xxhash64(*packed).alias("_h1"), F.xxhash64(F.lit(1), *packed).alias("_h2"))
    row = digest.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct("_h1", "_h2").alias("n_distinct"))
    return row.select(F.lit(name).alias("table_name"), F.col("n_rows").cast("long"),
                      F.col("n_distinct").cast("long"),
                      (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("duplicates"))


def rating_summary(df: DataFrame, col: str = "rating") -> DataFrame:
    """Count, mean, mode (smallest on ties) and sample variance of non-null values."""
    vals = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                     F.mode("v", True).alias("mode"), F.var_samp("v").alias("variance"))
    return stats.select(
        F.col("n").cast("long"), "mean", F.col("mode").cast("double"),
        F.when(F.col("n") >= 2, F.col("variance")).alias("variance"))


def value_distribution(df: DataFrame, col: str = "rating") -> DataFrame:
    """Count and percent of each non-null value of ``col``."""
    vals = df.select(F.col(col).alias(col)).filter(F.col(col).isNotNull())
    counts = vals.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(col, F.col("count").cast("long"), (F.col("count") * 100.0 / total).alias("percent"))


def top_groups(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` largest groups of non-null ``key`` by row count, with their percent of all rows.

    Counting is a grouped aggregate; only the group table (one row per key)
    reaches the final ordering.
    """
    vals = df.select(key).filter(F.col(key).isNotNull())
    counts = vals.groupBy(key).agg(F.count(F.lit(1)).alias("n_reviews"))
    total = counts.agg(F.sum("n_reviews")).scalar()
    top = counts.orderBy(F.col("n_reviews").desc(), F.col(key).cast("binary")).limit(n)
    # The window sees only the ``n`` rows left by the ordered limit.
    w = Window.orderBy(F.col("n_reviews").desc(), F.col(key).cast("binary"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), key,
                      F.col("n_reviews").cast("long"), (F.col("n_reviews") * 100.0 / total).alias("percent"))


def rated_groups(df: DataFrame, key: str, value: str = "rating", min_count: int = 20, n: int = 10,
                 carry: list[str] | None = None) -> DataFrame:
    """Best and worst ``n`` groups by mean ``value`` among groups with ``min_count`` values.

    Ties go to the larger group, then the smaller key. Columns
    ``list, position, key, [carry], n, mean_rating``.
    """
    groups = (df.filter(F.col(value).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_rating"))
              .filter(F.col("n") >= min_count))
    # Each group enters both lists; a row_number filter is planned as a
    # group limit, so every task forwards at most ``n`` rows per list.
    both = groups.select("*", F.explode(F.array(F.lit("best"), F.lit("worst"))).alias("list"))
    both = both.withColumn("_o", F.when(F.col("list") == "best", -F.col("mean_rating"))
                           .otherwise(F.col("mean_rating")))
    w = Window.partitionBy("list").orderBy(F.col("_o"), F.col("n").desc(), F.col(key).cast("binary"))
    return (both.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("list", F.col("position").cast("int"), key, *(carry or []),
                    F.col("n").cast("long"), "mean_rating"))


def sample_points(df: DataFrame, key: str, cols: list[str], n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``min(n, rows)`` distinct rows, without replacement.

    Each row draws a pseudo-random value from its key and the seed; the
    ``n`` smallest draws win, so every row is equally likely and the same seed
    gives the same rows. Ordered ``limit`` keeps only ``n`` rows per task.
    """
    drawn = df.select(key, *cols, seeded_unit(F.col(key), seed).alias("_u"))
    return drawn.orderBy("_u", key).limit(n).drop("_u")


def histogram(df: DataFrame, col: str, by: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each group's min and max; every bin listed, empty ones with 0.

    The maximum falls in the last bin; a constant group has everything in
    bin 1. Columns ``*by, bin, lower, upper, count``.
    """
    vals = df.select(*by, F.col(col).alias("v"))
    bounds = vals.groupBy(*by).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = (vals.join(bounds, by)
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
                  F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (grid.join(counts, [*by, "bin"], "left")
            .select(*by, "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _narrowed(values: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """``wanted`` with closer bounds ``lo`` and ``hi`` around the value at each position ``k``.

    The values within each range are counted in ``RANGE_PARTS`` equal parts, its two ends apart, and the part that
    holds the position becomes the new range. So every pass leaves fewer different values.
    """
    ranges = [*keys, "lo", "hi"]
    v, lo, hi = F.col("_v"), F.col("lo"), F.col("hi")
    inner = F.floor(F.nanvl((v - lo) / (hi - lo), F.lit(0.0)) * (RANGE_PARTS - 3)) + 1
    part = F.when(v == lo, 0).when(v == hi, RANGE_PARTS - 1).otherwise(inner)
    # At most two positions for each quantile of each large group.
    inside = values.join(F.broadcast(wanted.filter(lo != hi).select(*ranges).distinct()), keys).filter((v >= lo) & (v <= hi))
    counts = inside.groupBy(*ranges, part.alias("_part")).agg(F.count(F.lit(1)).alias("_c"), F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    before = Window.partitionBy(*ranges).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    place = F.col("k") - F.col("below")
    closer = (wanted.filter(lo != hi).join(counts, ranges).filter((place >= F.col("_before")) & (place < F.col("_before") + F.col("_c")))
              .select(*keys, "k", (F.col("below") + F.col("_before")).alias("below"), F.col("_lo").alias("lo"), F.col("_hi").alias("hi")))
    return wanted.filter(lo == hi).unionByName(closer)


def exact_quantiles(df: DataFrame, value: str, by: list[str], probs: dict[str, float],
                    max_in_memory: int = IN_MEMORY_QUANTILE_ROWS) -> DataFrame:
    """Linearly interpolated quantiles (position ``(n - 1) * p``) per group, plus ``n``.

    Groups of at most ``max_in_memory`` values use Spark's exact
    ``percentile`` aggregate. In larger groups the values at the needed positions are found by counting within
    ever closer bounds. Nothing is sorted, and no task ever holds a whole group.
    """
    keys = list(by) or ["_all"]
    vals = df.withColumn("_all", F.lit(0)).select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    sizes = materialize_table(vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")),
                              "group_sizes")
    hot = sizes.filter(F.col("n") > max_in_memory)
    aggs = [F.percentile("_v", F.lit(p)).alias(name) for name, p in probs.items()]
    count = F.count(F.lit(1)).alias("n")
    if hot.isEmpty():
        out = (vals.groupBy(*keys) if by else vals.groupBy()).agg(count, *aggs)
        return out
    # There is at most one large group for each max_in_memory rows.
    small = vals.join(F.broadcast(hot.select(*keys)), keys, "left_anti").groupBy(*keys).agg(count, *aggs)
    position = {name: (F.col("n") - 1) * F.lit(p) for name, p in probs.items()}
    places = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(x), F.ceil(x)) for x in position.values()))))
    wanted = hot.select(*keys, F.explode(places).alias("k"), F.lit(0).cast("long").alias("below"), "lo", "hi")
    large = vals.join(F.broadcast(hot.select(*keys)), keys, "left_semi")
    while not wanted.filter(F.col("lo") != F.col("hi")).isEmpty():
        wanted = materialize_table(_narrowed(large, keys, wanted), "quantile_bounds")
    found = wanted.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "lo"))).alias("_at"))

    def interpolated(x: Column) -> Column:
        low, high = F.col("_at")[F.floor(x)], F.col("_at")[F.ceil(x)]
        return F.when(low == high, low).otherwise(low + (high - low) * (x - F.floor(x)))

    exact = hot.join(found, keys).select(*keys, "n", *(interpolated(x).alias(name) for name, x in position.items()))
    return small.unionByName(exact).select(*by, "n", *probs)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact p25 / p50 / p75 and max per column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                                         for c in cols])).alias("_e")).select("_e.*")
    stats = long.filter(F.col("v").isNotNull()).groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    qs = exact_quantiles(long, "v", ["column"], {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(stats, "column", "left").join(qs, "column", "left")
            .select("column", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "p25", "p50", "p75", "max"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson ``r`` for every ordered pair over pairwise-complete rows, in one pass.

    ``r`` is null with fewer than two complete rows or a constant column;
    ``r(a, a)`` is 1 whenever defined.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{j}"
            aggs += [F.covar_samp(x, y).alias(f"c{tag}"), F.stddev_samp(x).alias(f"sa{tag}"),
                     F.stddev_samp(y).alias(f"sb{tag}"), F.count(x).alias(f"n{tag}")]
            pairs.append((i, j, a, b, tag))
    row = df.agg(*aggs)
    entries = []
    for i, j, a, b, tag in pairs:
        r = F.when((F.col(f"n{tag}") >= 2) & (F.col(f"sa{tag}") > 0) & (F.col(f"sb{tag}") > 0),
                   F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                           F.col(f"c{tag}") / (F.col(f"sa{tag}") * F.col(f"sb{tag}")))))
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r")))
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def box_summary(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group."""
    vals = df.select(*by, F.col(col).alias("v"))
    q = exact_quantiles(vals, "v", by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_f = F.col("q3") + F.lit(1.5) * F.col("iqr")
    fences = vals.filter(F.col("v").isNotNull()).join(q.select(*by, "q1", "q3", "iqr"), by)
    extra = fences.groupBy(*by).agg(
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_f) | (F.col("v") > hi_f)).alias("n_outliers"))
    return q.join(extra, by).select(*by, F.col("n").cast("long"), "q1", "median", "q3", "iqr",
                                    "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long"))
