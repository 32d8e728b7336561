"""Category tokens, the category vocabulary and 0/1 category vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.columns import strip_ws

# Labels containing this text (case-sensitive) are left out of the
# vocabulary: nearly every kept business carries one, so it says nothing.
EXCLUDED_LABEL = "Restaurant"

# Vocabularies up to this size are encoded with one compiled expression per
# label; larger ones with a single higher-order function.
UNROLL_LABELS = 512


def tokenize_categories(df: DataFrame, col: str = "categories", out: str = "tokens") -> DataFrame:
    """Split on commas and strip each token; empty and repeated tokens stay; null gives [].

    Stripping the ends of the text and splitting on commas with their
    surrounding white space gives the same tokens as stripping each token.
    """
    tokens = F.split(strip_ws(F.col(col)), r"[\s\u00A0]*,[\s\u00A0]*")
    return df.withColumn(out, F.coalesce(tokens, F.array().cast("array<string>")))


def category_vocabulary(businesses: DataFrame, min_freq: int = 10,
                        exclude: str = EXCLUDED_LABEL, col: str = "categories") -> DataFrame:
    """Frequent category labels with a stable index.

    Counts every token occurrence (repeats within a business included), keeps
    tokens with ``count >= min_freq`` that do not contain ``exclude`` and
    numbers them from 0 in code-point order. Columns: ``category, idx, cnt, n``.
    The counting is a grouped aggregate; only the kept tokens (a few hundred)
    reach the single-partition numbering window.
    """
    tokens = tokenize_categories(businesses.select(col), col)
    counts = (tokens.select(F.explode("tokens").alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("cnt"))
              .filter((F.col("cnt") >= min_freq) & ~F.col("category").contains(exclude)))
    order = Window.orderBy(F.col("category").cast("binary"))
    whole = Window.partitionBy(F.lit(1))
    return counts.select(
        "category",
        (F.row_number().over(order) - 1).cast("int").alias("idx"),
        "cnt",
        F.count(F.lit(1)).over(whole).cast("int").alias("n"))


def vocabulary_labels(vocab: DataFrame) -> list[str]:
    """The vocabulary's labels in index order.

    The vocabulary is bounded by its frequency threshold (a few hundred
    labels at most), so it is fetched once and inlined into the plan as a
    constant array instead of being joined to every row.
    """
    return [r["category"] for r in vocab.orderBy("idx").select("category").collect()]


def multi_hot(df: DataFrame, labels: list[str], col: str = "categories", out: str = "vec") -> DataFrame:
    """A 0/1 double vector over the vocabulary ``labels`` per row of ``df``.

    ``vec[i]`` is 1.0 when one of the row's tokens equals ``labels[i]``;
    unknown tokens are ignored and null categories give zeros.
    """
    tokens = tokenize_categories(df, col, "_tokens")
    if len(labels) <= UNROLL_LABELS:
        # One compiled membership test per label.
        vec = F.array(*[F.when(F.array_contains(F.col("_tokens"), F.lit(x)), F.lit(1.0)).otherwise(F.lit(0.0))
                        for x in labels]).cast("array<double>")
    else:
        lab = F.array(*[F.lit(x) for x in labels]).cast("array<string>")
        vec = F.transform(lab, lambda x: F.when(F.array_contains(F.col("_tokens"), x), F.lit(1.0))
                          .otherwise(F.lit(0.0)))
    return tokens.withColumn(out, vec).drop("_tokens")


def wide_categories(df: DataFrame, n: int, col: str = "categories", prefix: str = "category_") -> DataFrame:
    """Expand a vector column into ``category_0 .. category_{n-1}`` columns."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.col(col)[i].alias(f"{prefix}{i}") for i in range(n)])
