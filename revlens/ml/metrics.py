"""Evaluation aggregates over prediction tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Share of rows where prediction equals label (None without rows)."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]


def rmse(df: DataFrame, label: str, prediction: str) -> float | None:
    """Root mean squared error, each row weighted equally (None without rows)."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))).first()[0]


def silhouette_scores(df: DataFrame, features: Sequence[str], segment: str) -> DataFrame:
    """Per-row silhouette with squared Euclidean distance, computed exactly.

    The summed squared distance from x to the members of segment c is
    ``n_c |x|^2 - 2 x . S_c + Q_c`` with ``S_c`` the feature sums and ``Q_c``
    the summed squared norms, so one aggregation per segment replaces all
    pairs. ``a`` is the mean over the other members of the row's segment,
    ``b`` the smallest mean over another segment; a row alone in its segment,
    or with ``a = b = 0``, scores 0. The sums of all segments reach each row as one
    array.
    """
    feats = [F.col(c).cast("double") for c in features]
    norm2 = sum((f * f for f in feats), F.lit(0.0))
    stats = df.groupBy(segment).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(norm2).alias("q"),
        *[F.sum(f).alias(f"s{i}") for i, f in enumerate(feats)],
    )
    if stats.limit(2).count() < 2:
        raise ValueError("the silhouette needs at least two segments")
    sums = F.struct(F.col(segment).alias("name"), "n", "q", F.array(*[f"s{i}" for i in range(len(feats))]).alias("s"))
    together = df.withColumn("__segments", stats.agg(F.collect_list(sums)).scalar())
    segments = F.col("__segments")
    row = F.array(*feats)

    def total(c: Column) -> Column:
        dot = F.aggregate(F.zip_with(row, c["s"], lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)
        return F.greatest(c["n"] * norm2 - 2 * dot + c["q"], F.lit(0.0))

    own = F.filter(segments, lambda c: (c["name"] == F.col(segment)) & (c["n"] > 1))
    a = F.get(F.transform(own, lambda c: total(c) / (c["n"] - 1)), F.lit(0))
    b = F.array_min(F.transform(F.filter(segments, lambda c: c["name"] != F.col(segment)), lambda c: total(c) / c["n"]))
    score = (
        F.when(a.isNull(), F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return together.withColumn("silhouette", score).drop("__segments")


def silhouette(df: DataFrame, features: Sequence[str], segment: str) -> DataFrame:
    """One row: rows, segments and the mean silhouette (squared Euclidean)."""
    scored = silhouette_scores(df, features, segment)
    return scored.agg(
        F.count(F.lit(1)).alias("users"),
        F.countDistinct(segment).cast("int").alias("segments"),
        F.avg("silhouette").alias("silhouette"),
    )
