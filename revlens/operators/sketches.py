"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, col: str, rsd: float = 0.02) -> DataFrame:
    """Rows and an estimate of distinct non-null ``col`` values per ``key``.

    HyperLogLog++ with relative standard deviation ``rsd``: each task keeps a
    fixed-size register set per key, so a key holding a large share of rows
    costs the same as any other.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct(col, rsd).alias("reviewers_est"),
    )


def approx_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float] = (0.5, 0.9, 0.99),
                     rel_err: float = 0.001) -> DataFrame:
    """Sketch quantiles: one row per column and ``q`` with the count of non-null values."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs.append(F.count(v).alias(f"n{i}"))
        aggs.append(F.percentile_approx(v, list(qs), max(1, int(round(1 / rel_err)))).alias(f"q{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(q)).alias("q"),
            F.col(f"n{i}").alias("rows"),
            F.get(F.col(f"q{i}"), j).cast("double").alias("value"),
        )
        for i, c in enumerate(cols)
        for j, q in enumerate(qs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_top_terms(df: DataFrame, tokens: str = "filtered", k: int = 100, items: int = 10_000) -> DataFrame:
    """Approximate ``k`` most frequent terms with their estimated counts.

    Spark's frequent-items sketch keeps ``items`` terms per task. With 10,000,
    a count is off by less than 0.05 % of all terms.
    """
    terms = df.select(F.explode_outer(tokens).alias("term")).where(F.col("term").isNotNull())
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(items)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("term"), F.col("count").alias("est_count"))
