"""Exact and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(col: str, q: float) -> Column:
    """Smallest observed value L with at least a share ``q`` of values <= L.

    An aggregate expression (``percentile_disc``); it keeps one count per
    distinct value in each task and merges them, which suits lengths and other
    integer-valued columns with bounded distinct values. Nulls are ignored.
    """
    return F.expr(f"percentile_disc({float(q)!r}) WITHIN GROUP (ORDER BY `{col}`)")


def approx_quantile(col: str, q: float, rel_err: float) -> Column:
    """An observed value whose rank lies within ``rel_err * n`` of ``q * n``.

    Uses Spark's mergeable Greenwald-Khanna sketch with accuracy ``1/rel_err``,
    the same sketch behind ``DataFrame.approxQuantile``. Memory per task is
    bounded by the accuracy, not by the data.
    """
    accuracy = max(1, int(round(1.0 / rel_err)))
    return F.percentile_approx(F.col(col), F.lit(float(q)), F.lit(accuracy))


def quantile(col: str, q: float = 0.99, rel_err: float = 0.0) -> Column:
    """Exact quantile when ``rel_err`` is 0, else the sketch with that rank error."""
    return exact_quantile(col, q) if rel_err <= 0 else approx_quantile(col, q, rel_err)


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], group: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact discrete quantiles per group: the smallest value L with a share >= q at or below L.

    Two distributed steps instead of one task merging every partial map:
    rows are first counted per (group, value), combined map-side and spread
    over reducers by value; then a running count over each group's distinct
    values finds the quantiles. Only distinct values reach the running
    count, so its size is bounded by the number of distinct values (for
    lengths, by the longest text), not by the rows. The share test is done
    in integers (``count * den >= num * n``), so 99% means exactly 99%.
    Returns the group columns, ``rows`` (non-null values) and one column per q.
    """
    names = list(names or [f"q{i}" for i in range(len(qs))])
    values = df.select(*group, F.col(col).alias("__v")).where(F.col("__v").isNotNull())
    counts = values.groupBy(*group, "__v").agg(F.count(F.lit(1)).alias("__c"))
    by_group = Window.partitionBy(*group)
    running = by_group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"__cum": F.sum("__c").over(running), "__n": F.sum("__c").over(by_group)})
    aggs = [F.max("__n").alias("rows")]
    for q, name in zip(qs, names):
        frac = Fraction(str(q)).limit_denominator(10**9)
        reached = F.col("__cum") * F.lit(frac.denominator) >= F.col("__n") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached, F.col("__v"))).alias(name))
    return ranked.groupBy(*group).agg(*aggs)
