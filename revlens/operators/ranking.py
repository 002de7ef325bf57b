"""Global orders and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.tables import reusable

#: Spark's increasing ids hold the partition above this many bits, and the row's place in it below.
_PLACE_BITS = 33


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, nulls first; a range-partitioned sort across tasks."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def numbered_rows(df: DataFrame, keys: Sequence[str], spread_by: Sequence[str] | None = None,
                  out: str = "position") -> DataFrame:
    """All rows in ascending order of ``keys``, nulls first, numbered from 1 without gaps in ``out``.

    No task sees all rows: they are split into ranges, sorted there, and
    each range starts where the rows before it end. ``spread_by`` names the leading
    keys that cut the ranges, by default all; leave long texts out, as the driver holds a
    sample of these keys. The sorted rows are stored once, so partitions,
    and the files written from them, hold unbroken ranges of numbers.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    ranges = df.repartitionByRange(*order[: len(spread_by or keys)]).sortWithinPartitions(*order)
    placed = reusable(ranges.withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", _PLACE_BITS)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    place = F.col("__at").bitwiseAND((1 << _PLACE_BITS) - 1)
    numbered = placed.withColumn("__part", part).join(F.broadcast(starts), "__part")
    return numbered.select((F.col("__before") + place + 1).alias(out), *df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as a take-ordered step: each task keeps its own
    best ``k`` rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` numbered 1..k.

    Spark applies the rank limit on each task before the shuffle (a window
    group limit), so a large group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
