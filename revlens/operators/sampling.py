"""Repeatable sampling and splitting keyed by row ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.hashing import unit_hash


def sample_rows(df: DataFrame, fraction: float = 0.05, seed: int = 42, key: Sequence[str] = ("review_id",)) -> DataFrame:
    """Keep rows whose key hashes below ``fraction`` (salt ``sample``).

    Rows sharing a key are kept or dropped together, and the result does not
    depend on partitioning or row order. The predicate is a plain filter, so
    it runs inside the scan's code-generated stage.
    """
    return df.where(unit_hash("sample", seed, *key) < F.lit(float(fraction)))


def split_column(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 key: Sequence[str] = ("review_id",), salt: str = "split", out: str = "part",
                 names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Label each row with its part of a keyed split (hash ranges of ``weights``)."""
    total = float(sum(weights))
    u = unit_hash(salt, seed, *key)
    expr = None
    upper = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        upper += w / total
        cond = u < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def split_rows(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
               key: Sequence[str] = ("review_id",), salt: str = "split") -> list[DataFrame]:
    """Disjoint, exhaustive keyed split into ``len(weights)`` parts."""
    names = [f"p{i}" for i in range(len(weights))]
    labelled = split_column(df, weights, seed, key, salt, "__part", names)
    return [labelled.where(F.col("__part") == n).drop("__part") for n in names]
