"""Repeated rows, review versions and merging deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import review_time


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; null equals null and NaN equals NaN.

    A hash aggregate on all columns with map-side deduplication, so a group of
    copies holding a large share of rows is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def key_audit(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Keys that occur in more than one row: copies and distinct versions.

    Rows are told apart by a SHA-256 of all their columns, so no text is
    shuffled, and repeats are combined before the shuffle.
    """
    row = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
    versions = df.select(key, row.alias("__row")).groupBy(key, "__row").agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def latest_versions(clean: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per non-null key: the latest-dated version.

    Rows with a parseable date beat rows without one; then the later time,
    then the greater text, then higher stars, then the remaining columns, so
    the winner never depends on row order. ``max`` is a partial aggregate,
    which keeps a key with many versions from landing whole in one task.
    """
    cols = clean.columns
    ts = review_time("date")
    rest = [c for c in cols if c not in (key, "date", "text", "stars")]
    order = F.struct(
        ts.isNotNull().alias("dated"),
        ts.alias("ts"),
        F.col("text"),
        F.col("stars"),
        *[F.col(c) for c in rest],
        F.col("date"),
    )
    best = clean.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(order).alias("__row"))
    return best.select(*[F.col(key) if c == key else F.col(f"__row.{c}") for c in cols])


def upsert(target: DataFrame, delivery: DataFrame, key: str = "review_id",
           order: Sequence[str] = ("received_at", "file_name", "line_no")) -> DataFrame:
    """Merge a delivery into a table; the delivery wins for every key it carries.

    For each delivered key one delivery row wins, by the greatest ``order``
    tuple. Target rows whose key is not delivered pass unchanged, repeats kept;
    all target rows with a delivered key are replaced by the winner. Rows of
    the delivery with a null key are ignored. Merging the same delivery again
    changes nothing.
    """
    cols = target.columns
    winners = (
        delivery.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("__row"))
        .select("__row.*")
    )
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(winners.select(*cols))
