"""Joining reviews, which are many and skewed, to tables with one row per business or reviewer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import review_year

#: A key with more than this share of all rows is looked up by broadcast; there are fewer than 1,000 of them.
FREQUENT_SHARE = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str, columns: dict[str, str], spread_by: Sequence[str]) -> DataFrame:
    """Add columns of ``table``, which has one row per ``key``, to every row with that key.

    ``columns`` maps new names to columns of the table. Rows with a null or unknown
    key stay and get nulls. Frequent keys are joined with a broadcast of their few table
    rows; they and null keys then take part in the main join under made-up keys that
    nothing matches, drawn from ``spread_by``, so no task gets them all.
    """
    named = table.select(F.col(key).alias("__key"), F.struct(*[F.col(c).alias(n) for n, c in columns.items()]).alias("__row"))
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.count("*").alias("__rows"))
    limit = counts.agg(F.sum("__rows") * FREQUENT_SHARE).scalar()
    frequent = named.join(F.broadcast(counts.where(F.col("__rows") > limit).select("__key")), "__key", "left_semi")
    found = rows.join(
        F.broadcast(frequent.select(F.col("__key").alias("__frequent"), F.col("__row").alias("__first"))),
        F.col(key) == F.col("__frequent"), "left",
    )
    settled = F.col("__frequent").isNotNull() | F.col(key).isNull()
    spread = F.xxhash64(*spread_by)
    left = F.struct(settled.alias("settled"), F.when(settled, spread.cast("string")).otherwise(F.col(key)).alias("key"))
    right = F.struct(F.lit(False).alias("settled"), F.col("__key").alias("key"))
    joined = found.withColumn("__left", left).join(
        named.select(right.alias("__right"), F.col("__row").alias("__second")), F.col("__left") == F.col("__right"), "left"
    )
    value = F.coalesce("__first", "__second")
    return joined.select(*rows.columns, *[value[n].alias(n) for n in columns])


def enrich_reviews(clean: DataFrame, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Every cleaned review, unchanged, with its year and columns of its business and its author."""
    business = {"business_name": "name", "city": "city", "state": "state", "is_open": "is_open", "categories": "categories"}
    reviewer = {"reviewer_since": "since", "reviewer_fans": "fans"}
    spread_by = ("review_id", "user_id", "business_id", "date")
    dated = clean.withColumn("year", review_year("date").cast("int"))
    return look_up(look_up(dated, businesses, "business_id", business, spread_by), reviewers, "user_id", reviewer, spread_by)
