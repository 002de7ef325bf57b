"""Validation rules and referential checks for raw reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import review_time

# Validation rules in the order they are checked; a row reports the first it breaks.
RULES = ("missing_stars", "bad_stars", "missing_text", "bad_date", "bad_votes")


def first_broken_rule(df: DataFrame) -> F.Column:
    """Name of the first rule a raw review breaks, or null when it is valid."""
    stars = F.col("stars")
    votes_negative = (F.col("useful") < 0) | (F.col("funny") < 0) | (F.col("cool") < 0)
    return (
        F.when(stars.isNull() | F.isnan(stars), F.lit("missing_stars"))
        .when((stars < 1) | (stars > 5), F.lit("bad_stars"))
        .when(F.col("text").isNull(), F.lit("missing_text"))
        .when(review_time("date").isNull(), F.lit("bad_date"))
        .when(F.coalesce(votes_negative, F.lit(False)), F.lit("bad_votes"))
    )


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reviews into valid rows and invalid rows with their ``reason``."""
    flagged = raw.withColumn("reason", first_broken_rule(raw))
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    invalid = flagged.where(F.col("reason").isNotNull())
    return valid, invalid


def reason_counts(invalid: DataFrame) -> DataFrame:
    """Quarantined rows per rule."""
    return invalid.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def _missing_keys(reviews: DataFrame, col: str, known: DataFrame, known_col: str) -> DataFrame:
    """Distinct non-null ids used by reviews that no row of ``known`` has.

    Reduced to distinct ids before the anti join, so both join sides hold one
    row per key whatever the skew of the review table.
    """
    used = reviews.select(col).where(F.col(col).isNotNull()).distinct()
    return used.join(known.select(F.col(known_col).alias(col)), col, "left_anti")


def _spread(key: str) -> Column:
    """A join key under which rows without an id match nothing and don't meet in one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("\0"), F.col("review_id")))


def orphans(reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Review rows whose business or author is null or unknown, with both flags."""
    ids = ("business_id", "user_id")
    missing_b = _missing_keys(reviews, "business_id", businesses, "business_id").withColumn("__mb", F.lit(True))
    missing_u = _missing_keys(reviews, "user_id", reviewers, "user_id").withColumn("__mu", F.lit(True))
    flagged = (
        reviews.select("review_id", "user_id", "business_id", *[_spread(c).alias(f"__{c}") for c in ids])
        .join(missing_b.withColumnRenamed("business_id", "__business_id"), "__business_id", "left")
        .join(missing_u.withColumnRenamed("user_id", "__user_id"), "__user_id", "left")
        .select(
            "review_id",
            "user_id",
            "business_id",
            (F.col("business_id").isNull() | F.coalesce(F.col("__mb"), F.lit(False))).alias("missing_business"),
            (F.col("user_id").isNull() | F.coalesce(F.col("__mu"), F.lit(False))).alias("missing_user"),
        )
    )
    return flagged.where(F.col("missing_business") | F.col("missing_user"))
