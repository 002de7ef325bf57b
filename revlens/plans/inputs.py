"""Loading the input tables of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.cleaning import clean_reviews
from revlens.sources.tables import read_table


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review table, as parsed from the delivered JSON."""
    return read_table(spark, data_dir, "reviews")


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned review table computed from the raw reviews (exact length cap)."""
    return clean_reviews(raw_reviews(spark, data_dir))


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered JSON lines with file name, line number and arrival time."""
    return read_table(spark, data_dir, "review_lines")


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviewers")
