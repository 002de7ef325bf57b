"""Column names and schemas of the review tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a raw review, in table order.
REVIEW_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "useful",
    "funny",
    "cool",
    "text",
    "date",
)

VOTE_COLUMNS = ("useful", "funny", "cool")

# Raw reviews as delivered: stars is a JSON number, votes are JSON integers.
RAW_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

# The cleaned review table that feeds every model.
CLEAN_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("funny", T.IntegerType()),
        T.StructField("cool", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("review_length", T.DoubleType()),
    ]
)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_REVIEW_SCHEMA.fields)

# One raw line of a delivered newline-delimited JSON file.
REVIEW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

LINE_KEY = ("file_name", "line_no")

#: The order in which cleaned reviews are stored: each business's history together, long texts last.
SORTED_COLUMNS = ("business_id", "date", "review_id", "user_id", "stars", "useful", "funny", "cool", "text", "review_length")
