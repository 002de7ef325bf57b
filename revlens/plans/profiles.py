"""Profiles and audits of the raw review table, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import char_length
from revlens.operators import dedup, profiling, quality
from revlens.operators.cleaning import drop_missing
from revlens.operators.quantiles import approx_quantile, exact_quantiles
from revlens.plans import inputs
from revlens.plans.sql_fragments import review_time, word_count
from revlens.schema import REVIEW_COLUMNS, VOTE_COLUMNS

SCORE_COLUMNS = ("stars", *VOTE_COLUMNS)


def review_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every raw column; NaN stars count as missing."""
    return profiling.null_counts(inputs.raw_reviews(spark, data_dir), REVIEW_COLUMNS)


REVIEW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (" OR isnan(stars)" if c == "stars" else "")
    + ") AS nulls FROM reviews"
    for c in REVIEW_COLUMNS
)


def review_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type, present values and total rows of each raw column."""
    return profiling.column_profile(inputs.raw_reviews(spark, data_dir).select(*REVIEW_COLUMNS))


_TYPES = {"stars": "double", "useful": "bigint", "funny": "bigint", "cool": "bigint"}
REVIEW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, "
    + ("count(*) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars))" if c == "stars" else f"count({c})")
    + " AS non_null, count(*) AS total_rows FROM reviews"
    for i, c in enumerate(REVIEW_COLUMNS)
)


def describe_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of stars and the three votes."""
    return profiling.describe_columns(inputs.raw_reviews(spark, data_dir), SCORE_COLUMNS)


def _present_sql(c: str) -> str:
    return "CASE WHEN NOT isnan(stars) THEN stars END" if c == "stars" else f"CAST({c} AS DOUBLE)"


DESCRIBE_REVIEW_SCORES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, max(v) AS max FROM (SELECT {_present_sql(c)} AS v FROM reviews)"
    for c in SCORE_COLUMNS
)


def summarize_review_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe plus interpolated quartiles for every numeric raw column."""
    return profiling.summarize_columns(inputs.raw_reviews(spark, data_dir), SCORE_COLUMNS)


SUMMARIZE_REVIEW_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, "
    f"max(v) AS max FROM (SELECT {_present_sql(c)} AS v FROM reviews)"
    for c in SCORE_COLUMNS
)


def yearly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews per calendar year of their date; bad dates form the null year."""
    return profiling.yearly_counts(inputs.raw_reviews(spark, data_dir))


YEARLY_REVIEW_COUNTS_SQL = f"""
SELECT CAST(year({review_time('date')}) AS INTEGER) AS year, count(*) AS reviews
FROM reviews GROUP BY 1
"""


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews per stored star value, null and NaN included."""
    return profiling.star_distribution(inputs.raw_reviews(spark, data_dir))


STAR_DISTRIBUTION_SQL = "SELECT stars, count(*) AS reviews FROM reviews GROUP BY stars"


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of words per raw review (null text left out)."""
    raw = inputs.raw_reviews(spark, data_dir)
    words = raw.select(profiling.word_count("text").alias("word_count"))
    return profiling.histogram(words, "word_count", 50)


WORD_COUNT_HISTOGRAM_SQL = f"""
WITH w AS (SELECT CAST({word_count('text')} AS DOUBLE) AS x FROM reviews WHERE text IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM w),
p AS (SELECT lo, (hi - lo) / 50.0 AS width FROM b WHERE lo IS NOT NULL),
c AS (SELECT CAST(least(floor((x - p.lo) / p.width), 49) AS INTEGER) AS bin, count(*) AS n
      FROM w CROSS JOIN p GROUP BY 1)
SELECT CAST(r.range AS INTEGER) AS bin, p.lo + r.range * p.width AS lo,
       p.lo + r.range * p.width + p.width AS hi, coalesce(c.n, 0) AS reviews
FROM range(50) AS r CROSS JOIN p LEFT JOIN c ON c.bin = r.range
"""


def _kept_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = drop_missing(inputs.raw_reviews(spark, data_dir), ("text", "stars"))
    return kept.select(char_length("text").cast("double").alias("review_length"))


def review_length_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 99th-percentile length in code points of the rows cleaning keeps."""
    lengths = _kept_lengths(spark, data_dir)
    out = exact_quantiles(lengths, "review_length", [0.99], names=["p99"]).select("rows", "p99")
    return out.where(F.col("rows").isNotNull())


_KEPT_LENGTHS_SQL = """
SELECT CAST(length(text) AS DOUBLE) AS len FROM reviews
WHERE stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL"""

REVIEW_LENGTH_P99_SQL = f"""
SELECT count(*) AS rows, quantile_disc(len, 0.99) AS p99 FROM ({_KEPT_LENGTHS_SQL}) HAVING count(*) > 0
"""


def review_length_p99_approx(spark: SparkSession, data_dir: str, rel_err: float = 0.05) -> DataFrame:
    """The 99th-percentile length from a sketch with rank error ``rel_err``."""
    lengths = _kept_lengths(spark, data_dir)
    out = lengths.agg(
        F.count(F.lit(1)).alias("rows"),
        approx_quantile("review_length", 0.99, rel_err).cast("double").alias("p99_approx"),
    )
    return out.where(F.col("rows") > 0)


def review_text_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in code points and words, and year and month of each raw review."""
    return profiling.text_measures(inputs.raw_reviews(spark, data_dir))


REVIEW_TEXT_MEASURES_SQL = f"""
SELECT review_id, CAST(length(text) AS INTEGER) AS review_length, {word_count('text')} AS word_count,
       CAST(year({review_time('date')}) AS INTEGER) AS year, CAST(month({review_time('date')}) AS INTEGER) AS month
FROM reviews
"""


def drop_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews with exact repeated rows removed."""
    return dedup.drop_duplicate_rows(inputs.raw_reviews(spark, data_dir).select(*REVIEW_COLUMNS))


DROP_DUPLICATE_REVIEWS_SQL = f"SELECT DISTINCT {', '.join(REVIEW_COLUMNS)} FROM reviews"


def review_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids present in more than one raw row, with copies and distinct versions."""
    return dedup.key_audit(inputs.raw_reviews(spark, data_dir).select(*REVIEW_COLUMNS), "review_id")


REVIEW_KEY_AUDIT_SQL = f"""
SELECT review_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT {', '.join(REVIEW_COLUMNS)}, count(*) AS n FROM reviews GROUP BY ALL)
GROUP BY review_id HAVING sum(n) > 1
"""


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews breaking a validation rule, with the first rule broken."""
    _, invalid = quality.validate(inputs.raw_reviews(spark, data_dir))
    return invalid.select("review_id", "reason")


QUARANTINE_INVALID_REVIEWS_SQL = f"""
SELECT review_id, reason FROM (
  SELECT review_id, CASE
    WHEN stars IS NULL OR isnan(stars) THEN 'missing_stars'
    WHEN stars < 1 OR stars > 5 THEN 'bad_stars'
    WHEN text IS NULL THEN 'missing_text'
    WHEN {review_time('date')} IS NULL THEN 'bad_date'
    WHEN coalesce(useful < 0 OR funny < 0 OR cool < 0, false) THEN 'bad_votes'
  END AS reason FROM reviews)
WHERE reason IS NOT NULL
"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews whose business or author is null or not in its table."""
    return quality.orphans(
        inputs.raw_reviews(spark, data_dir), inputs.businesses(spark, data_dir), inputs.reviewers(spark, data_dir)
    )


ORPHAN_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, missing_business, missing_user FROM (
  SELECT review_id, user_id, business_id,
         business_id IS NULL OR business_id NOT IN (SELECT business_id FROM businesses) AS missing_business,
         user_id IS NULL OR user_id NOT IN (SELECT user_id FROM reviewers) AS missing_user
  FROM reviews)
WHERE missing_business OR missing_user
"""


def explore_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw-review profiles of one run as one long table.

    Rows are ``(profile, item, metric, value)``: the schema and present
    values per column, null counts, summary statistics with quartiles, yearly
    counts, star counts and the word-count histogram. ``profiling.explore_tables``
    returns the same profiles as separate tables.
    """
    tables = profiling.explore_tables(inputs.raw_reviews(spark, data_dir))
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        metrics = [c for c in df.columns[1:]]
        parts.append(
            df.select(
                F.lit(name).alias("profile"),
                F.col(key).cast("string").alias("item"),
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                            for m in metrics
                        ]
                    )
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
