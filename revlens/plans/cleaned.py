"""Queries over the cleaned review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import aggregates, dedup, enrichment, histories, sketches, windows
from revlens.operators.cleaning import clean_reviews as clean_raw_reviews
from revlens.operators.ranking import numbered_rows, top_k
from revlens.operators.sampling import sample_rows as keyed_sample
from revlens.operators.sampling import split_column
from revlens.plans import inputs
from revlens.plans.sql_fragments import WS, clean_reviews_cte, review_time, unit_hash
from revlens.schema import CLEAN_COLUMNS, SORTED_COLUMNS

CLEAN = f"WITH {clean_reviews_cte()}\n"


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned review table: usable rows, filled votes, capped length, int types."""
    return inputs.cleaned_reviews(spark, data_dir)


CLEAN_REVIEWS_SQL = CLEAN + f"SELECT {', '.join(CLEAN_COLUMNS)} FROM clean"


def clean_reviews_sketch_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with the length cap from a sketch quantile of rank error 0.05."""
    return clean_raw_reviews(inputs.raw_reviews(spark, data_dir), q=0.99, rel_err=0.05)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, mean stars given and mean capped length."""
    return aggregates.user_features(inputs.cleaned_reviews(spark, data_dir))


USER_FEATURES_SQL = CLEAN + """
SELECT user_id, count(*) AS review_count, avg(stars) AS avg_rating_given,
       avg(review_length) AS avg_review_length
FROM clean GROUP BY user_id"""


def monthly_business_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and review count per business and calendar month."""
    return aggregates.monthly_stats(inputs.cleaned_reviews(spark, data_dir))


MONTHLY_STATS_CTE = f""",
monthly AS (
  SELECT business_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         avg(stars) AS avg_rating, count(*) AS review_count
  FROM (SELECT business_id, stars, {review_time('date')} AS ts FROM clean)
  GROUP BY ALL
)
"""

MONTHLY_BUSINESS_STATS_SQL = CLEAN + MONTHLY_STATS_CTE + "SELECT * FROM monthly"


def lag_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly lag features as model input."""
    monthly = aggregates.monthly_stats(inputs.cleaned_reviews(spark, data_dir))
    return windows.require_history(windows.lag_features(monthly)).select(
        "business_id", "year", "month", "avg_rating", "review_count", "lag_avg1", "lag_cnt1"
    )


def monthly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business-month with the previous active month's rating and count."""
    return lag_feature_table(spark, data_dir)


LAGGED_CTE = """,
lagged AS (
  SELECT business_id, year, month, avg_rating, review_count,
         lag(avg_rating) OVER w AS lag_avg1, lag(review_count) OVER w AS lag_cnt1,
         lag(year * 12 + month) OVER w AS lag_index
  FROM monthly WHERE year IS NOT NULL AND month IS NOT NULL
  WINDOW w AS (PARTITION BY business_id ORDER BY year, month)
)
"""

MONTHLY_LAG_FEATURES_SQL = (
    CLEAN + MONTHLY_STATS_CTE + LAGGED_CTE
    + "SELECT business_id, year, month, avg_rating, review_count, lag_avg1, lag_cnt1 "
    + "FROM lagged WHERE lag_cnt1 IS NOT NULL"
)


def business_month_gap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-months per calendar gap back to their previous active month."""
    return windows.gap_counts(aggregates.monthly_stats(inputs.cleaned_reviews(spark, data_dir)))


BUSINESS_MONTH_GAP_COUNTS_SQL = (
    CLEAN + MONTHLY_STATS_CTE + LAGGED_CTE
    + "SELECT CAST(year * 12 + month - lag_index AS INTEGER) AS gap_months, count(*) AS business_months "
    + "FROM lagged WHERE lag_index IS NOT NULL GROUP BY 1"
)


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 5% sample of cleaned reviews keyed by review id."""
    return keyed_sample(inputs.cleaned_reviews(spark, data_dir), 0.05, 42, ("review_id",))


SAMPLE_REVIEWS_SQL = CLEAN + (
    f"SELECT {', '.join(CLEAN_COLUMNS)} FROM clean "
    f"WHERE {unit_hash('sample:42', 'coalesce(review_id, %s)' % repr(''))} < 0.05"
)


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 80/20 train/test label per cleaned review, keyed by review id."""
    clean = inputs.cleaned_reviews(spark, data_dir).select("review_id")
    return split_column(clean, (0.8, 0.2), 42, ("review_id",), "split", "part", ("train", "test"))


SPLIT_REVIEWS_SQL = CLEAN + (
    "SELECT review_id, CASE WHEN "
    f"{unit_hash('split:42', 'coalesce(review_id, %s)' % repr(''))} < 0.8 THEN 'train' ELSE 'test' END AS part "
    "FROM clean"
)


def preview_cleaned_reviews(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned reviews ordered by every column, nulls first."""
    clean = inputs.cleaned_reviews(spark, data_dir)
    return clean.orderBy(*[F.col(c).asc_nulls_first() for c in CLEAN_COLUMNS]).limit(n)


PREVIEW_CLEANED_REVIEWS_SQL = CLEAN + (
    f"SELECT {', '.join(CLEAN_COLUMNS)} FROM clean ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in CLEAN_COLUMNS)
    + " LIMIT 10"
)


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per review id, preferring the latest-dated edit."""
    return dedup.latest_versions(inputs.cleaned_reviews(spark, data_dir))


def city_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars per city, folding case and padding."""
    return aggregates.city_rating_summary(inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir))


CITY_RATING_SUMMARY_SQL = CLEAN + """
SELECT lower(regexp_replace(b.city, '^[""" + WS + """]+|[""" + WS + """]+$', '', 'g')) AS city_key,
       count(DISTINCT c.business_id) AS businesses,
       count(*) AS reviews, avg(c.stars) AS avg_stars
FROM clean c JOIN businesses b ON c.business_id = b.business_id
GROUP BY 1"""


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and an estimate of distinct reviewers per business."""
    return sketches.approx_distinct_per_key(inputs.cleaned_reviews(spark, data_dir), "business_id", "user_id")


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median, 90th and 99th percentiles of votes and length."""
    return sketches.approx_quantiles(
        inputs.cleaned_reviews(spark, data_dir), ("useful", "funny", "cool", "review_length"), (0.5, 0.9, 0.99)
    )


def yearly_star_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and share of the year per year and star value."""
    return aggregates.yearly_star_mix(inputs.cleaned_reviews(spark, data_dir)).select(
        "year", "stars", "reviews", "share"
    )


YEARLY_STAR_MIX_SQL = CLEAN + f"""
SELECT year, stars, reviews, reviews / sum(reviews) OVER (PARTITION BY year) AS share FROM (
  SELECT CAST(year({review_time('date')}) AS INTEGER) AS year, stars, count(*) AS reviews
  FROM clean GROUP BY ALL)"""


def business_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: reviews, mean and deviation of stars, first and last day."""
    return aggregates.business_rating_summary(inputs.cleaned_reviews(spark, data_dir))


BUSINESS_RATING_SUMMARY_SQL = CLEAN + f"""
SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars, stddev_samp(stars) AS stddev_stars,
       CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day
FROM (SELECT business_id, stars, {review_time('date')} AS ts FROM clean) GROUP BY business_id"""


def top_reviewed_businesses(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most reviewed businesses with name, city and share of reviews.

    Reviews are counted per business first (map-side combined, so the hot
    business costs one partial row per task). Only the ``k`` winners are
    looked up in the business table, and business ids are unique there, so
    the lookup side has at most ``k`` rows and is broadcast.
    """
    clean = inputs.cleaned_reviews(spark, data_dir).where(F.col("business_id").isNotNull())
    counts = clean.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    total = counts.agg(F.sum("reviews")).scalar()
    best = top_k(counts, [F.col("reviews").desc(), F.col("business_id").asc()], k, "business_rank")
    names = inputs.businesses(spark, data_dir).select("business_id", "name", "city")
    found = names.join(F.broadcast(best.select("business_id")), "business_id", "left_semi")
    return best.join(F.broadcast(found), "business_id", "left").select(
        "business_rank", "business_id", "name", "city", "reviews", (F.col("reviews") / total).alias("share")
    )


TOP_REVIEWED_BUSINESSES_SQL = CLEAN + """,
counts AS (SELECT business_id, count(*) AS reviews FROM clean WHERE business_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT business_id, reviews, row_number() OVER (ORDER BY reviews DESC, business_id ASC) AS r FROM counts)
SELECT CAST(r AS INTEGER) AS business_rank, ranked.business_id, b.name, b.city, reviews,
       reviews / (SELECT sum(reviews) FROM counts) AS share
FROM ranked LEFT JOIN businesses b ON b.business_id = ranked.business_id
WHERE r <= 100"""


def prolific_reviewers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` reviewers with the most cleaned reviews, with name and fans.

    Same shape as the business ranking: count per user, keep ``k``, then look
    the winners up in the reviewer table through a broadcast of ``k`` rows.
    """
    clean = inputs.cleaned_reviews(spark, data_dir).where(F.col("user_id").isNotNull())
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"))
    best = top_k(counts, [F.col("reviews").desc(), F.col("user_id").asc()], k, "reviewer_rank")
    people = inputs.reviewers(spark, data_dir).select("user_id", "name", "fans")
    found = people.join(F.broadcast(best.select("user_id")), "user_id", "left_semi")
    return best.join(F.broadcast(found), "user_id", "left").select(
        "reviewer_rank", "user_id", "name", "fans", "reviews", "avg_stars"
    )


PROLIFIC_REVIEWERS_SQL = CLEAN + """,
counts AS (SELECT user_id, count(*) AS reviews, avg(stars) AS avg_stars FROM clean WHERE user_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY reviews DESC, user_id ASC) AS r FROM counts)
SELECT CAST(r AS INTEGER) AS reviewer_rank, ranked.user_id, p.name, p.fans, reviews, avg_stars
FROM ranked LEFT JOIN reviewers p ON p.user_id = ranked.user_id
WHERE r <= 100"""


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform-wide reviews, mean stars and distinct businesses per month."""
    return aggregates.monthly_review_volume(inputs.cleaned_reviews(spark, data_dir))


MONTHLY_REVIEW_VOLUME_SQL = CLEAN + f"""
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS reviews,
       avg(stars) AS avg_stars, count(DISTINCT business_id) AS businesses
FROM (SELECT business_id, stars, {review_time('date')} AS ts FROM clean) WHERE ts IS NOT NULL GROUP BY 1, 2"""


def vote_totals_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and total useful, funny and cool votes per star value."""
    return aggregates.vote_totals_by_star(inputs.cleaned_reviews(spark, data_dir))


VOTE_TOTALS_BY_STAR_SQL = CLEAN + """
SELECT stars, count(*) AS reviews, CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful, CAST(coalesce(sum(funny), 0) AS BIGINT) AS funny,
       CAST(coalesce(sum(cool), 0) AS BIGINT) AS cool
FROM clean GROUP BY stars"""


def review_length_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean, median and 90th percentile of capped length per star value."""
    return aggregates.review_length_by_star(inputs.cleaned_reviews(spark, data_dir))


REVIEW_LENGTH_BY_STAR_SQL = CLEAN + """
SELECT stars, count(*) AS reviews, avg(review_length) AS avg_length,
       quantile_disc(review_length, 0.5) AS p50, quantile_disc(review_length, 0.9) AS p90
FROM clean GROUP BY stars"""


LATEST_REVIEW_VERSIONS_SQL = CLEAN + f"""
SELECT {', '.join(CLEAN_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY ts IS NULL, ts DESC NULLS LAST, text DESC NULLS LAST, stars DESC NULLS LAST,
             user_id DESC NULLS LAST, business_id DESC NULLS LAST, useful DESC NULLS LAST,
             funny DESC NULLS LAST, cool DESC NULLS LAST, review_length DESC NULLS LAST, date DESC NULLS LAST) AS r
  FROM (SELECT *, {review_time('date')} AS ts FROM clean WHERE review_id IS NOT NULL))
WHERE r = 1"""


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars per business category."""
    return aggregates.category_rating_summary(inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir))


CATEGORY_RATING_SUMMARY_SQL = CLEAN + """,
cats AS (
  SELECT DISTINCT business_id, trim(c) AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM businesses)
  WHERE trim(c) <> ''),
per_business AS (SELECT business_id, count(*) AS reviews, sum(stars) AS star_sum, count(stars) AS starred FROM clean GROUP BY business_id)
SELECT category, count(*) AS businesses, CAST(sum(reviews) AS BIGINT) AS reviews, sum(star_sum) / nullif(sum(starred), 0) AS avg_stars
FROM per_business JOIN cats USING (business_id) GROUP BY category"""


def elite_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean stars in reviewers' elite years versus their other years."""
    return aggregates.elite_year_ratings(inputs.cleaned_reviews(spark, data_dir), inputs.reviewers(spark, data_dir))


ELITE_YEAR_RATINGS_SQL = CLEAN + f""",
dated AS (SELECT user_id, stars, CAST(year({review_time('date')}) AS BIGINT) AS year FROM clean)
SELECT coalesce(list_contains(r.elite, d.year), false) AS elite_year, count(DISTINCT d.user_id) AS reviewers,
       count(*) AS reviews, avg(d.stars) AS avg_stars
FROM dated d JOIN reviewers r ON r.user_id = d.user_id
WHERE d.year IS NOT NULL
GROUP BY 1"""


def open_status_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars of open versus closed businesses."""
    return aggregates.open_status_ratings(inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir))


OPEN_STATUS_RATINGS_SQL = CLEAN + """
SELECT b.is_open, count(DISTINCT c.business_id) AS businesses, count(*) AS reviews, avg(c.stars) AS avg_stars
FROM clean c JOIN businesses b ON b.business_id = c.business_id GROUP BY b.is_open"""



def price_range_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars per normalised price range."""
    return aggregates.price_range_ratings(inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir))


PRICE_RANGE_RATINGS_SQL = (CLEAN + """,
per_business AS (SELECT business_id, count(*) AS reviews, sum(stars) AS star_sum, count(stars) AS starred FROM clean GROUP BY business_id),
prices AS (
  SELECT business_id, CASE WHEN v = '' OR v = 'None' THEN NULL ELSE v END AS price_range
  FROM (SELECT business_id, trim(regexp_replace(trim(attributes.price_range), '^u?''(.*)''$', '\\1')) AS v FROM businesses))
SELECT price_range, count(*) AS businesses, CAST(sum(reviews) AS BIGINT) AS reviews, sum(star_sum) / nullif(sum(starred), 0) AS avg_stars
FROM per_business JOIN prices USING (business_id) GROUP BY price_range""")


def opening_days_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars by the number of days a week with opening hours."""
    return aggregates.opening_days_ratings(inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir))


OPENING_DAYS_RATINGS_SQL = (CLEAN + """,
per_business AS (SELECT business_id, count(*) AS reviews, sum(stars) AS star_sum, count(stars) AS starred FROM clean GROUP BY business_id),
days AS (
  SELECT business_id, CAST(""" + " + ".join(
    f"(CASE WHEN trim(hours.{d}) <> '' THEN 1 ELSE 0 END)" for d in aggregates.DAYS
) + """ AS INTEGER) AS open_days FROM businesses)
SELECT open_days, count(*) AS businesses, CAST(sum(reviews) AS BIGINT) AS reviews, sum(star_sum) / nullif(sum(starred), 0) AS avg_stars
FROM per_business JOIN days USING (business_id) GROUP BY open_days""")


def reviewer_tenure_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers, reviews and mean stars by whole years of account age at review time."""
    return aggregates.reviewer_tenure_activity(inputs.cleaned_reviews(spark, data_dir), inputs.reviewers(spark, data_dir))


REVIEWER_TENURE_ACTIVITY_SQL = (CLEAN + f""",
r AS (SELECT user_id, stars, CAST({review_time('date')} AS DATE) AS day FROM clean),
a AS (SELECT user_id, CAST({review_time('since')} AS DATE) AS since_day FROM reviewers)
SELECT CAST(year(day) - year(since_day)
            - CASE WHEN month(day) < month(since_day) OR (month(day) = month(since_day) AND day(day) < day(since_day))
                   THEN 1 ELSE 0 END AS INTEGER) AS tenure_years,
       count(DISTINCT r.user_id) AS reviewers, count(*) AS reviews, avg(stars) AS avg_stars
FROM r JOIN a ON a.user_id = r.user_id
WHERE day IS NOT NULL AND since_day IS NOT NULL AND r.user_id IS NOT NULL
GROUP BY 1""")


def wifi_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars per normalised wifi attribute."""
    return aggregates.wifi_ratings(inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir))


WIFI_RATINGS_SQL = (CLEAN + """,
per_business AS (SELECT business_id, count(*) AS reviews, sum(stars) AS star_sum, count(stars) AS starred FROM clean GROUP BY business_id),
wifi AS (
  SELECT business_id, CASE WHEN v = '' OR v = 'None' THEN NULL ELSE v END AS wifi
  FROM (SELECT business_id, trim(regexp_replace(trim(attributes.wifi), '^u?''(.*)''$', '\\1')) AS v FROM businesses))
SELECT wifi, count(*) AS businesses, CAST(sum(reviews) AS BIGINT) AS reviews, sum(star_sum) / nullif(sum(starred), 0) AS avg_stars
FROM per_business JOIN wifi USING (business_id) GROUP BY wifi""")


def business_review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business-year: reviews, the previous year's reviews and the change."""
    return aggregates.business_review_growth(inputs.cleaned_reviews(spark, data_dir))


BUSINESS_REVIEW_GROWTH_SQL = CLEAN + f""",
yearly AS (
  SELECT business_id, CAST(year(ts) AS INTEGER) AS year, count(*) AS reviews
  FROM (SELECT business_id, {review_time('date')} AS ts FROM clean) WHERE ts IS NOT NULL GROUP BY ALL)
SELECT a.business_id, a.year, a.reviews, coalesce(b.reviews, 0) AS prev_year_reviews,
       a.reviews - coalesce(b.reviews, 0) AS change
FROM yearly a LEFT JOIN yearly b ON b.business_id IS NOT DISTINCT FROM a.business_id AND b.year = a.year - 1"""


def sort_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned reviews in one numbered order by business and date."""
    return numbered_rows(inputs.cleaned_reviews(spark, data_dir), SORTED_COLUMNS, SORTED_COLUMNS[:-2])


SORT_CLEANED_REVIEWS_SQL = CLEAN + (
    "SELECT row_number() OVER (ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in SORTED_COLUMNS)
    + f") AS position, {', '.join(CLEAN_COLUMNS)} FROM clean"
)


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned review with its year, business and author."""
    return enrichment.enrich_reviews(
        inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir), inputs.reviewers(spark, data_dir)
    )


ENRICH_REVIEWS_SQL = CLEAN + f"""
SELECT {', '.join(f'c.{c}' for c in CLEAN_COLUMNS)}, CAST(year({review_time('c.date')}) AS INTEGER) AS year,
       b.name AS business_name, b.city, b.state, b.is_open, b.categories, r.since AS reviewer_since, r.fans AS reviewer_fans
FROM clean c LEFT JOIN businesses b ON b.business_id = c.business_id LEFT JOIN reviewers r ON r.user_id = c.user_id"""


def reviewer_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stars of reviewers with ten or more reviews change per year."""
    return aggregates.reviewer_rating_drift(inputs.cleaned_reviews(spark, data_dir))


REVIEWER_RATING_DRIFT_SQL = CLEAN + f"""
SELECT user_id, count(*) AS reviews, regr_slope(stars, epoch(ts) - 1262304000) * 365.25 * 86400 AS stars_per_year
FROM (SELECT user_id, stars, {review_time('date')} AS ts FROM clean)
WHERE user_id IS NOT NULL AND stars IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id HAVING count(*) >= 10 AND min(ts) < max(ts)"""


def review_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of each review's business and author just before it was written."""
    return histories.history_features(latest_review_versions(spark, data_dir))


REVIEW_HISTORY_FEATURES_SQL = f"""
WITH timed AS (SELECT *, {review_time('date')} AS ts FROM ({LATEST_REVIEW_VERSIONS_SQL}))
SELECT review_id, business_id, user_id, stars,
       CASE WHEN ts IS NOT NULL AND business_id IS NOT NULL THEN count(ts) OVER business END AS business_reviews,
       CASE WHEN ts IS NOT NULL AND business_id IS NOT NULL THEN avg(stars) FILTER (WHERE ts IS NOT NULL) OVER business END AS business_stars,
       CASE WHEN ts IS NOT NULL AND user_id IS NOT NULL THEN count(ts) OVER author END AS author_reviews,
       CASE WHEN ts IS NOT NULL AND user_id IS NOT NULL THEN avg(stars) FILTER (WHERE ts IS NOT NULL) OVER author END AS author_stars
FROM timed
WINDOW business AS (PARTITION BY business_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       author AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month since which each business has been rated better or worse than before."""
    return histories.turning_points(latest_review_versions(spark, data_dir))


RATING_TURNING_POINTS_SQL = f"""
WITH dated AS (
  SELECT business_id, stars, CAST(date_trunc('month', ts) AS DATE) AS month
  FROM (SELECT *, {review_time('date')} AS ts FROM ({LATEST_REVIEW_VERSIONS_SQL}))
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND ts IS NOT NULL),
splits AS (
  SELECT m.business_id, m.month AS turning_month,
         count(*) FILTER (WHERE d.month < m.month) AS reviews_before, avg(d.stars) FILTER (WHERE d.month < m.month) AS stars_before,
         count(*) FILTER (WHERE d.month >= m.month) AS reviews_after, avg(d.stars) FILTER (WHERE d.month >= m.month) AS stars_after
  FROM (SELECT DISTINCT business_id, month FROM dated) m JOIN dated d USING (business_id)
  GROUP BY ALL HAVING reviews_before > 0),
gains AS (
  SELECT *, reviews_before * reviews_after / (reviews_before + reviews_after) * pow(stars_after - stars_before, 2) AS gain FROM splits)
SELECT * FROM (SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY business_id) * (1 - 1e-9))
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY turning_month) = 1"""
