"""Grouped summaries of cleaned reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import review_time
from revlens.functions.text import strip_whitespace
from revlens.operators.quantiles import exact_quantiles


def _star_sums() -> list[Column]:
    """Reviews, the sum of their stars and how many have stars, to combine into means later."""
    return [
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("star_sum"), F.count("stars").alias("starred")
    ]


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add calendar ``year`` and ``month`` of the review time (null when unparseable)."""
    staged = df.withColumn("__ts", review_time(date))
    return staged.withColumns({"year": F.year("__ts"), "month": F.month("__ts")}).drop("__ts")


def user_features(clean: DataFrame) -> DataFrame:
    """Per user: review count, mean stars given and mean capped review length."""
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("stars").alias("avg_rating_given"),
        F.avg("review_length").alias("avg_review_length"),
    )


def monthly_stats(clean: DataFrame) -> DataFrame:
    """Mean stars and review count per business, year and month.

    Unparseable dates form, per business, one group with null year and month.
    Partial aggregation runs before the shuffle, so a business holding a large
    share of reviews sends one partial row per task and month.
    """
    return (
        with_calendar(clean.select("business_id", "stars", "date"))
        .groupBy("business_id", "year", "month")
        .agg(F.avg("stars").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
    )


def business_rating_summary(clean: DataFrame) -> DataFrame:
    """Per business: reviews, mean and sample deviation of stars, first and last day."""
    dated = clean.select("business_id", "stars", F.to_date(review_time("date")).alias("__day"))
    return dated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.stddev_samp("stars").alias("stddev_stars"),
        F.min("__day").alias("first_day"),
        F.max("__day").alias("last_day"),
    )


def monthly_review_volume(clean: DataFrame) -> DataFrame:
    """Platform-wide reviews, mean stars and distinct businesses per calendar month."""
    dated = with_calendar(clean.select("business_id", "stars", "date")).where(F.col("year").isNotNull())
    return dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.countDistinct("business_id").alias("businesses"),
    )


def yearly_star_mix(clean: DataFrame) -> DataFrame:
    """Rows per year and star value with their share of the year."""
    counts = (
        with_calendar(clean.select("stars", "date"))
        .groupBy("year", "stars")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    per_year = Window.partitionBy("year")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(per_year))


def vote_totals_by_star(clean: DataFrame) -> DataFrame:
    """Rows and total useful, funny and cool votes per star value."""
    return clean.groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).alias(c) for c in ("useful", "funny", "cool")],
    )


def review_length_by_star(clean: DataFrame) -> DataFrame:
    """Rows, mean length and exact median and 90th percentile of length per star value.

    The percentiles come from counts per (stars, length), so no task gathers
    all lengths of the most common rating.
    """
    basic = clean.groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_length").alias("avg_length")
    )
    cuts = exact_quantiles(clean, "review_length", [0.5, 0.9], ["stars"], ["p50", "p90"]).drop("rows")
    cuts = cuts.withColumnRenamed("stars", "cut_stars")
    joined = basic.join(cuts, F.col("stars").eqNullSafe(F.col("cut_stars")), "left")
    return joined.select("stars", "reviews", "avg_length", "p50", "p90")


def city_rating_summary(clean: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars per normalised city.

    Reviews are first reduced to one row per business, so the join sees one
    row per key on both sides however skewed review volume is.
    """
    per_business = clean.groupBy("business_id").agg(
        *_star_sums()
    )
    cities = businesses.select("business_id", F.lower(strip_whitespace(F.col("city"))).alias("city_key"))
    joined = per_business.join(cities, "business_id", "inner")
    return joined.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("star_sum"), F.sum("starred")).alias("avg_stars"),
    )


def category_rating_summary(clean: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars per business category.

    A business's categories are its comma-separated ``categories`` entries,
    trimmed, empty ones dropped, each counted once. Reviews are reduced to
    one row per business before the join, and the category lists are split
    on the business side only, so no review row is ever duplicated.
    """
    per_business = clean.groupBy("business_id").agg(
        *_star_sums()
    )
    split = businesses.select(
        "business_id",
        F.array_distinct(
            F.filter(F.transform(F.split(F.col("categories"), ","), lambda c: F.trim(c)), lambda c: c != "")
        ).alias("cats"),
    )
    cats = split.select("business_id", F.explode_outer("cats").alias("category")).where(F.col("category").isNotNull())
    joined = per_business.join(cats, "business_id", "inner")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("star_sum"), F.sum("starred")).alias("avg_stars"),
    )


def elite_year_ratings(clean: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviews and mean stars written in the author's elite years versus other years.

    Reviews are reduced to one row per (user, year) first, so a prolific
    reviewer is one small group per year in the join with the reviewer
    table. Reviews with an unparseable date, a null author, or an author
    missing from the reviewer table are left out.
    """
    per_year = (
        with_calendar(clean.select("user_id", "stars", "date"))
        .where(F.col("year").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "year")
        .agg(*_star_sums())
    )
    joined = per_year.join(reviewers.select("user_id", "elite"), "user_id", "inner")
    flagged = joined.withColumn(
        "elite_year", F.coalesce(F.array_contains(F.col("elite"), F.col("year").cast("bigint")), F.lit(False))
    )
    return flagged.groupBy("elite_year").agg(
        F.countDistinct("user_id").alias("reviewers"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("star_sum"), F.sum("starred")).alias("avg_stars"),
    )


def open_status_ratings(clean: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars of open and closed businesses (``is_open``)."""
    per_business = clean.groupBy("business_id").agg(
        *_star_sums()
    )
    joined = per_business.join(businesses.select("business_id", "is_open"), "business_id", "inner")
    return joined.groupBy("is_open").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("star_sum"), F.sum("starred")).alias("avg_stars"),
    )


DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def attribute_value(col: str | F.Column) -> F.Column:
    """Normalise a raw attribute value: ``u'free'`` and ``'free'`` become ``free``; ``None`` text becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    bare = F.trim(F.regexp_replace(F.trim(c), r"^u?'(.*)'$", "$1"))
    return F.when((bare == "") | (bare == "None"), F.lit(None).cast("string")).otherwise(bare)


def _per_business(clean: DataFrame) -> DataFrame:
    return clean.groupBy("business_id").agg(*_star_sums())


def _summary_by(joined: DataFrame, key: str) -> DataFrame:
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("star_sum"), F.sum("starred")).alias("avg_stars"),
    )


def price_range_ratings(clean: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars per normalised price range (null when unknown)."""
    prices = businesses.select("business_id", attribute_value(F.col("attributes.price_range")).alias("price_range"))
    return _summary_by(_per_business(clean).join(prices, "business_id", "inner"), "price_range")


def opening_days_ratings(clean: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars by days per week with opening hours (0 to 7)."""
    open_days = sum(
        (F.when(F.trim(F.col(f"hours.{d}")) != "", 1).otherwise(0) for d in DAYS), F.lit(0)
    ).cast("int")
    days = businesses.select("business_id", open_days.alias("open_days"))
    return _summary_by(_per_business(clean).join(days, "business_id", "inner"), "open_days")


def reviewer_tenure_activity(clean: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviewers, reviews and mean stars by whole years of account age at the review day.

    Age is counted in completed years from the account's creation day to the
    review day, so it is negative for a review dated before the account.
    Reviews are reduced to one row per (user, day) before the join with the
    reviewer table; reviews or accounts without a parseable time are left out.
    """
    per_day = (
        clean.select("user_id", "stars", F.to_date(review_time("date")).alias("day"))
        .where(F.col("day").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "day")
        .agg(*_star_sums())
    )
    accounts = reviewers.select("user_id", F.to_date(review_time("since")).alias("since_day")).where(
        F.col("since_day").isNotNull()
    )
    joined = per_day.join(accounts, "user_id", "inner")
    before_anniversary = (F.month("day") < F.month("since_day")) | (
        (F.month("day") == F.month("since_day")) & (F.dayofmonth("day") < F.dayofmonth("since_day"))
    )
    tenure = F.year("day") - F.year("since_day") - F.when(before_anniversary, 1).otherwise(0)
    return joined.withColumn("tenure_years", tenure.cast("int")).groupBy("tenure_years").agg(
        F.countDistinct("user_id").alias("reviewers"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("star_sum"), F.sum("starred")).alias("avg_stars"),
    )


def wifi_ratings(clean: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars per normalised wifi attribute (null when unknown)."""
    wifi = businesses.select("business_id", attribute_value(F.col("attributes.wifi")).alias("wifi"))
    return _summary_by(_per_business(clean).join(wifi, "business_id", "inner"), "wifi")


def business_review_growth(clean: DataFrame) -> DataFrame:
    """Per business and year with reviews: reviews, the previous calendar year's reviews and the change.

    Counted per (business, year) first, so each business has one row per year; a year without reviews counts as 0 and a null
    business id is one business.
    """
    yearly = (
        with_calendar(clean.select("business_id", "date"))
        .where(F.col("year").isNotNull())
        .groupBy("business_id", "year")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    before = Window.partitionBy("business_id").orderBy("year")
    adjacent = F.lag("year").over(before) == F.col("year") - 1
    joined = yearly.withColumn(
        "prev_year_reviews", F.when(adjacent, F.lag("reviews").over(before)).otherwise(F.lit(0).cast("bigint"))
    )
    return joined.select(
        "business_id", "year", "reviews", "prev_year_reviews",
        (F.col("reviews") - F.col("prev_year_reviews")).alias("change"),
    )


def reviewer_rating_drift(clean: DataFrame, min_reviews: int = 10) -> DataFrame:
    """How the stars of each reviewer with ``min_reviews`` or more dated reviews change per year of 365.25 days.

    The slope of the least-squares line, from sums of deviations that tasks merge, so a prolific
    reviewer is never gathered and dates far from any origin lose no precision.
    """
    time = review_time("date")
    seconds = F.unix_date(F.to_date(time)) * 86_400.0 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    dated = clean.select("user_id", "stars", seconds.alias("at")).dropna()
    slopes = dated.groupBy("user_id").agg(
        F.count("*").alias("reviews"), (F.regr_slope("stars", "at") * (365.25 * 86_400)).alias("stars_per_year"),
        (F.min("at") < F.max("at")).alias("spread"),
    )
    return slopes.where((F.col("reviews") >= min_reviews) & F.col("spread")).drop("spread")
