"""How the record of businesses and reviewers develops: what was known before each review, and when ratings turned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import review_time
from revlens.sources.tables import reusable

#: Gains this close to each other, relative to the greatest, count as equal.
TIE = 1e-9


def _with_record(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add the number and mean stars of strictly earlier rows (``day``, ``second``) with the same ``key``.

    Earlier days come as running totals of one small row per key and day, and
    only the rows of one day meet in a window. So a business with a large part of all
    reviews is spread over its days. Rows without a key or a day take part in no
    count; ``__lane`` spreads them too.
    """
    known = F.col(key).isNotNull() & F.col("day").isNotNull()
    laned = rows.withColumn("__lane", F.when(known, F.lit(0)).otherwise(F.xxhash64("review_id")))

    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = rows.where(known).groupBy(key, "day").agg(
        F.count("*").alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("total")
    )
    starts = daily.select(
        key, "day", F.lit(0).cast("long").alias("__lane"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__{c}") for c in ("n", "rated", "total")],
    )
    same_day = Window.partitionBy(key, "day", "__lane").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    placed = laned.select(
        "*", F.count(F.lit(1)).over(same_day).alias("__day_n"), F.count("stars").over(same_day).alias("__day_rated"),
        F.coalesce(F.sum("stars").over(same_day), F.lit(0)).alias("__day_total"),
    ).join(starts, [key, "day", "__lane"], "left")
    rated = F.col("__rated") + F.col("__day_rated")
    return placed.select(
        *rows.columns,
        (F.col("__n") + F.col("__day_n")).alias(f"{prefix}_reviews"),
        F.when(rated > 0, (F.col("__total") + F.col("__day_total")) / rated).alias(f"{prefix}_stars"),
    )


def history_features(reviews: DataFrame) -> DataFrame:
    """What was known of each review's business and author just before it was written.

    ``reviews`` has one row per review id. ``business_reviews`` and
    ``business_stars`` are the number and the mean stars of the business's reviews
    at a strictly earlier time, ``author_reviews`` and ``author_stars`` the same for the
    author, so a model trained on them sees nothing of the future. Without a valid
    date all four are null; a null id makes its own two null.
    """
    at = review_time("date")
    timed = reviews.select(
        "review_id", "business_id", "user_id", "stars", F.to_date(at).alias("day"),
        (F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)).alias("second"),
    )
    stored = reusable(timed)
    found = _with_record(_with_record(stored, "business_id", "business"), "user_id", "author")
    return found.drop("day", "second")


def _gain(n: Column, total: Column, all_n: Column, all_total: Column) -> Column:
    """How much of the squared deviations from the mean a split into the first ``n`` rows and the rest explains."""
    apart = (all_total - total) / (all_n - n) - total / n
    return n * (all_n - n) / all_n * apart * apart


def turning_points(reviews: DataFrame) -> DataFrame:
    """The month since which each business's mean stars differ most from before.

    Of all splits of a business's reviews before a month and from it on, the one
    with the greatest gain wins, the earliest on a tie. Reviews are first summed
    per business and month, so a business is as many rows as it has months.
    Businesses with reviews in one month only have no row.
    """
    month = F.trunc(F.to_date(review_time("date")), "month")
    dated = reviews.select("business_id", "stars", month.alias("month")).dropna()
    monthly = dated.groupBy("business_id", "month").agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
    business = Window.partitionBy("business_id")
    before = business.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    split = monthly.select(
        "business_id", "month",
        F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"),
        F.sum("n").over(business).alias("all_n"), F.sum("total").over(business).alias("all_total"),
    ).where(F.col("n").isNotNull())
    n, total, all_n, all_total = map(F.col, ("n", "total", "all_n", "all_total"))
    gains = split.withColumn("gain", _gain(n, total, all_n, all_total))
    best = gains.withColumn("best", F.max("gain").over(business)).where(F.col("gain") >= F.col("best") * (1 - TIE))
    first = best.groupBy("business_id").agg(F.min(F.struct("month", "n", "total", "all_n", "all_total", "gain")).alias("s"))
    return first.select(
        "business_id",
        F.col("s.month").alias("turning_month"),
        F.col("s.n").alias("reviews_before"),
        (F.col("s.total") / F.col("s.n")).alias("stars_before"),
        (F.col("s.all_n") - F.col("s.n")).alias("reviews_after"),
        ((F.col("s.all_total") - F.col("s.total")) / (F.col("s.all_n") - F.col("s.n"))).alias("stars_after"),
        F.col("s.gain").alias("gain"),
    )
