"""Window operators over the monthly business panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _business_months() -> Window:
    return Window.partitionBy("business_id").orderBy("year", "month")


def lag_features(monthly: DataFrame, offset: int = 1) -> DataFrame:
    """Add the previous active month's rating and count as ``lag_avg1``, ``lag_cnt1``.

    Months are ordered per business by year then month; the previous row is
    the previous month that has reviews, however far back. Rows with a null
    year or month are dropped first. Both lags share one window, so one sort.
    """
    dated = monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    w = _business_months()
    return dated.withColumns(
        {
            "lag_avg1": F.lag("avg_rating", offset).over(w),
            "lag_cnt1": F.lag("review_count", offset).over(w),
        }
    )


def require_history(lagged: DataFrame) -> DataFrame:
    """Drop each business's first month (no previous month to compare with).

    A previous month whose reviews have no usable stars counts: its rating is null.
    """
    return lagged.where(F.col("lag_cnt1").isNotNull())


def month_gaps(monthly: DataFrame) -> DataFrame:
    """Each business-month after the first with its gap in calendar months to the previous one."""
    dated = monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    index = F.col("year") * 12 + F.col("month")
    gap = index - F.lag(index, 1).over(_business_months())
    return dated.select("business_id", "year", "month", gap.cast("int").alias("gap_months")).where(
        F.col("gap_months").isNotNull()
    )


def gap_counts(monthly: DataFrame) -> DataFrame:
    """Business-months per calendar gap to their previous active month."""
    return month_gaps(monthly).groupBy("gap_months").agg(F.count(F.lit(1)).alias("business_months"))
