"""Parsing of review times given as local wall-clock strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import strip_whitespace

# YYYY-MM-DD, optionally followed by a space or T, HH:MM:SS and an optional Z.
REVIEW_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})Z?)?$"


def review_time(value: str | Column) -> Column:
    """Parse a review time into ``timestamp_ntz``; null when it is not valid.

    Surrounding white space is ignored. The text must be a date, optionally
    with a time, that names a real calendar day and time of day (no 30
    February, no hour 24, no year 0). A trailing Z is accepted and the clock
    value is kept as written, without any time-zone shift. One regular
    expression checks the shape; the fields are then read by position.
    """
    text = strip_whitespace(F.col(value) if isinstance(value, str) else value)

    def field(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    has_time = F.length(text) > 10
    year = field(1, 4)
    stamp = F.try_make_timestamp_ntz(
        year,
        field(6, 2),
        field(9, 2),
        F.when(has_time, field(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, field(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, field(18, 2)).otherwise(F.lit(0)),
    )
    return F.when(text.rlike(REVIEW_TIME_PATTERN) & (year >= 1), stamp)


def review_year(value: str | Column) -> Column:
    """Calendar year of a review time, null when it does not parse."""
    return F.year(review_time(value))


def review_month(value: str | Column) -> Column:
    """Calendar month (1 to 12) of a review time, null when it does not parse."""
    return F.month(review_time(value))
