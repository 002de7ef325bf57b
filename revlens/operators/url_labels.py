"""One label per web address from people's verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import strip_whitespace


def page_url(url: str | Column) -> Column:
    """The address of the page: without fragment and outer white space, A to Z in lower case up to the path."""
    page = strip_whitespace(F.regexp_replace(url, "(?s)#.*$", ""))
    start = F.regexp_extract(page, "(?s)^(.*?://[^/?]*)", 1)
    lower = F.translate(start, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(lower, F.substr(page, F.length(start) + 1))


def url_labels(verdicts: DataFrame) -> DataFrame:
    """Settle (``url``, ``verdict``, ``judged_at``) into one ``label`` per ``page_url``.

    Verdicts other than allow or block, in any letter case, are left out. The latest one
    counts, a time that is not known being the oldest, and block wins a tie. ``verdicts`` counts them and
    ``disputed`` tells whether they differ.
    """
    verdict = F.lower(strip_whitespace("verdict"))
    known = verdicts.select(page_url("url").alias("page_url"), (verdict == "block").alias("is_block"), "judged_at", verdict.alias("verdict"))
    known = known.where(F.col("verdict").isin("allow", "block") & (F.col("page_url") != ""))
    settled = known.groupBy("page_url").agg(
        F.max(F.struct("judged_at", "is_block")).alias("last"), F.count("*").alias("verdicts"),
        (F.min("is_block") != F.max("is_block")).alias("disputed"),
    )
    return settled.select("page_url", F.when(F.col("last.is_block"), "block").otherwise("allow").alias("label"), "verdicts", "disputed")
