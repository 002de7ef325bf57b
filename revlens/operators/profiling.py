"""Profiles of raw reviews: missing values, column summaries and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import review_time
from revlens.functions.text import char_length, word_count
from revlens.schema import REVIEW_COLUMNS, VOTE_COLUMNS
from revlens.sources.tables import reusable

_FLOATING = ("double", "float")


def _present(df: DataFrame, c: str) -> Column:
    """The column's value when it is neither null nor NaN, else null."""
    col = F.col(c)
    if dict(df.dtypes)[c] in _FLOATING:
        return F.when(~F.isnan(col), col)
    return col


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if dict(df.dtypes)[c] in _FLOATING:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _rows(*structs: Column) -> Column:
    """Unpivot one wide aggregate row into one row per struct."""
    return F.inline(F.array(*structs))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (NaN counts as missing); one aggregate pass."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    return wide.select(
        _rows(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("nulls")) for i, c in enumerate(cols)])
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type, present values and total rows per column."""
    cols = df.columns
    types = dict(df.dtypes)
    wide = df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(_present(df, c)).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    return wide.select(
        _rows(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"n{i}").alias("non_null"),
                    F.col("total").alias("total_rows"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, typed.

    Statistics use values that are neither null nor NaN.
    """
    stats = []
    for i, c in enumerate(cols):
        v = _present(df, c).cast("double")
        stats += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*stats)
    return wide.select(
        _rows(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"sd{i}").alias("stddev"),
                    F.col(f"min{i}").alias("min"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )


def numeric_columns(df: DataFrame) -> list[str]:
    numeric = ("double", "float", "bigint", "int", "smallint", "tinyint")
    return [c for c, t in df.dtypes if t in numeric or t.startswith("decimal")]


def summarize_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Describe plus interpolated quartiles (q25, q50, q75) for numeric columns.

    Quartiles are exact: position ``(n - 1) * f`` in the sorted values, linearly
    interpolated (Spark's ``percentile``).
    """
    cols = list(cols or numeric_columns(df))
    stats = []
    for i, c in enumerate(cols):
        v = _present(df, c).cast("double")
        stats += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q{i}"),
        ]
    wide = df.agg(*stats)
    return wide.select(
        _rows(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"sd{i}").alias("stddev"),
                    F.col(f"min{i}").alias("min"),
                    F.get(F.col(f"q{i}"), 0).alias("q25"),
                    F.get(F.col(f"q{i}"), 1).alias("q50"),
                    F.get(F.col(f"q{i}"), 2).alias("q75"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )


def text_measures(df: DataFrame, text: str = "text", date: str = "date", key: str = "review_id") -> DataFrame:
    """Per row: length in code points and in words, and calendar year and month."""
    staged = df.select(F.col(key), F.col(text), review_time(date).alias("__ts"))
    return staged.select(
        F.col(key),
        char_length(text).alias("review_length"),
        word_count(text).alias("word_count"),
        F.year("__ts").alias("year"),
        F.month("__ts").alias("month"),
    )


def with_word_count(df: DataFrame, col: str = "text", out: str = "word_count") -> DataFrame:
    """Add the number of white-space separated words (0 for empty, null for null text)."""
    return df.withColumn(out, word_count(col))


def yearly_counts(df: DataFrame, date: str = "date") -> DataFrame:
    """Rows per calendar year; unparseable or null dates form the null year."""
    return (
        df.select(F.year(review_time(date)).alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def star_distribution(df: DataFrame, col: str = "stars") -> DataFrame:
    """Rows per stored star value; null and NaN are their own groups."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("reviews"))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``col`` (see ``binned``)."""
    return binned(df.groupBy(F.col(col).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("n")), bins)


def binned(value_counts: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum ``x``, where each counts ``n`` times.

    The last bin is closed; empty bins are kept with 0. When all values are
    equal the range is widened by 0.5 on each side. Null values are left out;
    with no values the result is empty. The distinct values are stored, as
    both the range and the bins need them.
    """
    spark = value_counts.sparkSession
    values = reusable(value_counts.where(F.col("x").isNotNull()))
    bounds = values.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    bounds = bounds.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    lo = bounds.select("lo").scalar()
    width = bounds.select(((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w")).scalar()
    counts = (
        values.select("n", F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.sum("n").alias("reviews"))
    )
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lo"),
        (lo + F.col("bin") * width + width).alias("hi"),
        F.coalesce(F.col("reviews"), F.lit(0).cast("bigint")).alias("reviews"),
    )
    return out.where(F.col("lo").isNotNull())


def column_profiles(df: DataFrame, numeric: Sequence[str]) -> dict[str, DataFrame]:
    """Column profile, null counts and numeric summary from one aggregate pass.

    All three tables are projections of one wide row, which is stored so that
    the table is scanned once.
    """
    cols = df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count(_present(df, c)).alias(f"n{i}") for i, c in enumerate(cols)]
    aggs += [F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    for j, c in enumerate(numeric):
        v = _present(df, c).cast("double")
        aggs += [
            F.avg(v).alias(f"mean{j}"),
            F.stddev_samp(v).alias(f"sd{j}"),
            F.min(v).alias(f"min{j}"),
            F.max(v).alias(f"max{j}"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q{j}"),
        ]
    wide = reusable(df.agg(*aggs))
    index = {c: i for i, c in enumerate(cols)}
    columns = wide.select(
        _rows(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"n{i}").alias("non_null"),
                    F.col("total").alias("total_rows"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    nulls = wide.select(
        _rows(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("nulls")) for i, c in enumerate(cols)])
    )
    summary = wide.select(
        _rows(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{index[c]}").alias("n"),
                    F.col(f"mean{j}").alias("mean"),
                    F.col(f"sd{j}").alias("stddev"),
                    F.col(f"min{j}").alias("min"),
                    F.get(F.col(f"q{j}"), 0).alias("q25"),
                    F.get(F.col(f"q{j}"), 1).alias("q50"),
                    F.get(F.col(f"q{j}"), 2).alias("q75"),
                    F.col(f"max{j}").alias("max"),
                )
                for j, c in enumerate(numeric)
            ]
        )
    )
    return {"columns": columns, "nulls": nulls, "summary": summary}


def grouped_profiles(df: DataFrame, bins: int = 50) -> dict[str, DataFrame]:
    """Yearly counts, star counts and the histogram of words per text from one pass."""
    keys = df.select(
        F.year(review_time("date")).alias("year"), "stars", word_count("text").cast("double").alias("words")
    )
    sets = keys.groupingSets([["year"], ["stars"], ["words"]], "year", "stars", "words")
    counts = reusable(sets.agg(F.grouping_id().alias("grouped"), F.count(F.lit(1)).alias("reviews")))

    def of(name: str, grouped: int) -> DataFrame:  # a set bit marks a column that is not grouped by
        return counts.where(F.col("grouped") == grouped).select(name, "reviews")

    return {
        "yearly_counts": of("year", 0b011),
        "star_counts": of("stars", 0b101),
        "word_count_histogram": binned(of("words", 0b110).toDF("x", "n"), bins),
    }


def explore_tables(reviews: DataFrame) -> dict[str, DataFrame]:
    """The profiles of raw reviews by name, each a small aggregate table.

    Schema, null counts and the numeric summary share one pass over the table;
    yearly counts, star counts and the word-count histogram share another.
    """
    raw = reviews.select(*REVIEW_COLUMNS)
    return {**column_profiles(raw, ("stars", *VOTE_COLUMNS)), **grouped_profiles(raw)}
