"""Cleaning raw reviews into the table that feeds every model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import char_length
from revlens.operators.quantiles import approx_quantile, exact_quantiles
from revlens.schema import VOTE_COLUMNS


def drop_missing(df: DataFrame, cols: Iterable[str] = ("text", "stars")) -> DataFrame:
    """Drop rows where any listed column is null, or NaN for floating columns.

    Empty strings stay. Written as ``isNotNull`` predicates so they reach the
    Parquet scan as pushed filters.
    """
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def fill_missing(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Replace nulls with per-column defaults (votes become 0 by default).

    A column missing from the schema is an error.
    """
    defaults = dict(defaults) if defaults is not None else {c: 0 for c in VOTE_COLUMNS}
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def with_char_length(df: DataFrame, col: str = "text", out: str = "review_length") -> DataFrame:
    """Add the number of Unicode code points of ``col``."""
    return df.withColumn(out, char_length(col))


def cap_upper(df: DataFrame, col: str, q: float = 0.99, rel_err: float = 0.0) -> DataFrame:
    """Replace values above the ``q`` quantile of ``col`` with that quantile.

    The cap is planned as a scalar subquery, so the plan stays lazy and the
    table is scanned once for the cap and once for the output. The exact cap
    counts rows per distinct value before ranking values (see
    ``exact_quantiles``); ``rel_err > 0`` uses the mergeable sketch.
    Every row and null is kept; the result column is double. On empty input
    there is no cap and nothing changes.
    """
    if rel_err <= 0:
        cap = exact_quantiles(df, col, [q], names=["cap"]).select(F.col("cap").cast("double")).scalar()
    else:
        cap = df.agg(approx_quantile(col, q, rel_err).cast("double").alias("cap")).scalar()
    value = F.col(col).cast("double")
    capped = F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.least(value, cap))
    return df.withColumn(col, capped)


def cast_columns(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Cast columns, truncating toward zero; values out of range become null.

    ``try_cast`` gives null instead of failing under ANSI mode. Doubles are
    truncated first, so 4.9 gives 4 and -1.9 gives -1.
    """
    types = dict(types) if types is not None else {c: "int" for c in ("stars", *VOTE_COLUMNS)}
    out = {c: F.col(c).try_cast(t) for c, t in types.items()}
    return df.withColumns(out)


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Narrow to the given columns, in the given order."""
    return df.select(*cols)


def clean_reviews(raw: DataFrame, q: float = 0.99, rel_err: float = 0.0) -> DataFrame:
    """Raw reviews to the cleaned review table.

    Drops rows with null or NaN stars or null text (empty and blank texts
    stay), fills missing votes with 0, adds ``review_length`` in code points,
    caps it at the ``q`` quantile of the kept rows, and truncates stars and
    votes to int (a value outside the int range becomes null). Repeated rows
    and repeated review ids are kept. The cap is computed after rows are
    dropped. ``rel_err=0`` uses the exact quantile; ``rel_err=0.05`` uses the
    sketch cap with that rank error, which on typical data equals the maximum
    and so changes nothing.
    """
    kept = drop_missing(raw, ("text", "stars"))
    filled = fill_missing(kept, {c: 0 for c in VOTE_COLUMNS})
    measured = with_char_length(filled, "text", "review_length")
    capped = cap_upper(measured, "review_length", q, rel_err)
    typed = cast_columns(capped, {c: "int" for c in ("stars", *VOTE_COLUMNS)})
    first = [c for c in raw.columns if c != "review_length"]
    return typed.select(*first, "review_length")
