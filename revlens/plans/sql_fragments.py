"""SQL pieces (DuckDB dialect) shared by the reference SQL of several queries."""

from __future__ import annotations

from revlens.functions.text import ENGLISH_STOP_WORDS

# Word separators: tab, line breaks and Unicode space separators.
WS = r"\t\n\x0B\f\r\x{85}\x{2028}\x{2029}\p{Zs}"

# The standard English stop-word list as a SQL list literal.
STOP_WORDS_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def review_time(col: str) -> str:
    """SQL expression parsing a review time string into a timestamp (or NULL)."""
    t = f"regexp_replace({col}, '^[{WS}]+|[{WS}]+$', '', 'g')"
    pattern = r"(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2})Z?)?"
    normal = f"(CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' ELSE substr(replace({t}, 'T', ' '), 1, 19) END)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pattern}') AND substr({t}, 1, 4) <> '0000' "
        f"THEN try_strptime({normal}, '%Y-%m-%d %H:%M:%S') END)"
    )


def word_count(col: str) -> str:
    return f"CAST(len(regexp_extract_all({col}, '[^{WS}]+')) AS INTEGER)"


def unit_hash(salt_seed: str, key_sql: str) -> str:
    """u in [0, 1) from 'salt:seed:' || key (key_sql must already be text)."""
    return f"(CAST(concat('0x', substr(md5('{salt_seed}:' || {key_sql}), 1, 8)) AS BIGINT) / 4294967296.0)"


def clean_reviews_cte(cap: str = "exact", source: str = "reviews", extra: tuple[str, ...] = (),
                      kept: str = "kept", clean: str = "clean") -> str:
    """CTEs ``kept`` and ``clean``: the review cleaning rules applied to ``source``.

    ``extra`` columns are carried in front; ``cap="none"`` leaves length uncapped.
    """
    cap_expr = f"(SELECT quantile_disc(len, 0.99) FROM {kept})" if cap == "exact" else "NULL"
    lead = "".join(f"{c}, " for c in extra)
    return f"""
{kept} AS (
  SELECT {lead}review_id, user_id, business_id, stars,
         coalesce(useful, 0) AS useful, coalesce(funny, 0) AS funny, coalesce(cool, 0) AS cool,
         text, date, CAST(length(text) AS DOUBLE) AS len
  FROM {source}
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL
),
{clean} AS (
  SELECT {lead}review_id, user_id, business_id,
         TRY_CAST(trunc(stars) AS INTEGER) AS stars,
         TRY_CAST(useful AS INTEGER) AS useful,
         TRY_CAST(funny AS INTEGER) AS funny,
         TRY_CAST(cool AS INTEGER) AS cool,
         text, date,
         CASE WHEN len > {cap_expr} THEN {cap_expr} ELSE len END AS review_length
  FROM {kept}
)"""


def tokens_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[A-Za-z0-9_]+')"


def filtered_sql(words: str) -> str:
    return f"list_filter({words}, lambda t: NOT list_contains({STOP_WORDS_SQL}, t))"
