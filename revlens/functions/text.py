"""Text expressions that stay inside the JVM: lengths, word counts, tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words: tab, the line breaks (LF, VT, FF, CR, NEL,
# LINE SEPARATOR, PARAGRAPH SEPARATOR) and every Unicode space separator (Zs).
WHITESPACE_CLASS = r"\t\n\x0B\f\r\x{85}\x{2028}\x{2029}\p{Zs}"

# A word token is a maximal run of ASCII letters, digits and underscores.
TOKEN_PATTERN = r"[A-Za-z0-9_]+"

# The standard English stop-word list (181 words) used by the rating model,
# in its published order. Equal to StopWordsRemover.loadDefaultStopWords("english").
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

TERM_COUNT_TYPE = "array<struct<term:string,count:bigint>>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_length(text: str | Column) -> Column:
    """Number of Unicode code points, white space included; null for null."""
    return F.length(_col(text))


def word_count(text: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for empty text."""
    return F.regexp_count(_col(text), F.lit(f"[^{WHITESPACE_CLASS}]+"))


# The same separators as literal characters: tab, LF, VT, FF, CR, NEL, LINE and
# PARAGRAPH SEPARATOR, then the space separators U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x85\u2028\u2029"
    " \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"
)


def strip_whitespace(value: str | Column) -> Column:
    """Remove surrounding white space of any kind (see WHITESPACE_CHARS)."""
    return F.btrim(_col(value), F.lit(WHITESPACE_CHARS))


def word_tokens(text: str | Column) -> Column:
    """Lower-case the text and keep its runs of ASCII letters, digits and ``_``.

    Every other character splits words, so accented and non-Latin letters act
    as separators (``Café`` gives ``caf``). Order and repeats are kept.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def without_stop_words(tokens: str | Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    words = list(stop_words)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def with_term_frequencies(df: DataFrame, tokens: str, out: str = "term_counts") -> DataFrame:
    """Add ``out``: the distinct terms of the ``tokens`` array with their counts.

    Counted inside each row, without a shuffle: sort the tokens, mark the
    last position of each run of equal tokens and take differences of those
    positions. The sorted array and the run ends are separate projections, so
    each is computed once per row, and every lambda only reads its own
    elements. Null tokens give null; the result is ordered by term and typed
    ``array<struct<term: string, count: bigint>>``.
    """
    ordered, ends = f"__{out}_sorted", f"__{out}_ends"
    staged = df.withColumn(ordered, F.array_sort(F.col(tokens)))
    following = F.concat(
        F.slice(F.col(ordered), 2, F.greatest(F.size(F.col(ordered)), F.lit(1))),
        F.array(F.lit(None).cast("string")),
    )
    flagged = F.zip_with(
        F.col(ordered),
        following,
        lambda cur, nxt: F.struct(cur.alias("term"), F.coalesce(cur != nxt, F.lit(True)).alias("last")),
    )
    positioned = F.transform(
        flagged,
        lambda e, i: F.struct(e["term"].alias("term"), i.alias("pos"), e["last"].alias("last")),
    )
    staged = staged.withColumn(
        ends, F.filter(positioned, lambda e: e["last"] & e["term"].isNotNull())
    ).drop(ordered)
    previous_end = F.concat(F.array(F.lit(-1)), F.transform(F.col(ends), lambda e: e["pos"]))
    counted = F.zip_with(
        F.col(ends),
        previous_end,
        lambda run, prev: F.struct(
            run["term"].alias("term"), (run["pos"] - prev).cast("long").alias("count")
        ),
    )
    result = F.filter(counted, lambda e: e["term"].isNotNull()).cast(TERM_COUNT_TYPE)
    return staged.withColumn(out, result).drop(ends)
