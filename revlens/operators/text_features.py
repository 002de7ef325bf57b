"""Tokens, vocabulary, term counts and TF-IDF weights of review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import ENGLISH_STOP_WORDS, with_term_frequencies, without_stop_words, word_tokens
from revlens.sources.tables import reusable


def tokenize(df: DataFrame, text: str = "text", words: str = "words", filtered: str = "filtered",
             stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Add lower-case word tokens and the tokens without stop words."""
    return df.withColumn(words, word_tokens(text)).withColumn(filtered, without_stop_words(words, stop_words))


def counted_terms(df: DataFrame, tokens: str = "filtered", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's distinct terms with their counts, as the array ``terms`` (``keep`` columns carried).

    Store it where several steps need the terms, so the text is tokenized once.
    """
    return with_term_frequencies(df.select(*keep, tokens), tokens, "terms").select(*keep, "terms")


def exploded_terms(counted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row and distinct term of ``counted_terms``.

    Uses the outer generator and drops its null rows afterwards: a plain
    generator lets the optimizer infer a non-empty-array filter and push it
    down to the scan, which would tokenize every row a second time there.
    """
    return counted.select(*keep, F.inline_outer("terms")).where(F.col("term").isNotNull())


def term_occurrences(df: DataFrame, tokens: str = "filtered", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row and distinct term with its count in that row (``keep`` columns carried)."""
    return exploded_terms(counted_terms(df, tokens, keep), keep)


def fit_vocabulary(df: DataFrame, tokens: str = "filtered", vocab_size: int = 1000, min_df: int = 5) -> DataFrame:
    """Vocabulary: among terms in at least ``min_df`` rows, the ``vocab_size`` most frequent.

    ``count`` is a term's total occurrences and ``doc_freq`` the number of rows
    containing it. Ties in count go to the smaller term in code-point order,
    so the vocabulary does not depend on partitioning.
    """
    return vocabulary_of(term_occurrences(df, tokens), vocab_size, min_df)


def vocabulary_of(occurrences: DataFrame, vocab_size: int = 1000, min_df: int = 5) -> DataFrame:
    """``fit_vocabulary`` from ``term_occurrences``.

    One aggregation with map-side combining, then a bounded take-ordered step.
    """
    per_term = occurrences.groupBy("term").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("doc_freq")
    )
    order = [F.col("count").desc(), F.col("term").asc()]
    best = per_term.where(F.col("doc_freq") >= min_df).orderBy(*order).limit(vocab_size)
    index = (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
    return best.select("term", index.alias("term_index"), "count", "doc_freq")


def term_counts(df: DataFrame, vocabulary: DataFrame, tokens: str = "filtered",
                keep: tuple[str, ...] = ("review_id",), with_doc_freq: bool = False) -> DataFrame:
    """Count of each vocabulary term in each row; other terms are ignored."""
    return known_terms(term_occurrences(df, tokens, keep), vocabulary, keep, with_doc_freq)


def known_terms(occurrences: DataFrame, vocabulary: DataFrame, keep: tuple[str, ...] = ("review_id",),
                with_doc_freq: bool = False) -> DataFrame:
    """``term_counts`` from ``term_occurrences``.

    The vocabulary has at most ``vocab_size`` rows, a bound fixed by its
    parameter, so it is broadcast and the review side is never shuffled.
    ``with_doc_freq`` also carries the term's document frequency.
    """
    joined = occurrences.join(F.broadcast(vocabulary.select("term", "doc_freq")), "term", "inner")
    extra = ["doc_freq"] if with_doc_freq else []
    return joined.select(*keep, "term", "count", *extra)


def tf_idf(counts: DataFrame, n_docs, min_doc_freq: int = 5, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """TF-IDF weight ``count * ln((N + 1) / (df + 1))``, or 0 when ``df < min_doc_freq``.

    ``counts`` are term counts carrying ``doc_freq``; ``n_docs`` is the number
    of documents (a number or a scalar column). No normalisation, the same
    weights as MLlib's ``IDF``.
    """
    n = F.lit(n_docs) if isinstance(n_docs, (int, float)) else n_docs
    idf = F.when(F.col("doc_freq") >= min_doc_freq, F.log((n + 1) / (F.col("doc_freq") + 1))).otherwise(F.lit(0.0))
    return counts.select(*keep, "term", (F.col("count") * idf).alias("weight"))


def star_label_index(df: DataFrame, col: str = "stars") -> DataFrame:
    """Class labels by descending frequency; equal counts by the value's text ascending.

    The same order as MLlib's ``StringIndexer``. The grouped table has one row
    per distinct value, so the final numbering is over a handful of rows.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("reviews"))
    order = Window.orderBy(F.col("reviews").desc(), F.col(col).cast("string").asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def top_terms_by(df: DataFrame, group: str, tokens: str = "filtered", k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms per value of ``group`` with ranks 1..k.

    Counts are combined map-side per (group, term); the per-group ranking is
    limited on each task before its shuffle, so no group is gathered whole.
    """
    per_term = (
        term_occurrences(df, tokens, (group,))
        .groupBy(group, "term")
        .agg(F.sum("count").alias("count"))
    )
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("term").asc())
    ranked = per_term.withColumn("term_rank", F.row_number().over(w).cast("int")).where(F.col("term_rank") <= k)
    return ranked.select(group, "term_rank", "term", "count")


def highlights(reviews: DataFrame, k: int = 10, min_mentions: int = 2) -> DataFrame:
    """The words that reviews of a business share and those of other businesses rarely use.

    ``reviews`` has ``business_id`` and ``filtered`` tokens. ``mentions`` counts the
    business's reviews with the term; ``score`` is ``mentions * ln(N / d)`` for N businesses,
    d of which have the term. Per business the ``k`` best with ``min_mentions`` and a
    score above 0 are ranked; scores that differ only by rounding tie, and the smaller term comes first.
    Reviews without a business are left out.
    """
    known = reviews.where(F.col("business_id").isNotNull())
    mentions = reusable(
        term_occurrences(known, "filtered", ("business_id",)).groupBy("business_id", "term").agg(F.count("*").alias("mentions"))
    )
    businesses = known.agg(F.count_distinct("business_id")).scalar()
    rarity = mentions.groupBy("term").agg(F.log(businesses / F.count("*")).alias("rarity"))
    shared = mentions.where(F.col("mentions") >= min_mentions)
    scored = shared.join(rarity.where(F.col("rarity") > 0), "term").withColumn("score", F.col("mentions") * F.col("rarity"))
    best = Window.partitionBy("business_id").orderBy(F.round(F.log("score"), 9).desc(), "term")
    ranked = scored.withColumn("term_rank", F.row_number().over(best).cast("int")).where(F.col("term_rank") <= k)
    return ranked.select("business_id", "term_rank", "term", "mentions", "score")
