"""Queries over the words of cleaned review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import sketches, text_features
from revlens.plans import inputs
from revlens.plans.cleaned import CLEAN, LATEST_REVIEW_VERSIONS_SQL, latest_review_versions
from revlens.plans.sql_fragments import filtered_sql, tokens_sql
from revlens.sources.tables import reusable

VOCAB_SIZE = 1000
MIN_DF = 5


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_features.tokenize(inputs.cleaned_reviews(spark, data_dir))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each cleaned review, with and without stop words."""
    return _tokens(spark, data_dir).select("review_id", "words", "filtered")


TOKENS_CTE = f""",
tok AS (SELECT review_id, stars, {tokens_sql('text')} AS words FROM clean),
tokens AS (SELECT review_id, stars, words, {filtered_sql('words')} AS filtered FROM tok)
"""

TOKENIZE_REVIEWS_SQL = CLEAN + TOKENS_CTE + "SELECT review_id, words, filtered FROM tokens"


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most frequent terms among those in at least 5 cleaned reviews."""
    return text_features.fit_vocabulary(_tokens(spark, data_dir), "filtered", VOCAB_SIZE, MIN_DF)


VOCAB_CTE = """,
numbered AS (SELECT row_number() OVER () AS doc, filtered FROM tokens),
occ AS (SELECT doc, unnest(filtered) AS term FROM numbered),
per_term AS (SELECT term, count(*) AS count, count(DISTINCT doc) AS doc_freq FROM occ GROUP BY term),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY count DESC, term ASC) - 1 AS INTEGER) AS term_index,
         count, doc_freq
  FROM per_term WHERE doc_freq >= 5 ORDER BY count DESC, term ASC LIMIT 1000)
"""

REVIEW_VOCABULARY_SQL = CLEAN + TOKENS_CTE + VOCAB_CTE + "SELECT term, term_index, count, doc_freq FROM vocab"


def _stored_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms of each cleaned review, stored, since both the vocabulary and the counts need them."""
    return reusable(text_features.counted_terms(_tokens(spark, data_dir), "filtered", ("review_id",)))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each cleaned review."""
    terms = text_features.exploded_terms(_stored_terms(spark, data_dir), ("review_id",))
    return text_features.known_terms(terms, text_features.vocabulary_of(terms, VOCAB_SIZE, MIN_DF))


TERM_COUNTS_CTE = """,
doc_terms AS (
  SELECT doc, review_id, term, count(*) AS count
  FROM (SELECT doc, review_id, unnest(filtered) AS term FROM
        (SELECT row_number() OVER () AS doc, review_id, filtered FROM tokens))
  GROUP BY doc, review_id, term),
term_counts AS (SELECT d.doc, d.review_id, d.term, d.count FROM doc_terms d JOIN vocab v ON v.term = d.term)
"""

REVIEW_TERM_COUNTS_SQL = (
    CLEAN + TOKENS_CTE + VOCAB_CTE + TERM_COUNTS_CTE + "SELECT review_id, term, count FROM term_counts"
)


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each cleaned review."""
    stored = _stored_terms(spark, data_dir)
    terms = text_features.exploded_terms(stored, ("review_id",))
    vocab = text_features.vocabulary_of(terms, VOCAB_SIZE, MIN_DF)
    counts = text_features.known_terms(terms, vocab, with_doc_freq=True)
    return text_features.tf_idf(counts, stored.agg(F.count(F.lit(1))).scalar(), MIN_DF)


REVIEW_TFIDF_SQL = CLEAN + TOKENS_CTE + VOCAB_CTE + TERM_COUNTS_CTE + """
SELECT t.review_id, t.term,
       t.count * CASE WHEN v.doc_freq >= 5 THEN ln(((SELECT count(*) FROM clean) + 1) / (v.doc_freq + 1)) ELSE 0 END
         AS weight
FROM term_counts t JOIN vocab v ON v.term = t.term"""


def star_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class label of each star value by descending frequency."""
    return text_features.star_label_index(inputs.cleaned_reviews(spark, data_dir)).select("stars", "reviews", "label")


STAR_LABEL_INDEX_SQL = CLEAN + """
SELECT stars, reviews,
       CAST(row_number() OVER (ORDER BY reviews DESC, CAST(stars AS VARCHAR) ASC) - 1 AS DOUBLE) AS label
FROM (SELECT stars, count(*) AS reviews FROM clean GROUP BY stars)"""


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 100 most frequent non-stop-word terms, counts within 0.001 of all tokens."""
    return sketches.approx_top_terms(_tokens(spark, data_dir), "filtered", 100)


def top_terms_per_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent non-stop-word terms for each star value."""
    return text_features.top_terms_by(_tokens(spark, data_dir), "stars", "filtered", 20)


TOP_TERMS_PER_STAR_SQL = CLEAN + TOKENS_CTE + """
SELECT stars, CAST(term_rank AS INTEGER) AS term_rank, term, count FROM (
  SELECT stars, term, count, row_number() OVER (PARTITION BY stars ORDER BY count DESC, term ASC) AS term_rank
  FROM (SELECT stars, term, count(*) AS count FROM (SELECT stars, unnest(filtered) AS term FROM tokens) GROUP BY ALL))
WHERE term_rank <= 20"""


def business_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each business's reviews apart from those of other businesses."""
    return text_features.highlights(text_features.tokenize(latest_review_versions(spark, data_dir)))


BUSINESS_HIGHLIGHTS_SQL = f"""
WITH known AS (SELECT * FROM ({LATEST_REVIEW_VERSIONS_SQL}) WHERE business_id IS NOT NULL),
words AS (SELECT business_id, list_distinct({tokens_sql('text')}) AS words FROM known),
terms AS (SELECT business_id, unnest({filtered_sql('words')}) AS term FROM words),
mentioned AS (SELECT business_id, term, count(*) AS mentions FROM terms GROUP BY ALL),
rarity AS (SELECT term, ln((SELECT count(DISTINCT business_id) FROM known) / count(*)) AS rarity FROM mentioned GROUP BY term),
scored AS (
  SELECT business_id, term, mentions, mentions * rarity AS score FROM mentioned JOIN rarity USING (term)
  WHERE mentions >= 2 AND rarity > 0)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY round(ln(score), 9) DESC, term) AS INTEGER) AS term_rank,
       term, mentions, score
FROM scored QUALIFY term_rank <= 10"""
