"""Hand-made cases with known answers for single operators and the cleaning job."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from revlens.functions.text import ENGLISH_STOP_WORDS, word_count
from revlens.operators import aggregates, cleaning, profiling, text_features, windows
from revlens.operators.quantiles import approx_quantile, exact_quantile
from revlens.schema import RAW_REVIEW_SCHEMA

EIGHT = [
    ("r1", "u1", "b1", 5.0, 1, 0, 0, "Great food", "2019-11-03 10:00:00"),
    ("r2", "u2", "b1", 4.0, None, None, None, "Good, not great", "2019-11-20 18:30:00"),
    ("r3", "u1", "b1", 1.0, 3, 1, 0, "I didn't like the Café", "2019-12-31 23:59:59"),
    ("r4", "u3", "b1", 5.0, 0, 0, 2, "", "2020-01-01 00:00:00"),
    ("r5", "u2", "b1", 4.5, 0, 0, 0, "ok  then\tfine", "2020-04-10 09:00:00"),
    ("r6", "u1", "b2", 5.0, 2, 0, 1, "a" * 100, "2020-02-29 12:00:00"),
    ("r7", "u3", "b2", None, 0, 0, 0, "no stars", "2020-03-01 08:00:00"),
    ("r8", "u4", "b2", 2.0, 0, 0, 0, None, "2020-03-02 08:00:00"),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(EIGHT, RAW_REVIEW_SCHEMA)


def test_clean_reviews(raw):
    rows = {r.review_id: r for r in cleaning.clean_reviews(raw).collect()}
    assert sorted(rows) == ["r1", "r2", "r3", "r4", "r5", "r6"]
    assert [rows[k].stars for k in sorted(rows)] == [5, 4, 1, 5, 4, 5]
    assert [rows[k].review_length for k in sorted(rows)] == [10, 15, 22, 0, 13, 100]
    assert (rows["r2"].useful, rows["r2"].funny, rows["r2"].cool) == (0, 0, 0)


def test_cap_levels(raw, spark):
    kept = cleaning.with_char_length(cleaning.drop_missing(raw))
    assert kept.agg(exact_quantile("review_length", 0.8)).first()[0] == 22
    assert kept.agg(exact_quantile("review_length", 0.99)).first()[0] == 100
    capped = {r.review_id: r.review_length for r in cleaning.cap_upper(kept, "review_length", 0.8).collect()}
    assert capped["r6"] == 22 and capped["r3"] == 22 and capped["r1"] == 10


def test_quantile_on_integers(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("x"))
    assert df.agg(exact_quantile("x", 0.99)).first()[0] == 990
    assert df.agg(approx_quantile("x", 0.99, 0.05)).first()[0] == 1000


def test_cast_truncates(spark):
    df = spark.createDataFrame([(4.9,), (-1.9,), (3000000000.0,)], "v double")
    out = [r.v for r in cleaning.cast_columns(df, {"v": "int"}).collect()]
    assert out == [4, -1, None]


def test_word_counts(raw):
    got = [r.n for r in raw.select(word_count("text").alias("n")).collect()]
    assert got == [2, 3, 5, 0, 3, 1, 2, None]


def test_describe_and_summary(raw):
    d = profiling.describe_columns(raw, ["stars"]).first()
    assert d.n == 7 and math.isclose(d.mean, 3.785714, abs_tol=1e-6) and math.isclose(d.stddev, 1.629344, abs_tol=1e-6)
    s = profiling.summarize_columns(raw, ["stars"]).first()
    assert (s.q25, s.q50, s.q75) == (3.0, 4.5, 5.0)


def test_yearly_and_star_counts(raw):
    years = {r.year: r.reviews for r in profiling.yearly_counts(raw).collect()}
    assert years == {2019: 3, 2020: 5}
    stars = {r.stars: r.reviews for r in profiling.star_distribution(raw).collect()}
    assert stars == {None: 1, 1.0: 1, 2.0: 1, 4.0: 1, 4.5: 1, 5.0: 3}


def test_user_features(raw):
    clean = cleaning.clean_reviews(raw)
    got = {r.user_id: (r.review_count, round(r.avg_rating_given, 6), r.avg_review_length)
           for r in aggregates.user_features(clean).collect()}
    assert got == {"u1": (3, 3.666667, 44.0), "u2": (2, 4.0, 14.0), "u3": (1, 5.0, 0.0)}


def test_lag_features(raw):
    clean = cleaning.clean_reviews(raw)
    lagged = windows.require_history(windows.lag_features(aggregates.monthly_stats(clean)))
    got = sorted((r.business_id, r.year, r.month, r.avg_rating, r.lag_avg1, r.lag_cnt1) for r in lagged.collect())
    assert got == [
        ("b1", 2019, 12, 1.0, 4.5, 2),
        ("b1", 2020, 1, 5.0, 1.0, 1),
        ("b1", 2020, 4, 4.0, 5.0, 1),
    ]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("I didn't like the Café -- NOT good_food, 5/5!",)], "text string")
    row = text_features.tokenize(df).first()
    assert row.words == ["i", "didn", "t", "like", "the", "caf", "not", "good_food", "5", "5"]
    assert row.filtered == ["didn", "like", "caf", "good_food", "5", "5"]


def test_stop_word_list_is_the_standard_one():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


DOCS = [("d1", "a a b"), ("d2", "a c"), ("d3", "a b d d d d d"), ("d4", "")]


def test_vocabulary_order_and_min_df(spark):
    df = text_features.tokenize(spark.createDataFrame(DOCS, "review_id string, text string"), stop_words=())
    one = [r.term for r in text_features.fit_vocabulary(df, min_df=1).orderBy("term_index").collect()]
    two = [r.term for r in text_features.fit_vocabulary(df, min_df=2).orderBy("term_index").collect()]
    assert one == ["d", "a", "b", "c"]
    assert two == ["a", "b"]


def test_idf_weights(spark):
    df = text_features.tokenize(spark.createDataFrame(DOCS, "review_id string, text string"), stop_words=())
    vocab = text_features.fit_vocabulary(df, min_df=1)
    counts = text_features.term_counts(df, vocab, with_doc_freq=True)
    weights = text_features.tf_idf(counts, 4, min_doc_freq=2)
    idf = {}
    for r in weights.join(counts, ["review_id", "term"]).collect():
        idf[r.term] = r.weight / r["count"]
    assert math.isclose(idf["a"], 0.223144, abs_tol=1e-6)
    assert math.isclose(idf["b"], 0.510826, abs_tol=1e-6)
    assert idf["c"] == 0 and idf["d"] == 0


def test_label_index_order(spark):
    df = spark.createDataFrame([(s,) for s in [5, 5, 5, 4, 4, 1, 1, 3]], "stars int")
    got = [r.stars for r in text_features.star_label_index(df).orderBy("label").collect()]
    assert got == [5, 1, 4, 3]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    rows = profiling.histogram(df, "x", 50).orderBy("bin").collect()
    assert len(rows) == 50
    assert rows[25].reviews == 2 and sum(r.reviews for r in rows) == 2
    assert math.isclose(rows[0].lo, 6.5) and math.isclose(rows[-1].hi, 7.5)


def test_histogram_empty_input(spark):
    df = spark.createDataFrame([], "x double")
    assert profiling.histogram(df, "x", 50).count() == 0


def test_empty_table_cleans_to_empty(spark):
    empty = spark.createDataFrame([], RAW_REVIEW_SCHEMA)
    assert cleaning.clean_reviews(empty).count() == 0


def test_json_delivery_of_the_eight_reviews(spark, scratch):
    import json
    import os

    path = os.path.join(scratch, "eight.json")
    names = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
    with open(path, "w", encoding="utf-8") as fh:
        for row in EIGHT:
            fh.write(json.dumps(dict(zip(names, row)), ensure_ascii=False) + "\n")
        fh.write("{broken\n")
    from revlens.sources.json_lines import read_json_reviews

    cleaned = cleaning.clean_reviews(read_json_reviews(spark, path))
    assert sorted(r.review_id for r in cleaned.collect()) == ["r1", "r2", "r3", "r4", "r5", "r6"]
