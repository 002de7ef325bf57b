"""Approximate queries stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.plans import cleaned, profiles, text
from revlens.plans.inputs import cleaned_reviews
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _rank_range_ok(values, v, lo_share, hi_share):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= hi_share * n and at_or_below >= lo_share * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_reviewers_estimate(spark, folder):
    path = data_dir(folder)
    est = {r.business_id: (r.reviews, r.reviewers_est)
           for r in cleaned.approx_distinct_reviewers_per_business(spark, path).collect()}
    clean = cleaned_reviews(spark, path)
    exact = {r.business_id: (r.n, r.d) for r in clean.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    big = []
    for k, (n, d) in exact.items():
        assert est[k][0] == n
        assert abs(est[k][1] - d) <= max(2, 0.15 * d)
        if d >= 1000:
            big.append(((est[k][1] - d) / d) ** 2)
    if big:
        assert math.sqrt(sum(big) / len(big)) <= 0.05


@pytest.mark.parametrize("folder", FOLDERS)
def test_vote_quantiles_rank_error(spark, folder):
    path = data_dir(folder)
    pdf = cleaned_reviews(spark, path).select("useful", "funny", "cool", "review_length").toPandas()
    rows = cleaned.approx_vote_quantiles(spark, path).collect()
    assert len(rows) == 12
    for r in rows:
        values = [float(x) for x in pdf[r.column_name].dropna()]
        assert r.rows == len(values)
        assert _rank_range_ok(values, r.value, r.q - 0.01, r.q + 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_p99_approx_rank_error(spark, folder):
    path = data_dir(folder)
    raw = spark.read.parquet(f"{path}/reviews.parquet")
    kept = raw.where(F.col("stars").isNotNull() & ~F.isnan("stars") & F.col("text").isNotNull())
    lengths = [float(r.n) for r in kept.select(F.length("text").alias("n")).collect()]
    r = profiles.review_length_p99_approx(spark, path).first()
    assert r.rows == len(lengths)
    assert _rank_range_ok(lengths, r.p99_approx, 0.94, 1.04)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sketch_cap_changes_only_long_rows(spark, folder):
    path = data_dir(folder)
    ref = cleaned.clean_reviews_sketch_cap(spark, path).toPandas()
    exact = cleaned.clean_reviews(spark, path).toPandas()
    assert len(ref) == len(exact)
    raw_len = ref.text.str.len()
    cap = ref.review_length.max()
    assert ((ref.review_length == raw_len) | (ref.review_length == cap)).all()
    assert (ref.review_length <= raw_len).all()
    for c in ["review_id", "stars", "useful", "funny", "cool", "text", "date"]:
        assert sorted(map(str, ref[c])) == sorted(map(str, exact[c]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_terms_error_bound(spark, folder):
    path = data_dir(folder)
    tokens = text.tokenize_reviews(spark, path).select("filtered").collect()
    counts = Counter(t for r in tokens for t in r.filtered)
    total = sum(counts.values())
    got = {r.term: r.est_count for r in text.approx_top_terms(spark, path).collect()}
    assert len(got) <= 100
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    for term, c in counts.items():
        if c > hundredth + 0.002 * total:
            assert term in got
