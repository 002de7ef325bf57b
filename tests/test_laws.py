"""Invariants the queries promise, checked on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from revlens.operators import aggregates, dedup
from revlens.plans import cleaned, deliveries, profiles
from revlens.plans.inputs import cleaned_reviews, raw_reviews
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_add_up(spark, folder):
    path = data_dir(folder)
    clean_rows = cleaned_reviews(spark, path).count()
    raw_rows = raw_reviews(spark, path).count()
    assert cleaned.user_features(spark, path).agg(F.sum("review_count")).first()[0] == clean_rows
    assert cleaned.monthly_business_stats(spark, path).agg(F.sum("review_count")).first()[0] == clean_rows
    assert cleaned.business_rating_summary(spark, path).agg(F.sum("reviews")).first()[0] == clean_rows
    assert profiles.yearly_review_counts(spark, path).agg(F.sum("reviews")).first()[0] == raw_rows
    assert profiles.star_distribution(spark, path).agg(F.sum("reviews")).first()[0] == raw_rows
    with_text = raw_reviews(spark, path).where(F.col("text").isNotNull()).count()
    assert profiles.word_count_histogram(spark, path).agg(F.sum("reviews")).first()[0] == with_text


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_rows_are_months_minus_businesses(spark, folder):
    path = data_dir(folder)
    monthly = cleaned.monthly_business_stats(spark, path).where(F.col("year").isNotNull())
    businesses = monthly.select("business_id").distinct().count()
    assert cleaned.monthly_lag_features(spark, path).count() == monthly.count() - businesses
    gaps = cleaned.business_month_gap_counts(spark, path)
    assert gaps.agg(F.sum("business_months")).first()[0] == monthly.count() - businesses
    assert gaps.agg(F.min("gap_months")).first()[0] >= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_is_idempotent_and_covers_every_row(spark, folder):
    path = data_dir(folder)
    once = profiles.drop_duplicate_reviews(spark, path)
    twice = dedup.drop_duplicate_rows(once)
    assert once.count() == twice.count()
    raw = raw_reviews(spark, path)
    assert raw.join(once, [raw[c].eqNullSafe(once[c]) for c in raw.columns], "left_anti").where(
        ~F.isnan("stars") | F.col("stars").isNull()
    ).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_audit_bounds(spark, folder):
    audit = profiles.review_key_audit(spark, data_dir(folder))
    assert audit.where((F.col("versions") < 1) | (F.col("versions") > F.col("copies"))).count() == 0
    assert audit.where(F.col("copies") < 2).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_partitions_the_input(spark, folder):
    path = data_dir(folder)
    bad = profiles.quarantine_invalid_reviews(spark, path).count()
    from revlens.operators.quality import validate

    valid, _ = validate(raw_reviews(spark, path))
    assert bad + valid.count() == raw_reviews(spark, path).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_versions_one_per_id(spark, folder):
    latest = cleaned.latest_review_versions(spark, data_dir(folder))
    ids = cleaned_reviews(spark, data_dir(folder)).where(F.col("review_id").isNotNull()).select("review_id").distinct()
    assert latest.count() == ids.count() == latest.select("review_id").distinct().count()


def test_city_summary_ignores_case_and_padding(spark):
    path = data_dir("sf0.01")
    clean = cleaned_reviews(spark, path)
    businesses = spark.read.parquet(f"{path}/businesses.parquet")
    varied = businesses.withColumn(
        "city", F.when(F.length("business_id") % 2 == 0, F.concat(F.lit("  "), F.upper("city"), F.lit("\t")))
        .otherwise(F.col("city"))
    )
    a = sorted(tuple(r) for r in aggregates.city_rating_summary(clean, businesses).collect())
    b = sorted(tuple(r) for r in aggregates.city_rating_summary(clean, varied).collect())
    assert a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_delivers_each_id_once(spark, folder):
    path = data_dir(folder)
    merged = deliveries.upsert_review_delivery(spark, path)
    delivered = deliveries.clean_review_lines(spark, path).where(F.col("review_id").isNotNull()).select("review_id").distinct()
    counts = merged.join(delivered, "review_id", "left_semi").groupBy("review_id").count()
    assert counts.where(F.col("count") != 1).count() == 0
    assert counts.count() == delivered.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_sum_to_one(spark, folder):
    mix = cleaned.yearly_star_mix(spark, data_dir(folder))
    for r in mix.groupBy("year").agg(F.sum("share").alias("s")).collect():
        assert math.isclose(r.s, 1.0, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_labels_are_dense(spark, folder):
    from revlens.plans import text

    labels = sorted(r.label for r in text.star_label_index(spark, data_dir(folder)).collect())
    assert labels == [float(i) for i in range(len(labels))]
