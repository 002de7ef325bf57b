"""Model invariants: disjoint splits, one prediction per test row, sensible scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.ml import forecast, rating, segments
from revlens.plans import cleaned, models
from revlens.plans.inputs import cleaned_reviews
from tests.conftest import data_dir


def test_rating_beats_majority(spark):
    path = data_dir("sf0.1")
    predicted = models.predict_ratings(spark, path).toPandas()
    majority = models.majority_class_accuracy(spark, path).first()
    assert len(predicted) == majority.test_rows
    assert (predicted.stars == predicted.predicted_stars).mean() >= majority.accuracy - 0.02
    rows = rating.rating_rows(cleaned_reviews(spark, path)).groupBy("review_id").agg(
        F.countDistinct("part").alias("parts")
    )
    assert rows.where(F.col("parts") > 1).count() == 0


def test_rating_search_picks_the_better_candidate(spark):
    # Made-up reviews: the frequent word says nothing, the rarer ones tell the stars.
    words = {1: "awful", 5: "great"}
    rows = [(f"r{i}", f"place place {words[s]}", s) for i in range(400) for s in [1 if i % 2 else 5]]
    clean = spark.createDataFrame(rows, "review_id string, text string, stars int")
    grid = [{"vocab_size": 1, "num_trees": 2}, {"vocab_size": 10, "num_trees": 2}]
    fitted = rating.fit_rating_model(clean, 1.0, grid=grid)
    model, labelled = fitted.model, fitted.rows
    assert set(model.stages[2].vocabulary) == {"place", "awful", "great"}
    scores = rating.score_candidates(labelled.where("part = 'train'"), grid)
    assert scores[0] < 0.8 and scores[1] == 1.0


def test_confusion_matrix_totals(spark):
    path = data_dir("sf0.01")
    pred = models.predict_ratings(spark, path).toPandas()
    cm = models.rating_confusion_matrix(spark, path).toPandas()
    assert cm.reviews.sum() == len(pred)
    hits = cm[cm.stars == cm.predicted_stars].reviews.sum()
    assert hits / cm.reviews.sum() == pytest.approx((pred.stars == pred.predicted_stars).mean())


def test_planted_segments_are_recovered(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, (count, stars, length) in enumerate([(2, 1.0, 50), (40, 3.0, 600), (400, 5.0, 3000)]):
        for i in range(60):
            user = f"g{g}u{i}"
            for j in range(count if g < 2 else 3):
                rows.append((f"{user}r{j}", user, "b", int(stars), float(length + rng.normal(0, 5)), g))
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars int, "
                                     "review_length double, group int")
    seg = segments.segment_users(df)
    assert seg.k == 3
    assigned = seg.segments().join(df.select("user_id", "group").distinct(), "user_id")
    pairs = assigned.groupBy("segment").agg(F.countDistinct("group").alias("g")).collect()
    assert all(p.g == 1 for p in pairs) and len(pairs) == 3
    report = seg.report().collect()
    assert sum(r.is_best for r in report) == 1 and len(report) == 3


def test_segment_queries_agree(spark):
    path = data_dir("sf0.01")
    seg = models.segment_users(spark, path)
    users = cleaned_reviews(spark, path).select("user_id").distinct().count()
    assert seg.count() == users and seg.select("user_id").distinct().count() == users
    sizes = models.segment_sizes(spark, path).toPandas()
    assert sizes.users.sum() == users
    sil = models.segment_silhouette(spark, path).first()
    assert -1 <= sil.silhouette <= 1 and sil.users == users


def test_forecast_laws(spark):
    path = data_dir("sf0.01")
    lagged = cleaned.monthly_lag_features(spark, path)
    parts = forecast.split_months(lagged).toPandas()
    train = parts[parts.part == "train"]
    result = forecast.forecast_ratings(lagged).predictions.toPandas()
    test = parts[parts.part == "test"]
    assert len(result) == len(test)
    assert result.prediction.between(train.avg_rating.min(), train.avg_rating.max()).all()
    rmse = np.sqrt(((result.prediction - result.avg_rating) ** 2).mean())
    rmse_mean = np.sqrt(((train.avg_rating.mean() - result.avg_rating) ** 2).mean())
    assert rmse < rmse_mean
    naive = models.naive_forecast_rmse(spark, path).first()
    assert naive.test_rows == len(test) and naive.rmse_mean == pytest.approx(rmse_mean)


def test_planted_forecast_beats_the_mean(spark):
    rows = []
    for b in range(40):
        level = 1 + (b % 5)
        for m in range(1, 13):
            rows.append((f"b{b}", 2019, m, float(level), 3, None, None))
    df = spark.createDataFrame(rows, "business_id string, year int, month int, avg_rating double, "
                                     "review_count bigint, lag_avg1 double, lag_cnt1 bigint")
    from revlens.operators.windows import lag_features, require_history

    lagged = require_history(lag_features(df.drop("lag_avg1", "lag_cnt1")))
    parts = forecast.split_months(lagged).toPandas()
    train_mean = parts[parts.part == "train"].avg_rating.mean()
    result = forecast.forecast_ratings(lagged).predictions.toPandas()
    rmse = np.sqrt(((result.prediction - result.avg_rating) ** 2).mean())
    rmse_mean = np.sqrt(((train_mean - result.avg_rating) ** 2).mean())
    assert rmse < rmse_mean / 2


def test_tuning_report_marks_the_lowest_rmse(spark):
    report = models.forecast_tuning_report(spark, data_dir("sf0.01")).toPandas()
    assert len(report) == 4 and report.is_best.sum() == 1
    best = report[report.is_best].iloc[0]
    assert best.validation_rmse == report.validation_rmse.min()
    assert list(zip(report.num_trees, report.max_depth)) == [(50, 5), (50, 10), (100, 5), (100, 10)]
