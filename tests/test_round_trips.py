"""Queries without reference SQL against brute force or the queries they combine."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from revlens.ml import segments
from revlens.ml.metrics import silhouette
from revlens.plans import deliveries, models, profiles
from revlens.plans.inputs import cleaned_reviews
from tests.conftest import data_dir


def _as_text(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


def test_explore_equals_its_parts(spark):
    path = data_dir("odd")
    long = profiles.explore_reviews(spark, path)
    parts = {
        "nulls": profiles.review_null_counts(spark, path),
        "yearly_counts": profiles.yearly_review_counts(spark, path),
        "star_counts": profiles.star_distribution(spark, path),
        "word_count_histogram": profiles.word_count_histogram(spark, path),
    }
    for name, df in parts.items():
        key, metrics = df.columns[0], df.columns[1:]
        got = long.where(F.col("profile") == name).groupBy("item").pivot("metric", metrics).agg(F.first("value"))
        want = df.select(F.col(key).cast("string").alias("item"), *[F.col(m).cast("string") for m in metrics])
        assert _as_text(got.select("item", *metrics).collect()) == _as_text(want.collect()), name


def test_final_silhouette_matches_brute_force(spark):
    path = data_dir("sf0.01")
    seg = segments.segment_users(cleaned_reviews(spark, path))
    assigned = seg.model.transform(seg.users).select(*segments.FEATURES, "segment").toPandas()
    x = assigned[list(segments.FEATURES)].to_numpy(dtype=float)
    labels = assigned["segment"].to_numpy()
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    got = silhouette(spark.createDataFrame(assigned), segments.FEATURES, "segment").first().silhouette
    assert math.isclose(got, float(np.mean(scores)), rel_tol=1e-9, abs_tol=1e-9)


def test_scored_lines_cover_the_cleaned_delivery(spark):
    path = data_dir("sf0.01")
    scored = models.score_review_lines(spark, path)
    lines = deliveries.clean_review_lines(spark, path)
    assert scored.count() == lines.count()
    keys = scored.select("file_name", "line_no").distinct().count()
    assert keys == lines.select("file_name", "line_no").distinct().count()
    predicted = {r.predicted_stars for r in scored.select("predicted_stars").distinct().collect()}
    assert predicted <= {1, 2, 3, 4, 5}
