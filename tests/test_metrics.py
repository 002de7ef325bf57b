"""Evaluation aggregates against brute force and MLlib."""

from __future__ import annotations

import math
import random

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from revlens.ml.metrics import accuracy, rmse, silhouette, silhouette_scores


def brute_silhouette(points, labels):
    scores = []
    for i, (p, c) in enumerate(zip(points, labels)):
        def dist(q):
            return sum((a - b) ** 2 for a, b in zip(p, q))
        own = [dist(q) for j, (q, d) in enumerate(zip(points, labels)) if d == c and j != i]
        if not own:
            scores.append(0.0)
            continue
        a = sum(own) / len(own)
        b = min(
            sum(dist(q) for q, d in zip(points, labels) if d == o) / sum(1 for d in labels if d == o)
            for o in set(labels) if o != c
        )
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_one_dimension(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (10.0, 1), (12.0, 1), (30.0, 2)], "x double, seg int")
    got = silhouette(df, ["x"], "seg").first()
    assert got.users == 5 and got.segments == 3
    assert math.isclose(got.silhouette, 0.781503, abs_tol=1e-6)


def test_silhouette_matches_brute_force_and_mllib(spark):
    random.seed(7)
    rows = [(random.gauss(c * 5, 1), random.gauss(-c, 2), random.random(), c) for c in (0, 1, 2, 3) for _ in range(25)]
    rows.append((100.0, 100.0, 100.0, 4))
    df = spark.createDataFrame(rows, "a double, b double, c double, seg int")
    got = silhouette(df, ["a", "b", "c"], "seg").first().silhouette
    want = brute_silhouette([r[:3] for r in rows], [r[3] for r in rows])
    assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    mllib = ClusteringEvaluator(predictionCol="seg", distanceMeasure="squaredEuclidean").evaluate(
        vec.withColumn("seg", vec.seg.cast("double"))
    )
    assert math.isclose(got, mllib, rel_tol=1e-6)


def test_silhouette_scores_in_range(spark):
    rows = [(float(x), x % 3) for x in range(30)]
    df = spark.createDataFrame(rows, "x double, seg int")
    scores = [r.silhouette for r in silhouette_scores(df, ["x"], "seg").collect()]
    assert all(-1 <= s <= 1 for s in scores)


def test_accuracy_and_rmse(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 3.0), (4.0, 2.0)], "y double, p double")
    assert accuracy(df, "y", "p") == 0.5
    assert math.isclose(rmse(df, "y", "p"), math.sqrt((0 + 1 + 0 + 4) / 4))


def test_pairs_are_not_materialised(spark):
    df = spark.createDataFrame([(float(i), i % 2) for i in range(10)], "x double, seg int")
    plan = silhouette_scores(df, ["x"], "seg")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
