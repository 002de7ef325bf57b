"""Reviewer segmentation: k-means on behaviour features, k chosen by silhouette."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.hashing import unit_hash
from revlens.ml.metrics import silhouette
from revlens.operators.aggregates import user_features
from revlens.sources.tables import reusable

FEATURES = ("review_count", "avg_rating_given", "avg_review_length")
CANDIDATE_KS = (3, 5, 8)


@dataclass
class Segmentation:
    """A fitted segmentation: the winning model, its k and every candidate's score."""

    k: int
    candidates: list[tuple[int, float | None]]
    users: DataFrame
    seed: int = 42

    @cached_property
    def model(self) -> PipelineModel:
        """The winning k fitted on every complete user."""
        return segment_pipeline(self.k, self.seed).fit(complete_users(self.users))

    def segments(self) -> DataFrame:
        """One row per user with its segment, null for a user without a usable rating."""
        placed = self.model.transform(complete_users(self.users)).select("user_id", "segment")
        rest = self.users.where(~_is_complete()).select("user_id", F.lit(None).cast("int").alias("segment"))
        return placed.union(rest).select("user_id", F.col("segment").cast("int").alias("segment"))

    def report(self) -> DataFrame:
        """One row per candidate k with its validation silhouette and whether it won."""
        spark = self.users.sparkSession
        rows = [(k, s, k == self.k) for k, s in self.candidates]
        return spark.createDataFrame(rows, "k int, silhouette double, is_best boolean")


def _is_complete() -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in FEATURES])


def complete_users(users: DataFrame) -> DataFrame:
    """Users for whom every feature is known."""
    return users.where(_is_complete())


def segment_pipeline(k: int, seed: int = 42) -> Pipeline:
    """Unscaled features assembled in order, then k-means (squared Euclidean cost)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=100),
        ]
    )


def segment_users(clean: DataFrame, ks: Sequence[int] = CANDIDATE_KS, seed: int = 42,
                  train_ratio: float = 0.8, parallelism: int = 3) -> Segmentation:
    """Choose k by validation silhouette and refit it on every user.

    Users with ``u('split:seed:user_id') < train_ratio`` fit each candidate;
    the others score it. The highest mean silhouette wins, the smaller k on a
    tie. Users without a usable rating take no part. Up to ``parallelism`` candidates are fitted at once; the user table
    is kept (checkpointed or persisted) because every candidate reads it twice.
    """
    users = reusable(user_features(clean))
    labelled = complete_users(users).withColumn("__fit", unit_hash("split", seed, "user_id") < F.lit(train_ratio))
    fit_rows = labelled.where(F.col("__fit")).drop("__fit")
    check_rows = labelled.where(~F.col("__fit")).drop("__fit")

    def score(k: int) -> tuple[int, float | None]:
        model = segment_pipeline(k, seed).fit(fit_rows)
        assigned = model.transform(check_rows).select(*FEATURES, "segment")
        try:
            return k, silhouette(assigned, FEATURES, "segment").first()["silhouette"]
        except ValueError:
            return k, None

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scored = list(pool.map(score, ks))
    ranked = [c for c in scored if c[1] is not None]
    best = max(ranked, key=lambda c: (c[1], -c[0]))[0] if ranked else min(ks)
    return Segmentation(best, scored, users, seed)


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Users per segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("users"))


def segment_silhouette(seg: Segmentation) -> DataFrame:
    """Mean silhouette of the final segmentation over all users."""
    assigned = seg.model.transform(complete_users(seg.users)).select(*FEATURES, "segment")
    return silhouette(assigned, FEATURES, "segment")
