"""Recommending businesses by the stars a reviewer would probably give."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.hashing import unit_hash
from revlens.operators.ranking import numbered_rows, top_k_per_group
from revlens.sources.tables import reusable, write_parquet

#: Ratings that a reviewer's or business's mean is worth less than: means of few ratings stay near the mean of all.
PRIOR = 5
#: Businesses compared with all reviewers at a time.
BLOCK = 50_000


def ratings(clean: DataFrame) -> DataFrame:
    """The mean stars that each reviewer gave each business; reviews without either or without stars are left out."""
    return clean.select("user_id", "business_id", "stars").dropna().groupBy("user_id", "business_id").agg(
        F.avg("stars").alias("rating")
    )


@dataclass
class Tastes:
    """A fitted model: the mean of all ratings, and an offset and factors per reviewer and per business.

    ``reviewers`` and ``businesses`` hold the id, its ``number``, ``offset`` and ``factors``.
    """

    mean: float
    reviewers: DataFrame
    businesses: DataFrame

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables under ``path``, replacing an earlier one."""
        write_parquet(self.reviewers.withColumn("mean", F.lit(self.mean)), posixpath.join(path, "reviewers"))
        write_parquet(self.businesses, posixpath.join(path, "businesses"))

    def predicted(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (``user_id``, ``business_id``) with ``predicted_stars``; unknown ids count as average."""
        one = self.reviewers.select("user_id", F.col("offset").alias("__one"), F.col("factors").alias("__a"))
        two = self.businesses.select("business_id", F.col("offset").alias("__two"), F.col("factors").alias("__b"))
        both = pairs.join(one, "user_id", "left").join(two, "business_id", "left")
        product = F.aggregate(F.zip_with("__a", "__b", lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda s, x: s + x)
        value = self.mean + F.coalesce("__one", F.lit(0.0)) + F.coalesce("__two", F.lit(0.0)) + F.coalesce(product, F.lit(0.0))
        return both.select(*pairs.columns, value.alias("predicted_stars"))


def learn_tastes(rated: DataFrame, rank: int = 8, seed: int = 42) -> Tastes:
    """Learn from (``user_id``, ``business_id``, ``rating``) who likes what.

    Businesses and reviewers have offsets from the mean; what these leave unexplained is
    factorised by alternating least squares. The factorisation needs integer ids: they are
    the positions of the ids in a distributed order, so the driver never holds them.
    """
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0
    left = F.col("rating") - mean

    def offsets(rows: DataFrame, key: str, rest: F.Column) -> DataFrame:
        sums = rows.groupBy(key).agg((F.sum(rest) / (F.count("*") + PRIOR)).alias("offset"))
        return reusable(numbered_rows(sums, [key], out="number").withColumn("number", F.col("number").cast("int")))

    businesses = offsets(rated, "business_id", left)
    known = rated.join(businesses.select("business_id", F.col("number").alias("business"), F.col("offset").alias("shift")), "business_id")
    reviewers = offsets(known, "user_id", left - F.col("shift"))
    known = known.join(reviewers.select("user_id", F.col("number").alias("reviewer"), "offset"), "user_id")
    rest = reusable(known.select("reviewer", "business", (left - F.col("shift") - F.col("offset")).cast("float").alias("rest")))
    if rest.isEmpty():
        none = F.array().cast("array<float>").alias("factors")
        return Tastes(mean, reviewers.select("*", none), businesses.select("*", none))
    model = ALS(rank=rank, regParam=0.2, seed=seed, userCol="reviewer", itemCol="business", ratingCol="rest").fit(rest)

    def with_factors(table: DataFrame, factors: DataFrame) -> DataFrame:
        return reusable(table.join(factors.select(F.col("id").alias("number"), F.col("features").alias("factors")), "number"))

    return Tastes(mean, with_factors(reviewers, model.userFactors), with_factors(businesses, model.itemFactors))


def recommend(tastes: Tastes, rated: DataFrame, opened: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses of ``opened`` (``business_id``) that each reviewer would like best and has not rated.

    Businesses are compared with all reviewers in blocks of bounded size. Rated and closed ones
    are left out before the best are taken, so they use up no place, and
    only ``k`` per reviewer and block leave a task. Ties go by ``business_id``.
    """
    numbers = tastes.businesses.select("business_id", "number")
    seen = rated.join(numbers, "business_id").groupBy("user_id").agg(F.collect_set("number").alias("seen"))
    reviewers = reusable(tastes.reviewers.select("user_id", "offset", "factors").join(seen, "user_id"))
    # Numbers follow the order of ids.
    candidates = tastes.businesses.join(opened.select("business_id").distinct(), "business_id", "left_semi")
    candidates = candidates.select("business_id", "number", "offset", "factors").orderBy("number")

    def best_of(block: list) -> DataFrame:
        ids = pa.array([r.business_id for r in block], pa.string())
        places = np.array([r.number for r in block])
        offsets = np.array([r.offset for r in block]) + tastes.mean
        factors = np.array([r.factors for r in block], float)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, 64):
                    names, found, values = [], [], []
                    some = batch.slice(i, 64).to_pydict()
                    scores = np.array(some["factors"], float) @ factors.T + offsets + np.array(some["offset"])[:, None]
                    for name, row, rated_places in zip(some["user_id"], scores, some["seen"]):
                        row[np.isin(places, rated_places)] = -np.inf
                        least = np.partition(row, max(0, len(row) - k))[max(0, len(row) - k)]
                        best = np.flatnonzero((row >= least) & np.isfinite(row))
                        best = best[np.argsort(-row[best], kind="stable")][:k]
                        names += [name] * len(best)
                        found.append(best)
                        values.append(row[best])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.string()), ids.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(values))],
                        names=["user_id", "business_id", "predicted_stars"],
                    )

        return reviewers.mapInArrow(run, "user_id string, business_id string, predicted_stars double")

    blocks, block = [], []
    for row in candidates.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            blocks.append(best_of(block))
            block = []
    if block:
        blocks.append(best_of(block))
    if not blocks:
        return reviewers.limit(0).selectExpr(
            "user_id", "0 as recommendation_rank", "user_id as business_id", "offset as predicted_stars"
        )
    found = blocks[0]
    for more in blocks[1:]:
        found = found.union(more)
    order = [F.col("predicted_stars").desc(), F.col("business_id").asc()]
    ranked = top_k_per_group(found, ["user_id"], order, k, "recommendation_rank")
    return ranked.select("user_id", "recommendation_rank", "business_id", "predicted_stars")


def held_out_errors(rated: DataFrame, seed: int = 42) -> dict[str, float | None]:
    """RMSE on a fifth of the ratings, chosen by their ids, of a model of the others and of their mean."""
    rated = reusable(rated)
    held_out = unit_hash("recommend", seed, "user_id", "business_id") >= 0.8
    tastes = learn_tastes(rated.where(~held_out), seed=seed)
    judged = tastes.predicted(rated.where(held_out))
    errors = judged.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("predicted_stars"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - tastes.mean, 2))).alias("rmse_mean"),
    )
    return errors.first().asDict()
