"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.tables import new_path, reusable

#: Key ranges per source; each holds that share of the source's documents.
RANGES = 4096
_KEYS = 1 << 31


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Add ``target`` to (``source_key``, ``source_size``), one row per source.

    Sources in order take the weights in turn, and share the sum of all sizes
    by them. A target stops at ``most`` times its source's size; the excess is
    shared again by weight among the others.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(turn, (number % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * float(most))
    # Sources reach their limits in this order as the share per weight rises.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = ranked.withColumn("share", left / F.sum("weight").over(rest))
    free = F.when(F.col("limit") >= F.col("share") * F.col("weight"), F.col("share"))
    level = shared.withColumn("level", F.max(free).over(everything))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return level.select("source_key", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0,
                hashed: Column | None = None) -> DataFrame:
    """How many words of each of (``doc_id``, ``text``, ``source``) a mix takes.

    Each document gets a random key from a hash of its id, or from ``hashed``. In the order of
    these keys, each source is read from its start until its target is met,
    again and again where the target exceeds its size. The cut is exact: the
    last document may give only its first words. Returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (words,
    repeats counted). A null source is a source of its own, the last one;
    texts without words take no part. Running totals are kept per key range, so that
    no source, however large, meets in one task.
    """
    key = F.pmod(F.xxhash64("doc_id", F.lit(seed)) if hashed is None else hashed, F.lit(_KEYS))
    named = F.when(F.col("source").isNull(), "2").otherwise(F.concat(F.lit("1"), F.col("source")))
    sized = reusable(
        docs.select("doc_id", word_count("text").alias("size"), named.alias("source_key"), key.alias("key"))
    ).withColumn("range", F.floor(F.col("key") / (_KEYS // RANGES)))

    ranges = sized.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")), weights, most
    )
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    starts = starts.join(targets, "source_key").drop("range_size")

    inside = Window.partitionBy("source_key", "range").orderBy("key", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.join(starts, ["source_key", "range"]).select(
        "doc_id",
        F.when(F.col("source_key") != "2", F.substring("source_key", 2, 2**31 - 1)).alias("source"),
        "size",
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: each whole document as often as ``mix_sources`` takes it.

    A document of which the mix takes a part stays if that is half of it or
    more. Documents without words are left out. Rows are told apart by a number that
    is stored with them, so repeated rows and different texts under one id are each taken on their own;
    a document without an id gets its random key from its text.
    """
    path = new_path(docs.sparkSession, "unmixed")
    docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    name, text = F.col("document.doc_id"), F.col("document.text")
    hashed = F.when(name.isNull(), F.xxhash64(text, F.lit(seed))).otherwise(F.xxhash64(name, F.lit(seed)))
    rows = numbered.select(
        F.struct(name.alias("name"), "row").alias("doc_id"), text.alias("text"), F.col("document.source").alias("source"),
        hashed.alias("hashed"),
    )
    taken = mix_sources(rows, weights, most, seed, F.col("hashed")).where("taken > 0")
    copies = taken.select("doc_id.row", F.floor(F.col("taken") / F.col("size") + 0.5).cast("int").alias("copies"))
    kept = numbered.join(copies.where("copies > 0"), "row")
    return kept.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
