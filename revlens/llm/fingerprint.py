"""Homomorphic fingerprints of documents: sums of wide vectors hashed from their paragraphs.

A fingerprint is a vector of ``EXACT_LANES`` and ``PAIR_LANES`` lanes, all
modulo 2**32. Each paragraph (line) adds its own vector:
hashes of the whole paragraph in the exact lanes, and +1 or -1 in one other
lane for each pair of neighbouring words. So the order of paragraphs doesn't matter,
and a paragraph can be added to or taken from a fingerprint without
the rest of the text. Equal exact lanes mean equal paragraphs; the angle
between the other lanes estimates how many word pairs two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_LANES = 8
PAIR_LANES = 64
_BASE = 1 << 32


def paragraphs(text: Column) -> Column:
    return F.split(text, "\n")


def exact_lanes(text: Column) -> Column:
    """The exact lanes of a whole text, as one hex string."""

    def lane(i: int) -> Column:
        total = F.aggregate(
            paragraphs(text),
            F.lit(0).cast("long"),
            lambda total, p: F.pmod(total + F.pmod(F.xxhash64(F.lit(i), p), F.lit(_BASE)), F.lit(_BASE)),
        )
        return F.lpad(F.hex(total), 8, "0")

    return F.lower(F.concat(*[lane(i) for i in range(EXACT_LANES)]))


def pair_hashes(text: Column) -> Column:
    """One hash per word and its next word in the paragraph (null after the last)."""

    def of(paragraph: Column) -> Column:
        words = F.split(paragraph, " ")
        return F.zip_with(words, F.slice(words, 2, 2**31 - 1), lambda a, b: F.xxhash64(a, b))

    return F.flatten(F.transform(paragraphs(text), of))


def pair_lanes(hashed: str) -> list[Column]:
    """Aggregates that sum the hashes of one text into its pair lanes."""
    lane = F.pmod(F.col(hashed), F.lit(PAIR_LANES))
    sign = F.when(F.col(hashed) < 0, -1).otherwise(1)
    return [F.sum(F.when(lane == i, sign).otherwise(0)).alias(f"lane_{i}") for i in range(PAIR_LANES)]


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint ``text`` of each row; ``keys`` must tell the rows apart and are returned.

    Adds ``fingerprint`` (hex) and ``lanes`` (its pair lanes as signed
    numbers). A null text counts as empty. Nothing is shuffled if the rows are
    already partitioned by some of ``keys``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # The lanes of whole texts are made first; beside explode they would be made for each pair.
    exact = texts.select(*keys, exact_lanes(whole).alias("exact"), pair_hashes(whole).alias("pairs"))
    pairs = exact.select(*keys, "exact", F.explode("pairs").alias("pair"))
    summed = pairs.groupBy(*keys, "exact").agg(*pair_lanes("pair"))
    lanes = [F.pmod(F.col(f"lane_{i}"), F.lit(_BASE)) for i in range(PAIR_LANES)]
    digits = F.lower(F.concat(*[F.lpad(F.hex(x), 8, "0") for x in lanes]))
    half = _BASE // 2
    signed = F.array(*[F.when(x >= half, x - _BASE).otherwise(x) for x in lanes])
    return summed.select(*keys, F.concat("exact", digits).alias("fingerprint"), signed.alias("lanes"))


def likeness(a: str, b: str, lanes_a: str, lanes_b: str) -> Column:
    """How alike two fingerprints are, from 0 to 1; equal ones give 1."""

    def dot(x: str, y: str) -> Column:
        products = F.zip_with(F.col(x), F.col(y), lambda p, q: (p * q).cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    shared = 2 * dot(lanes_a, lanes_b) / F.greatest(dot(lanes_a, lanes_a) + dot(lanes_b, lanes_b), F.lit(1.0))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Give each of (``doc_id``, ``text``) the text of the document after it, by descending id.

    The last is followed by the first. Documents are dealt by id into about
    ``ranges`` ranges, whose bounds come from a random sample of ids of about
    that size. The highest document of each range is copied to the range above
    as its end (``is_end``), so each text moves once and no range needs
    another. Returns ``part``, ``place`` (rank in the range), ``doc_id``,
    ``text``, ``next_text`` and ``is_end``. Rows without an id come last.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    n, last = ids.agg(F.count("*"), F.max("doc_id")).first()
    chosen = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n // ranges))) == 0)
    bounds = sorted({r[0] for r in chosen.collect()} | {last}) if n else [0]

    # Bounds below an id: first whole blocks of them, then within one block.
    block = 64
    whole = F.size(F.filter(F.array(*map(F.lit, bounds[block - 1 :: block])), lambda b: b < F.col("doc_id")))
    inner = F.slice(F.array(*map(F.lit, bounds)), whole * block + 1, F.lit(block))
    part = F.coalesce(whole * block + F.size(F.filter(inner, lambda b: b < F.col("doc_id"))), F.lit(0))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))
    above = F.pmod(F.col("part") + 1, F.lit(len(bounds)))
    own = F.struct(F.col("part"), F.lit(False).alias("is_end"))
    copy = F.struct(above.alias("part"), F.lit(True).alias("is_end"))
    is_bound = F.col("doc_id") == F.get(F.array(*map(F.lit, bounds)), F.col("part"))
    dealt = placed.select("doc_id", "text", F.explode(F.when(is_bound, F.array(own, copy)).otherwise(F.array(own))).alias("to"))
    order = Window.partitionBy("part").orderBy("is_end", F.col("doc_id").desc_nulls_last(), "text")
    return dealt.select("doc_id", "text", "to.*").select(
        "part",
        F.row_number().over(order).alias("place"),
        "doc_id",
        "text",
        F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"),
        "is_end",
    )


def compare_with_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare them and the next document's.

    The edited text has the last half of its characters replaced by the first
    as many of the next document (see ``with_next``). Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, and their likeness
    ``near_edited`` and ``near_next``. By default there are four ranges for each
    shuffle partition, and 1024 at least.
    """
    ranges = ranges or max(1024, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    followed = with_next(docs, ranges)
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    both = followed.withColumn("edited", edited).select(
        "part", "place", "doc_id", "is_end",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array("text", "edited").alias("versions"),
    )
    both = both.select("*", F.posexplode("versions").alias("version", "text")).drop("versions")
    keys = ["part", "place", "version", "doc_id", "is_end", "n_chars", "edited_sha256"]
    printed = fingerprint_texts(both, keys)
    order = Window.partitionBy("part").orderBy("place", "version")
    ahead = {"edited": 1, "next": 2}
    compared = printed.select(
        *keys, "fingerprint", "lanes",
        *[F.lead(c, by).over(order).alias(f"{name}_{c}") for name, by in ahead.items() for c in ("fingerprint", "lanes")],
    ).where("version = 0 AND NOT is_end")
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint", "lanes", "edited_lanes").alias("near_edited"),
        F.coalesce(likeness("fingerprint", "next_fingerprint", "lanes", "next_lanes"), F.lit(0.0)).alias("near_next"),
    )
