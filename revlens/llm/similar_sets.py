"""Documents that share nearly all word shingles: a Jaccard join by shared prefixes.

All shingles have one order, the rare ones first. Two sets that are similar
enough share a shingle among the first few of each (their prefixes). Of the sets
that share a prefix shingle, one is the centre, with which all others are compared
first. Pairs are then made only of sets that these comparisons leave apart, so
a large group of near copies doesn't lead to a pair for each two of its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.near_duplicates import lowest_reachable
from revlens.sources.tables import reusable

#: One in so many shingles, chosen by hash, is ordered by how many sets hold it; the others come after these.
RANKED = 4
#: Parity bits of a set, by which most unlike pairs are told apart without their shingles.
PARITY_BITS = 512
#: Sets of each shingle that tell which of its sets is the centre.
VOTERS = 16

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class WordHashes(dict):
    """A 64-bit hash per word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        found = self[word] = xxh3_64_intdigest(word)
        return found


def shingle_set(text: bytes | None, shingle: int, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words stand between ASCII white space; A to Z are lower-cased. A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, "u8")
    width = min(shingle, len(words))
    values = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
    mixed = np.full(len(words) - width + 1, width, "u8")
    for k in range(width):
        mixed = (mixed ^ values[k : k + len(mixed)]) * _ODD[k % 4]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def prefix_size(size: int, percent: int) -> int:
    """How many first shingles of a set hold one that any set of ``percent`` similarity has among its own."""
    return size - (percent * size + 99) // 100 + 1


def _key(shingles: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(shingles.tobytes())


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "u8"), *values]).view("i8")))


def _sets(docs: DataFrame, shingle: int, columns, schema: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with what ``columns`` makes of each batch's shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                some = batch.slice(i, 1000)
                sets = [shingle_set(t, shingle, hashes) for t in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": some.column(0), **columns(sets)})
                if len(hashes) > 500_000:
                    hashes.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, {schema}")


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """The shingles of each (``doc_id``, ``text``), with the ``set_key`` that equal sets share."""
    return _sets(
        docs, shingle, lambda sets: {"set_key": pa.array(map(_key, sets)), "shingles": _lists(sets)},
        "set_key binary, shingles array<long>",
    )


def set_marks(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """What the join needs to know of each (``doc_id``, ``text``), but for its shingles.

    Returns ``set_key``, equal for equal sets; ``n_shingles``; ``parity``, the
    parity bits; ``places``, the size of its prefix; and ``first``, the
    shingles that may be in it: the ranked ones, and others if these are too few.
    """

    def first(shingles: np.ndarray) -> np.ndarray:
        ranked = shingles % RANKED == 0
        missing = prefix_size(len(shingles), percent) - int(ranked.sum()) if len(shingles) else 0
        return np.concatenate([shingles[ranked], shingles[~ranked][: max(0, missing)]])

    def parity(shingles: np.ndarray) -> np.ndarray:
        # The lowest bits tell the ranked shingles, which are counted like all others.
        cells = np.bincount((shingles >> np.uint64(8)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
        return np.packbits(cells % 2 == 1).view("u8")

    def columns(sets: list[np.ndarray]) -> dict:
        return {
            "set_key": pa.array(map(_key, sets)),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "parity": _lists([parity(s) for s in sets]),
            "places": pa.array([prefix_size(len(s), percent) for s in sets], pa.int32()),
            "first": _lists([first(s) for s in sets]),
        }

    schema = "set_key binary, n_shingles long, parity array<long>, places int, first array<long>"
    return _sets(docs, shingle, columns, schema)


def with_prefixes(sets: DataFrame) -> DataFrame:
    """Sets (by ``row``) with their ``prefix``, of which only the shingles that other sets hold too are given.

    A set whose prefix no other set touches is left out; it has no partner.
    """
    held = sets.select("row", F.explode("first").alias("shingle"))
    repeated = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = held.join(repeated, "shingle").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared")
    )
    sizes = sets.select("row", "n_shingles", "parity", (F.col("places") - F.size("first")).alias("places"))
    # The prefix may be taken before sets without one are left out, so its size is never negative.
    places = F.greatest(F.lit(0), F.col("places") + F.size("shared"))
    placed = shared.join(sizes, "row").withColumn("places", places).where("places > 0")
    return placed.select("row", "n_shingles", "parity", F.slice("shared.shingle", 1, F.col("places")).alias("prefix"))


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether two sets, by the prefixes of their columns, are close enough in their parity bits.

    Each bit that differs stands for at least one shingle that only one of the two holds.
    """
    differing = sum(
        (F.bit_count(F.col(f"{x}parity")[i].bitwiseXOR(F.col(f"{y}parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0)
    )
    sizes = [F.col(f"{x}n_shingles"), F.col(f"{y}n_shingles")]
    alike_in_size = F.least(*sizes) * 100 >= F.greatest(*sizes) * percent
    return alike_in_size & ((100 + percent) * differing <= (100 - percent) * (sizes[0] + sizes[1]))


def _in_order(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def close_sets(prefixes: DataFrame, percent: int) -> DataFrame:
    """One row for each set and ``shingle`` of its prefix, if another set with this shingle may be similar enough."""
    lists = prefixes.select("row", "n_shingles", "parity", F.explode("prefix").alias("shingle"))
    partners = lists.select(*[F.col(c).alias(f"p_{c}") for c in lists.columns])
    others = (F.col("shingle") == F.col("p_shingle")) & (F.col("row") != F.col("p_row"))
    return lists.join(partners, others & _may_be_similar("", "p_", percent), "left_semi")


def centres(lists: DataFrame, percent: int) -> DataFrame:
    """For each ``shingle`` the ``centre`` of the sets that hold it: the one that most others may be similar to.

    A few sets of each shingle, chosen by hash, are compared with all others to tell. The choice saves
    comparisons and changes no result. If none of them is close to another set, the shingle has no centre.
    """
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("row"), "row")
    chosen = lists.withColumn("place", F.row_number().over(order)).where(F.col("place") <= VOTERS)
    voters = chosen.select(*[F.col(c).alias(f"v_{c}") for c in lists.columns])
    others = (F.col("shingle") == F.col("v_shingle")) & (F.col("row") != F.col("v_row"))
    votes = lists.join(voters, others & _may_be_similar("", "v_", percent)).groupBy(*lists.columns).agg(F.count("*").alias("votes"))
    return votes.groupBy("shingle").agg(
        F.max_by(F.struct("row", "n_shingles", "parity"), F.struct("votes", "row")).alias("centre")
    )


def central_pairs(lists: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of each set and the centres of its shingles, if they may be similar enough."""
    others = (lists["shingle"] == found["shingle"]) & (F.col("row") != F.col("centre.row"))
    both = lists.join(found, others & _may_be_similar("", "centre.", percent))
    return both.select("row", F.col("centre.row").alias("other")).select(*_in_order("row", "other")).distinct()


def pairs_between(lists: DataFrame, found: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of sets that may be similar enough and are in different ``parts`` (``node``, ``lowest``).

    At least one of the two is not in the part of their shingle's centre. So
    only such sets look for partners, and none do where all sets are in one part.
    """
    placed = lists.join(found.select("shingle", F.col("centre.row").alias("centre")), "shingle", "left")
    for row, part in (("row", "part"), ("centre", "centre_part")):
        named = parts.select(F.col("node").alias(row), F.col("lowest").alias(part))
        placed = placed.join(named, row, "left").withColumn(part, F.coalesce(part, row))
    columns = (*lists.columns, "part")
    x = placed.where(~F.col("part").eqNullSafe(F.col("centre_part"))).select(*[F.col(c).alias(f"x_{c}") for c in columns])
    y = placed.select(*[F.col(c).alias(f"y_{c}") for c in columns])
    apart = (F.col("x_shingle") == F.col("y_shingle")) & (F.col("x_part") != F.col("y_part"))
    return x.join(y, apart & _may_be_similar("x_", "y_", percent)).select(*_in_order("x_row", "y_row")).distinct()


def linked_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` of rows whose ``shingles`` are similar enough."""
    a = sets.select(F.col("row").alias("a"), F.col("shingles").alias("a_shingles"))
    b = sets.select(F.col("row").alias("b"), F.col("shingles").alias("b_shingles"))
    both = pairs.join(a, "a").join(b, "b")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    counted = both.select("a", "b", common.alias("common"), (F.size("a_shingles") + F.size("b_shingles")).alias("total"))
    return counted.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def similar_documents(docs: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """Group (``doc_id``, ``text``) whose shingle sets are linked, directly or through others.

    Sets are linked if their Jaccard similarity is ``percent`` or more. Returns
    one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    lowest document id of its group. Texts without words have no shingles and
    each stays alone. Documents with equal sets are compared once.

    Sets are compared with the centres of their shingles first, then with those that may be similar
    and are still in another group. So a large group of near copies takes few comparisons.
    Shingles are compared by 64-bit hashes.
    """
    # Row numbers are stored with the marks, so they stay the same when a task is run again.
    marks = reusable(set_marks(docs, shingle, percent).withColumn("row", F.monotonically_increasing_id()))
    distinct = marks.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id"))
    distinct = reusable(distinct)
    prefixes = reusable(with_prefixes(marks.join(distinct.select("row"), "row", "left_semi")))
    lists = reusable(close_sets(prefixes, percent))
    wanted = reusable(lists.select("row").distinct().join(distinct, "row"))
    texts = docs.join(wanted.select("first_id").distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = shingle_sets(texts, shingle).select("set_key", "shingles").dropDuplicates(["set_key"])
    sets = reusable(sets.join(wanted.select("set_key", "row"), "set_key").select("row", "shingles"))

    found = reusable(centres(lists, percent))
    links = reusable(linked_sets(central_pairs(lists, found, percent), sets, percent))
    pairs = reusable(pairs_between(lists, found, reusable(lowest_reachable(links)), percent))
    roots = lowest_reachable(links.union(linked_sets(pairs, sets, percent)))

    placed = distinct.join(roots, F.col("row") == F.col("node"), "left").select(
        "set_key", "first_id", F.coalesce("lowest", "row").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = placed.join(groups, "root").select("set_key", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return marks.join(components, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
