"""Near-duplicate texts: 64-bit SimHash fingerprints, joined by Golay codeword keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.vocabulary import resident
from revlens.sources.tables import new_path, reusable

#: The generator polynomial of the binary Golay code with words of 23 bits, 12 of them free.
GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11
#: The bits of each segment of a fingerprint, as (first bit, count).
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Differing bits for which the codeword keys find every pair.
MOST_BITS = 3


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text: each bit that is set in over half of the shingles' XXH64 hashes.

    Words stand between ASCII white space; A to Z are lower-cased. A text with
    fewer words than a shingle is one shingle, and one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(runs), 65_536):
        hashes = np.array([xxh64_intdigest(r, 42) for r in runs[i : i + 65_536]], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(runs), bitorder="little").view("<u8")[0])


def fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """What ``fingerprints`` makes of each batch, in a Python worker."""
    # A vocabulary and its words, left by earlier tasks of this worker, would take over 100 MB in vain.
    resident.cache_clear()
    for batch in batches:
        found = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], "u8").view("i8")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The SimHash of each of (``doc_id``, ``text``) as a signed ``bits``; a null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda x: fingerprint_batches(x, shingle), f"doc_id {kind}, bits long")


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the generator; codewords leave none."""
    rest = words.copy()
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - _CHECK_BITS))
    return rest


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """For each remainder, the errors of up to 4 bits that leave it; -1 fills the row.

    The first has 3 bits at most and leads to the nearest codeword.
    """
    table = np.full((1 << _CHECK_BITS, 6), -1, np.int64)
    used = np.zeros(len(table), int)
    for n in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(_WORD_BITS), n)], np.int64)
        for error, rest in zip(errors, syndromes(errors)):
            table[rest, used[rest]] = error
            used[rest] += 1
    return table


def codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within 4 bits of each word, the nearest first; -1 fills the row."""
    errors = error_patterns()[syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def segment_keys(bits: np.ndarray, near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, as (row numbers, keys): two codeword indices and which segments they are of.

    With ``near``, all codewords within 4 bits count, else the nearest only.
    """
    words = bits.view("u8")
    found = [codewords(((words >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64)) for a, n in SEGMENTS]
    if not near:
        found = [x[:, :1] for x in found]
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        a, b = found[i][:, :, None], found[j][:, None, :]
        row, _, _ = valid = np.nonzero((a >= 0) & (b >= 0))
        rows.append(row)
        keys.append(((a << 12 | b) + (pair << 24))[valid])
    return np.concatenate(rows), np.concatenate(keys)


def linked_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``bits`` that differ in ``most_bits`` bits or fewer.

    Of 3 errors in 3 segments, two segments have at most one each. Words one
    bit apart share a codeword: the nearest to one lies within 4 bits of the
    other. So each pair meets under a key of two such segments, and is then
    verified on all 64 bits.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the keys find pairs of up to {MOST_BITS} differing bits")

    def keyed(near: bool, name: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy(zero_copy_only=False)
                for i in range(0, len(values), 4096):
                    rows, keys = segment_keys(values[i : i + 4096], near)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.astype(np.int32)), pa.array(values[i : i + 4096][rows])], names=["key", name]
                    )

        return distinct.select("bits").mapInArrow(run, f"key int, {name} long")

    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        keyed(False, "a").join(keyed(True, "b"), "key")
        .where((F.col("a") < F.col("b")) & (differing <= most_bits))
        .select("a", "b").distinct()
    )


def lowest_reachable(links: DataFrame) -> DataFrame:
    """The lowest member of each node's component, for links ``a`` < ``b``.

    Returns (``node``, ``lowest``) for every node but the lowest ones. Links
    are rewired in turns, each node's larger neighbours to its lowest one, then its
    smaller ones, until all stars are flat; the number of turns grows with
    the logarithm of the longest chain.
    """

    def rewired(links: DataFrame, larger: bool) -> DataFrame:
        around = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        if larger:
            around = around.union(links.select(F.col("a").alias("node"), F.col("b").alias("near")))
        lowest = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("lowest"))
        moved = around.join(lowest, "node")
        if larger:
            kept = moved.where("near > node").select(F.col("lowest").alias("a"), F.col("near").alias("b"))
        else:
            own = lowest.select(F.col("lowest").alias("a"), F.col("node").alias("b"))
            kept = moved.where("near != lowest").select(F.col("lowest").alias("a"), F.col("near").alias("b")).union(own)
        return kept.distinct()

    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = reusable(links)
    before = links.select(state).first()
    while True:
        links = reusable(rewired(rewired(links, True), False))
        after = links.select(state).first()
        if after == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("lowest"))
        before = after


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Group (``doc_id``, ``text``) whose fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the lowest document id of its group. Equal
    fingerprints are compared once, however many documents have them.
    """
    marked = reusable(fingerprints(docs, shingle))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    distinct = reusable(distinct)
    roots = lowest_reachable(linked_fingerprints(distinct, most_bits))
    placed = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("lowest", "bits").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(groups, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the lowest id.

    Rows are told apart by a number that is stored with them, so a repeated row
    is a copy like any other, and different texts under one id are judged each on
    its own. A document without an id stays only if none in its group has one.
    """
    path = new_path(docs.sparkSession, "numbered")
    numbered = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    name = F.col("document.doc_id")
    order = F.struct(name.isNull().alias("is_unnamed"), name.alias("name"), "row")
    groups = near_duplicates(
        numbered.select(order.alias("doc_id"), F.col("document.text").alias("text")), shingle, most_bits
    )
    repeated = groups.where("doc_id.row != component_id.row").select("doc_id.row")
    return numbered.join(repeated, "row", "left_anti").select("document.*")
