"""Ranked word search over documents, with a stored index.

The index is a Parquet folder. Each row is a segment: some thousand documents in
a row and, for every term in them, the list of documents that hold it. A query sums
up its short lists first; the sums then count as one more list, with one upper
bound. These and the long lists are walked in document order, segment by segment, and
documents that cannot reach the best scores found so far are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ranking import top_k_per_group

#: A segment ends at so many documents or list entries.
SEGMENT_DOCUMENTS, SEGMENT_ENTRIES = 4096, 1_000_000
#: Parquet holds a row group in memory, so each segment is one. By default a file's first 100 rows are, whatever their size.
ONE_ROW_GROUPS = {"parquet.block.row.count.limit": 1}
#: Queries are answered in blocks of about so many terms.
BLOCK_TERMS = 500_000

#: ASCII characters other than letters and digits become spaces, and A to Z lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: its longest runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


def index_documents(docs: DataFrame, path: str) -> None:
    """Write the index of (``doc_id``, ``text``) to ``path``; a null text has no terms."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, distinct, terms, counts = [], [], [], [], []

        def segment() -> pa.RecordBatch:
            coded = pa.array(terms, pa.binary()).dictionary_encode()
            codes = coded.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            holders = np.repeat(np.arange(len(ids), dtype="<u4"), distinct)[order]
            ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
            lists = [pa.concat_arrays(ids), pa.array(sizes, pa.int64()), coded.dictionary, pa.array(ends, pa.int64())]
            packed = [holders.tobytes(), np.array(counts, "<u4")[order].tobytes()]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(x)], x) for x in lists] + [pa.array([x], pa.binary()) for x in packed],
                names=["doc_ids", "sizes", "terms", "ends", "holders", "counts"],
            )

        for batch in batches:
            for i, text in enumerate(batch.column(1).to_pylist()):
                found = terms_of(text)
                tally = Counter(found)
                ids.append(batch.column(0).slice(i, 1))
                sizes.append(len(found))
                distinct.append(len(tally))
                terms += tally.keys()
                counts += tally.values()
                if len(ids) >= SEGMENT_DOCUMENTS or len(terms) >= SEGMENT_ENTRIES:
                    yield segment()
                    ids, sizes, distinct, terms, counts = [], [], [], [], []
        if ids:
            yield segment()

    schema = f"doc_ids array<{kind}>, sizes array<long>, terms array<binary>, ends array<long>, holders binary, counts binary"
    segments = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)
    segments.write.options(**ONE_ROW_GROUPS).parquet(path)


class Best:
    """The highest-scoring documents of one query so far; equal scores go by ascending id."""

    def __init__(self, k: int):
        self._k = k
        self.scores = np.empty(0, np.int64)
        self.ids = pa.array([])

    @property
    def least(self) -> int:
        """What a document must score to get in."""
        return int(self.scores[-1]) if len(self.scores) == self._k else 1

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        scores = np.concatenate([self.scores, scores])
        ids = pa.concat_arrays([self.ids, ids]) if len(self.ids) else ids
        order = pc.sort_indices(pa.table({"score": scores, "id": ids}), [("score", "descending"), ("id", "ascending")])
        order = order.slice(0, self._k)
        self.scores, self.ids = scores[order.to_numpy()], ids.take(order)


def search_segment(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that score ``least`` (1 or more) or higher, with their scores.

    Each list holds ascending document numbers and what they score there. Lists
    that together hold no more than a quarter of the segment are short: they are summed up
    first. The sums and the long lists then stand in order of their highest
    score. Only documents in lists that matter can reach ``least``: those left after setting
    aside the lowest whose highest scores add up to less. In the lists set aside,
    just these documents are looked up, as long as they can still reach it.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    short = int(np.searchsorted(np.cumsum([len(x[0]) for x in lists]), n_docs // 4, side="right"))
    scores = np.zeros(n_docs, np.int64)
    long = lists[short:]
    if short:
        for held, values in lists[:short]:
            scores[held] += values
        held = np.flatnonzero(scores)
        long.append((held, scores[held]))
        scores = np.zeros(n_docs, np.int64)
    long.sort(key=lambda x: x[1].max(initial=0))
    bounds = np.cumsum([x[1].max(initial=0) for x in long])
    aside = int(np.searchsorted(bounds, least))
    for held, values in long[aside:]:
        scores[held] += values
    left = np.flatnonzero(scores)
    for at in range(aside - 1, -1, -1):
        left = left[scores[left] + bounds[at] >= least]
        held, values = long[at]
        if len(left) and len(held):
            places = np.minimum(np.searchsorted(held, left), len(held) - 1)
            scores[left] += np.where(held[places] == left, values[places], 0)
    left = left[scores[left] >= least]
    return left, scores[left]


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Queries with their term counts, in blocks of bounded size."""
    block, size = [], 0
    for item, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        terms = Counter(terms_of(bytes(text or b"")))
        block.append((item, terms))
        size += len(terms) + 1
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(spark: SparkSession, path: str, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of the index at ``path`` for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores above 0; equal scores go by
    ascending ``doc_id``. Rows that repeat an item are answered one by one. A document's
    score sums, over the query's terms with repeats, how rare the term is times how often the
    document holds it, damped for frequent terms and long documents. All but the logarithm is integer arithmetic.
    """
    index = spark.read.parquet(path)
    doc_kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    item_kind = items.schema["item_id"].dataType.simpleString()
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    n, length = index.agg(
        F.coalesce(F.sum(F.size(F.filter("sizes", lambda x: x > 0))), F.lit(0)), F.coalesce(F.sum(total), F.lit(0))
    ).first()
    answers = []
    for number, block in enumerate(_blocks(items)):
        wanted = sorted(set().union(*[terms for _, terms in block]))
        holders = dict(_holders(index, wanted).collect())  # at most one row per term of the block
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in wanted if t in holders}
        found = _answer(index, block, weights, n, length, k, f"item int, item_id {item_kind}, doc_id {doc_kind}, score long")
        order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
        answers.append(top_k_per_group(found, ["item"], order, k).select("item_id", "rank", "doc_id", "score"))
    if not answers:
        return spark.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {doc_kind}, score long")
    result = answers[0]
    for more in answers[1:]:
        result = result.union(more)
    return result


def _holders(index: DataFrame, wanted: list[bytes]) -> DataFrame:
    """How many documents hold each wanted term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(wanted, pa.binary())
        tally = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                places = pc.index_in(asked, value_set=batch.column(0)[i].values)
                known = np.flatnonzero(places.is_valid())
                ends = np.append(batch.column(1)[i].values.to_numpy(), 0)
                at = places.drop_null().to_numpy()
                tally[known] += ends[at] - ends[at - 1]  # the entry before the first is the 0 at the end
        known = np.flatnonzero(tally)
        yield pa.RecordBatch.from_arrays([asked.take(pa.array(known)), pa.array(tally[known])], names=["term", "holders"])

    counted = index.select("terms", "ends").mapInArrow(run, "term binary, holders long")
    summed = counted.groupBy("term").agg(F.sum("holders"))
    return summed.select(F.col("term"), F.col("sum(holders)"))


def _answer(index: DataFrame, block: list[tuple], weights: dict[bytes, int], n: int, length: int, k: int, schema: str) -> DataFrame:
    """The ``k`` best documents for each query of a block, of every partition of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [t for t, w in weights.items() if w > 0]
        asked = pa.array(wanted, pa.binary())
        numbers = {t: i for i, t in enumerate(wanted)}
        queries = [[(numbers[t], weights[t] * times) for t, times in terms.items() if t in numbers] for _, terms in block]
        best = [Best(k) for _ in block]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes, ends = row["sizes"].values.to_numpy(), np.append(row["ends"].values.to_numpy(), 0)
                holders, counts = (np.frombuffer(row[c].as_py(), "<u4").astype(np.int64) for c in ("holders", "counts"))
                damping = 25 + 75 * sizes * n // max(1, length)
                lists = {}
                places = pc.index_in(asked, value_set=row["terms"].values)
                for term, at in zip(np.flatnonzero(places.is_valid()).tolist(), places.drop_null().to_pylist()):
                    held = holders[ends[at - 1] : ends[at]]
                    times = counts[ends[at - 1] : ends[at]]
                    lists[term] = held, 1_000_000_000 * times // (1000 * times + 8 * damping[held])
                for query, top in zip(queries, best):
                    own = [(lists[t][0], lists[t][1] * factor) for t, factor in query if t in lists]
                    if own:
                        found, scores = search_segment(own, len(sizes), top.least)
                        if len(found):
                            top.add(scores, row["doc_ids"].values.take(pa.array(found)))
        for number, ((item, _), top) in enumerate(zip(block, best)):
            if len(top.scores):
                rows = len(top.scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * rows, pa.int32()), pa.array([item] * rows), top.ids, pa.array(top.scores)],
                    names=["item", "item_id", "doc_id", "score"],
                )

    return index.mapInArrow(run, schema)
