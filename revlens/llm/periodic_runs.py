"""Stretches of a text in which the same words come again and again.

A run is a stretch of words with a smallest period, repeated at least twice,
that no neighbouring word extends. Runs are found from the suffixes of a text:
those that share more words with each other are united first. Whenever two
suffixes become neighbours by position in one class, and the distance between
them is no longer than what they share, they lie in a run of that period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run: first word, words and period.
Run = tuple[int, int, int]

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys, from 1."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64) + 1


def shared_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share at least ``least`` words, a power of two, with another one.

    Returns their positions in the order of the suffixes, and how many words
    each shares with the one before it (0 for the first).
    """
    # ranks[k] orders all suffixes by their first 2**k words; the last place stands for the end of the text.
    ranks = [np.append(_ranks(words), 0)]
    held = np.empty(0, np.int64)
    while True:
        width = 1 << len(ranks) - 1
        if width >= least:
            repeated = np.flatnonzero(np.bincount(ranks[-1])[ranks[-1][:-1]] > 1)
            held = repeated if width == least else held
            if not len(repeated):
                break
        elif width >= len(words):
            break
        follower = np.zeros(len(words), np.int64)
        follower[: max(0, len(words) - width)] = ranks[-1][width:-1]
        ranks.append(np.append(_ranks(ranks[-1][:-1] * (len(words) + 1) + follower), 0))
    order = held[np.argsort(ranks[-1][held], kind="stable")]
    shared = np.zeros(max(0, len(order) - 1), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        shared += np.where(ranks[k][order[:-1] + shared] == ranks[k][order[1:] + shared], 1 << k, 0)
    return order, np.concatenate([np.zeros(min(1, len(order)), np.int64), shared])


def find_runs(words: np.ndarray, shortest: int = 24, repeats: int = 3) -> list[Run]:
    """All runs of at least ``shortest`` words and ``repeats`` (2 or more) periods, by start, then period.

    ``words`` holds a number per word. The suffixes at a run's start and one
    period later share the run but for one period, so suffixes that share less
    than this part of the shortest run are never united.
    """
    least = 1 << max(1, shortest * (repeats - 1) // repeats).bit_length() - 1
    order, shared = shared_suffixes(words, least)
    if not len(order):
        return []
    before = np.append(-1, words).tolist()  # the word before each position
    members = [[p] for p in order.tolist()]
    owner = list(range(len(order)))

    def root(i: int) -> int:
        while owner[i] != i:
            owner[i] = owner[owner[i]]
            i = owner[i]
        return i

    runs = []
    for at in np.argsort(-shared, kind="stable").tolist():
        common = int(shared[at])
        if common < least:
            break
        one, two = root(at - 1), root(at)
        if len(members[one]) < len(members[two]):
            one, two = two, one
        owner[two] = one
        large, small = members[one], members[two]
        members[two] = []
        near = []
        for n, p in enumerate(small):
            i = bisect_left(large, p)
            if i and (not n or large[i - 1] > small[n - 1]):
                near.append((large[i - 1], p))
            if i < len(large) and (n + 1 == len(small) or large[i] < small[n + 1]):
                near.append((p, large[i]))
        if len(small) < 8:
            for p in small:
                insort(large, p)
        else:
            large += small
            large.sort()
        for p, q in near:
            period = q - p
            length = common + period
            if period <= common and length >= max(shortest, repeats * period) and before[p] != before[q]:
                runs.append((p, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def strongest(runs: list[Run]) -> Run | None:
    """The run with most periods; of equal ones the first, then that of the shortest period."""
    best = None
    for run in runs:  # by start, then period
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([w for w, covers in zip(words, np.cumsum(change).tolist()) if not covers])


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """The runs of repeated words in each whole text of (``doc_id``, ``text``).

    Words stand between ASCII white space; a null text has none. Returns
    one row per input row: ``doc_id``; ``runs`` of at least ``shortest`` words and ``repeats``
    periods, by start, then period; ``strongest``, the one with most periods,
    or null; and ``collapsed``, the text with each run cut down to its first period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                some = batch.slice(i, 1000)
                found, best, texts = [], [], []
                for text in some.column(1).to_pylist():
                    words = (text or b"").split()
                    numbers = {w: n for n, w in enumerate(set(words))}
                    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), shortest, repeats)
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    best.append(found[-1][runs.index(strongest(runs))] if runs else None)
                    texts.append(without_repeats(words, runs))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(found, pa.list_(_RUN)), pa.array(best, _RUN), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "strongest", "collapsed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    one = "struct<start:bigint,length:bigint,period:bigint>"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, runs array<{one}>, strongest {one}, collapsed string"
    )
