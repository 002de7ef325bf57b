"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The n-grams that a profile ranks.
PROFILE_SIZE = 400
UNKNOWN = "und"
#: How far under the mean of its language a text's score may lie: standard deviations, and in any case so much.
SPREAD, LEAST_SPREAD = 5.0, 0.15
#: Labelled texts of a language and length that a least score is learned from.
FEWEST = 20
#: Stands for everything between words.
_GAP = 1
_CODE_BITS = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three characters of a text; empty if it has no letter.

    Letters are lower-cased, and whatever stands between words counts as one gap.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return codes[:0]
    codes = np.where(letter, codes, _GAP)
    codes = codes[np.r_[True, letter[1:] | letter[:-1]]]
    two = codes[:-1] | codes[1:] << _CODE_BITS
    three = two[:-1] | codes[2:] << 2 * _CODE_BITS
    return np.concatenate([codes[codes != _GAP], two, three])


def ngram_counts(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs per ``group`` over all of (``group``, ``text``).

    Each task counts for itself first, so a frequent group sends no more rows
    than it has distinct n-grams in each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list] = defaultdict(list)
        size = 0

        def merged(group: str) -> tuple[np.ndarray, np.ndarray]:
            grams = np.concatenate([g for g, _ in pending[group]])
            counts = np.concatenate([c for _, c in pending[group]])
            found, place = np.unique(grams, return_inverse=True)
            return found, np.bincount(place, counts).astype(np.int64)

        for batch in batches:
            for group, text in zip(batch.column(0), batch.column(1)):
                found, counts = np.unique(ngrams(text.as_py() or ""), return_counts=True)
                pending[group.as_py()].append((found, counts))
                size += len(found)
                if size > 4_000_000:
                    pending.update({g: [merged(g)] for g in list(pending)})
                    size = 0
        for group in pending:
            found, counts = merged(group)
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                names=["group", "gram", "n"],
            )

    counted = texts.select("group", "text").mapInArrow(run, "group string, gram long, n long")
    return counted.groupBy("group", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Profiles:
    """The ranks of the most frequent n-grams of each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """The closest language and how close it is, from 0 to 1.

        The distance sums, over the text's most frequent n-grams, how far each
        is out of place in the language's ranking; one that is missing there
        counts as the profile's size. Ties go to the first language by name.
        """
        grams, counts = np.unique(ngrams(text or ""), return_counts=True)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(1)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (self.size * len(own))


def learn_profiles(texts: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from all of (``lang``, ``text``) with a language.

    Only ``size`` n-grams of each language reach the driver.
    """
    counts = ngram_counts(texts.where("lang IS NOT NULL").select(F.col("lang").alias("group"), "text"))
    order = Window.partitionBy("group").orderBy(F.col("n").desc(), "gram")
    rows = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).collect()
    languages = sorted({r["group"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], np.int64))
    ranks = np.full((len(languages), len(grams)), -1)
    for r in rows:
        ranks[languages.index(r["group"]), np.searchsorted(grams, r["gram"])] = r["place"] - 1
    return Profiles(languages, grams, ranks, size)


def language_of(text: str | Column, profiles: Profiles) -> Column:
    """``lang`` and ``score`` of a text as a struct; ``und`` and 0 for null or a text without letters."""

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            names=["lang", "score"],
        )

    return identify(text)


def length_class(text: str | None) -> int:
    """The binary order of magnitude of a text's number of distinct n-grams; short texts score less evenly."""
    return len(np.unique(ngrams(text or ""))).bit_length()


@dataclass(frozen=True)
class LeastScores:
    """The scores that texts of each language and length class need, from labelled texts.

    ``found`` has them by (language, class), and by (``None``, class) for all languages together.
    """

    found: dict[tuple[str | None, int], float]
    least: float

    def of(self, lang: str, size: int) -> float:
        """The least score for a language's texts of a class.

        Where it has too few labelled texts, those of all languages count, then
        those of the next shorter class.
        """
        for at in range(size, -1, -1):
            for key in ((lang, at), (None, at)):
                if key in self.found:
                    return max(self.least, self.found[key])
        return self.least


def learn_least_scores(texts: DataFrame, profiles: Profiles, least: float) -> LeastScores:
    """Least scores from all of (``lang``, ``text``) that the profiles place in their own language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = defaultdict(lambda: np.zeros(3))
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found, score = profiles.identify(text)
                if found == lang:
                    sums[lang, length_class(text)] += (1.0, score, score * score)
        columns = [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.int32())]
        columns += [pa.array([x[i] for x in sums.values()], pa.float64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "n", "total", "squares"])

    labelled = texts.where("lang IS NOT NULL").select("lang", "text")
    summed = labelled.mapInArrow(run, "lang string, size int, n double, total double, squares double")
    sums: dict[tuple[str | None, int], np.ndarray] = defaultdict(lambda: np.zeros(3))
    for r in summed.groupBy("lang", "size").agg(F.sum("n"), F.sum("total"), F.sum("squares")).collect():
        sums[r[0], r[1]] += r[2:]
        sums[None, r[1]] += r[2:]
    found = {}
    for key, (n, total, squares) in sums.items():
        if n >= FEWEST:
            mean = total / n
            found[key] = float(mean - max(LEAST_SPREAD, SPREAD * max(0.0, squares / n - mean * mean) ** 0.5))
    return LeastScores(found, least)


def in_known_language(docs: DataFrame, least: float = 0.1) -> DataFrame:
    """The documents whose ``text`` is in one of the languages that ``lang`` names.

    Profiles come from all given documents, and so do the scores that texts of
    each language and length need; ``least`` is needed in any case. A text without
    letters, or one that is not close enough to its closest profile, is left out.
    """
    profiles = learn_profiles(docs)
    needed = learn_least_scores(docs, profiles, least)

    @F.arrow_udf("boolean")
    def is_known(texts: pa.Array) -> pa.Array:
        def judge(text: str | None) -> bool:
            lang, score = profiles.identify(text)
            return score >= least and score >= needed.of(lang, length_class(text))

        return pa.array([judge(t.as_py()) for t in texts], pa.bool_())

    return docs.where(is_known("text"))
