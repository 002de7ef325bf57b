"""Toxicity scores that see through disguised spelling."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.language import ngram_counts
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.vocabulary import WordCache
from revlens.sources.tables import reusable

#: Letters that digits and signs stand for in disguised words.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e",
}
#: What may stand between the letters of a disguised word.
FILLERS = " .-_*#'"
LETTERS = "abcdefghijklmnopqrstuvwxyz"

#: Labelled documents that a model learns from, at most.
SAMPLE = 20_000
#: Lengths of the word beginnings that count beside whole words.
BEGINNINGS = range(4, 8)
#: Toxic documents that a term needs, and the standard errors taken off its share of them.
FEWEST, CAUTION = 5, 4.0

#: Restored words of more characters are not kept for the next text.
LONGEST_KEPT = 48

_ALPHABET = len(LETTERS) + 1
_SPELLED = re.compile(r"(?:[\w@$!|+(<€][ .\-_*]){2}")
_SPACED = re.compile(r"(?<![^\s])(?:[\w@$!|+(<€][ .\-_*]){2,}[\w@$!|+(<€](?![^\s.,;:?!])")
# Each alternative passes over a word once, however long it is.
_DISGUISED = re.compile(
    r"\A[\W\d_]*+[^\W\d_][^\d@$!|+(<€ .\-_*#]*+[\d@$!|+(<€ .\-_*#][\W_]*+[^\W_]"
    r"|\A[^\d@$!|+(<€]*+[\d@$!|+(<€][\W\d_]*+[^\W\d_]"
    r"|([^\W\d_])\1\1"
)
#: More of one character in a row than shows that it is stretched.
_LONG_RUN = re.compile(r"(\D)\1{3,}", re.S)
_AFTER = re.compile(r"(?:[.,;:?!'\")\]}]++|([*#$%&!])\1++)++$")
_BEFORE = re.compile(r"^[\"'\[{]+")


class CharacterModel:
    """A trigram model of how words are spelled with the letters a to z."""

    def __init__(self, counts: dict[str, int]):
        table = np.full((_ALPHABET,) * 3, 0.1)
        for gram, n in counts.items():
            table[tuple(LETTERS.find(c) + 1 for c in gram)] += n
        self._cost = -np.log(table / table.sum(2, keepdims=True))

    def restore(self, observed: str) -> str:
        """The most probable word behind a disguised spelling.

        Each character may stand for itself or a letter it resembles, stretch
        the letter before it (in runs of three or more), or fill a gap. A
        Viterbi search over the last two letters finds the cheapest reading.
        """
        # For the last two letters: cost so far and the word read, as its last letter and what is before.
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for i, c in enumerate(observed):
            stretched = c * 3 in observed[max(0, i - 2) : i + 3]
            letters = LEET.get(c) or (c if c in LETTERS else "")
            following: dict[tuple[int, int], tuple[float, tuple]] = {}

            def reach(state: tuple[int, int], cost: float, word: tuple) -> None:
                if state not in following or cost < following[state][0]:
                    following[state] = (cost, word)

            for (a, b), (cost, word) in best.items():
                for letter in letters:
                    k = LETTERS.index(letter) + 1
                    reach((b, k), cost + self._cost[a, b, k], (letter, word))
                    if k == b and stretched:
                        reach((a, b), cost + 1.0, word)
                if c in FILLERS or not letters:
                    reach((a, b), cost + 0.5, word)
                elif c not in LETTERS:
                    reach((a, b), cost + 12.0, word)
            best = following
        _, word = min(((cost + self._cost[a, b, 0], word) for (a, b), (cost, word) in best.items()), key=lambda x: x[0])
        letters = []
        while word:
            letter, word = word
            letters.append(letter)
        return "".join(reversed(letters))


def learn_characters(docs: DataFrame) -> CharacterModel:
    """A character model from the letter trigrams of all texts.

    Only trigrams of a to z and word gaps reach the driver, 27**3 at most.
    """
    grams = ngram_counts(docs.select(F.lit("all").alias("group"), "text"))
    parts = [F.col("gram").bitwiseAND(F.lit((1 << 21) - 1))]
    parts += [F.shiftright("gram", by).bitwiseAND(F.lit((1 << 21) - 1)) for by in (21, 42)]
    plain = [(p == 1) | p.between(ord("a"), ord("z")) for p in parts]
    rows = grams.where(plain[0] & plain[1] & plain[2]).select(*[p.alias(f"c{i}") for i, p in enumerate(parts)], "n")
    counts: Counter[str] = Counter()
    for r in rows.collect():
        gram = "".join(" " if c == 1 else chr(c) for c in r[:3])
        counts[gram] += r["n"]
        if gram[0] == " ":  # a word starts with two gaps
            counts["  " + gram[1]] += r["n"]
    return CharacterModel(counts)


@dataclass
class WordReader:
    """Finds the plain words of texts, restoring disguised ones."""

    characters: CharacterModel
    _restore: object = field(default=None, repr=False)

    def words(self, text: str) -> set[str]:
        """The distinct words of a text as they stand, in lower case, and words spelled letter by letter."""
        text = text.lower()
        return {*text.split(), *(m[0] for m in _SPACED.finditer(text))}

    def plain(self, word: str) -> str:
        """The word without punctuation around it, restored if it looks disguised."""
        bare = _AFTER.sub("", _BEFORE.sub("", _LONG_RUN.sub(r"\1\1\1", word)))
        if bare.isalpha() and not re.search(r"(.)\1\1", bare):
            return bare
        if not _DISGUISED.search(bare):
            return bare
        if len(bare) > LONGEST_KEPT:
            return self.characters.restore(bare)
        if self._restore is None:
            self._restore = lru_cache(100_000)(self.characters.restore)
        return self._restore(bare)

    def __getstate__(self) -> dict:
        return {"characters": self.characters, "_restore": None}


def terms(word: str) -> list[str]:
    """A plain word, marked at its end, and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if len(word) >= 3 else []


def phrase_weight(letters: str, weights: dict[str, float]) -> float:
    """The most that whole words side by side in a run of letters weigh together."""
    longest = max(map(len, weights), default=1) - 1
    best = [0.0] * (len(letters) + 1)
    for end in range(1, len(best)):
        starts = range(max(0, end - longest), end - 2)
        found = (best[i] + weights.get(letters[i:end] + "$", 0.0) for i in starts)
        best[end] = max(best[end - 1], max(found, default=0.0))
    return best[-1]


@dataclass
class ToxicityModel:
    """Weighs the telling words of a text against its length.

    ``weights`` has, per term, the logarithm of how much more often it occurs
    in toxic documents; a word counts by its heaviest term, and a phrase spelled
    letter by letter also by the words in it.
    """

    reader: WordReader
    weights: dict[str, float]
    coefficients: tuple[float, float, float] = (0.0, 0.0, 0.0)
    _words: WordCache | None = field(default=None, repr=False)

    def _weigh(self, words: list[str]) -> list[float]:
        get, found = self.weights.get, []
        for word in words:
            plain = self.reader.plain(word)
            weight = max((get(t, 0.0) for t in terms(plain)), default=0.0)
            found.append(max(weight, phrase_weight(plain, self.weights)) if _SPELLED.match(word) else weight)
        return found

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Three numbers for each text: 1, the weight of its distinct words and a measure of their number."""
        if self._words is None:
            self._words = WordCache(self._weigh)
        words = [self.reader.words(t) for t in texts]
        known = self._words.lookup(words)
        rows = [(1.0, sum(map(known.__getitem__, w)), math.log1p(len(w))) for w in words]
        return np.array(rows).reshape(-1, 3)

    def scores(self, texts: list[str]) -> np.ndarray:
        """How probably each text is toxic."""
        return 1 / (1 + np.exp(-damped(self.evidence(texts)) @ np.array(self.coefficients)))

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_words": None}


def damped(evidence: np.ndarray) -> np.ndarray:
    """The evidence with the logarithm of the weights, so that no text with very many telling words sways the fit."""
    return np.column_stack([evidence[:, 0], np.log1p(np.maximum(0, evidence[:, 1])), evidence[:, 2]])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Coefficients of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return tuple(w.tolist())


def lowest_share(hits: int, n: int, z: float = CAUTION) -> float:
    """The lower end of Wilson's interval for a share of ``hits`` in ``n``.

    A document has many words, so a term must be telling beyond chance.
    """
    p = hits / n
    return (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + (z / (2 * n)) ** 2)) / (1 + z * z / n)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from (``doc_id``, ``text``) and the ``toxic`` marks of (``doc_id``, ``toxic``).

    The character model covers all texts. Terms come from ``sample`` labelled
    documents at most, picked by a hash of their ids; of each group of
    ``near_duplicates``, one text with each mark counts.
    """
    reader = WordReader(learn_characters(docs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())

        def rows() -> pa.RecordBatch:
            names = list(found[0] | found[1])
            columns = [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in found)]
            return pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])

        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                plain = {reader.plain(w) for w in reader.words(text)}
                found[toxic].update({"", *(t for w in plain for t in terms(w))})
                if len(found[0]) + len(found[1]) > 1_000_000:
                    yield rows()
                    found[0].clear(), found[1].clear()
        yield rows()

    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = chosen.withColumn("toxic", F.col("toxic").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = reusable(texts.withColumn("row", F.monotonically_increasing_id()))
    groups = near_duplicates(texts.select(F.col("row").alias("doc_id"), "text"))
    grouped = texts.join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    firsts = grouped.groupBy("component_id", "toxic").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    distinct = reusable(texts.join(firsts.select("first.row"), "row").select("toxic", "text"))
    counted = distinct.select("toxic", "text").mapInArrow(count, "term string, clean long, toxic long")
    counts = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = counts.where((F.col("term") == "") | ((F.col("toxic") >= FEWEST) & (4 * F.col("toxic") > F.col("clean"))))
    rows = {r["term"]: (r["clean"], r["toxic"]) for r in telling.collect()}
    clean, toxic = rows.pop("", (0, 0))
    base = toxic / max(1, clean + toxic)
    weights = {
        term: math.log((t / toxic) / ((c + 1) / (clean + 1)))
        for term, (c, t) in rows.items()
        if lowest_share(t, c + t) > base
    }
    model = ToxicityModel(reader, weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.evidence(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[:, 1]), pa.array(found[:, 2])], names=["toxic", "weight", "length"]
            )

    seen = distinct.select("toxic", "text").mapInArrow(weigh, "toxic int, weight double, length double").collect()
    x = np.array([(1.0, r["weight"], r["length"]) for r in seen]).reshape(-1, 3)
    model.coefficients = fit_logistic(damped(x), np.array([float(r["toxic"]) for r in seen]))
    return model


def toxicity_of(text: str | Column, model: ToxicityModel) -> Column:
    """How probably a text is toxic, from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found: list[float] = []
        for i in range(0, len(texts), 1000):
            found += model.scores([t or "" for t in texts.slice(i, 1000).to_pylist()]).tolist()
        return pa.array(found, pa.float64())

    return score(text)
