"""Quality rules on how well a public vocabulary fits a text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.vocabulary import WordCache, resident
from revlens.sources.tables import new_path, reusable

SYMBOLS = "#*$%&|<>"
#: Words of the windows whose repetition counts.
REPEATED_RUN = 5
MEASURES = ("chars_per_token", "byte_share", "entropy")

_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
_TYPE = ", ".join([*(f"{c} long" for c in _BASE), *(f"{c} double" for c in MEASURES), "script string"])


class Fertility:
    """Measures texts with a SentencePiece vocabulary that falls back to bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_file=path)
        size = self._processor.get_piece_size()
        self._is_byte = np.array([self._processor.is_byte(i) for i in range(size)])
        self._leads = np.array([self._processor.id_to_piece(i).startswith("\u2581") for i in range(size)])
        self._words = WordCache(self._encode)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as unsigned 16-bit numbers; many words are encoded in one call."""
        texts = [w.decode("utf-8", "replace") for w in words]
        groups = [range(i, min(i + 64, len(texts))) for i in range(0, len(texts), 64)]
        joined = self._processor.encode([" ".join(texts[g.start : g.stop]) for g in groups], num_threads=1)
        found: list[bytes] = []
        for group, got in zip(groups, joined):
            ids = np.array(got, "<u2")
            starts = np.flatnonzero(self._leads[ids]).tolist()
            if len(starts) == len(group) and not starts[0]:
                data = ids.tobytes()
                found += [data[2 * a : 2 * b] for a, b in zip(starts, [*starts[1:], len(ids)])]
            else:  # a word holds a space that is not ASCII, or starts without a lead
                alone = self._processor.encode([texts[i] for i in group], num_threads=1)
                found += [np.array(x, "<u2").tobytes() for x in alone]
        return found

    def measure(self, texts: list[str]) -> list[tuple]:
        """The columns of ``text_measures`` for each text."""
        # Bytes split at ASCII white space only.
        words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
        known = self._words.lookup(words)
        return [self._one(t, w, b"".join(map(known.__getitem__, w))) for t, w in zip(texts, words)]

    def _one(self, text: str, words: list[bytes], joined: bytes) -> tuple:
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
        ids = np.frombuffer(joined, "<u2")
        share = np.unique(ids, return_counts=True)[1] / max(1, len(ids))
        return (
            len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(ids), chars / max(1, len(ids)), float(self._is_byte[ids].mean()) if len(ids) else 0.0,
            float(-(share * np.log2(share)).sum()) + 0.0, script_of(text),
        )


@lru_cache(maxsize=None)
def _letter_script(letter: str) -> str | None:
    return unicodedata.name(letter, "").split(" ")[0] or None if letter.isalpha() else None


def script_of(text: str) -> str | None:
    """The script of most letters of a text, as their Unicode names begin (``LATIN``); null without letters."""
    if text.isascii():
        return "LATIN" if re.search("[A-Za-z]", text) else None
    found: Counter = Counter()
    for letter, n in Counter(text).items():
        found[_letter_script(letter)] += n
    found.pop(None, None)
    return min(found, key=lambda s: (-found[s], s), default=None)


def repeated_words(words: list[bytes], run: int = REPEATED_RUN) -> int:
    """Words that lie in a run of ``run`` words found twice or more in the text."""
    if len(words) <= run:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view("u8")
    n = len(words) - run + 1
    windows = np.zeros(n, "u8")
    for i in range(run):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (hashes[i : i + n] ^ hashes[i : i + n] >> np.uint64(29))
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[place] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + run, -1)
    return int((edges.cumsum() > 0).sum())


def text_measures(text: str | Column, vocabulary: str) -> Column:
    """Counts and vocabulary measures of a whole text, as a struct; null counts as empty.

    ``chars_per_token`` is the mean length of tokens, ``byte_share`` the share
    of tokens that are single bytes for lack of a better one, and ``entropy``
    that of the tokens, in bits. ``script`` is that of most letters.
    """

    @F.arrow_udf(_TYPE)
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for i in range(0, len(texts), 1000):
            rows += resident(Fertility, vocabulary).measure([t or "" for t in texts.slice(i, 1000).to_pylist()])
        kinds = [pa.int64()] * len(_BASE) + [pa.float64()] * len(MEASURES) + [pa.string()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=[*_BASE, *MEASURES, "script"]
        )

    return measure(text)


#: Documents that the bands of a language or script need.
FEWEST = 20
#: How far below its language's usual value a text must lie in both measures, in standard deviations.
LOW_CHARS, LOW_ENTROPY = 1.5, 2.0
#: Byte tokens beyond the language's 99th percentile that a text may have.
MORE_BYTES = 0.1


def fails_base_rules(m: Column) -> Column:
    """Fewer than 10 words, or over a fifth of the words in repeated runs."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def _chars_apart(m: Column) -> Column:
    """Distance from the language's usual token length; it narrows with the root of the text's length."""
    return (m["chars_per_token"] - F.col("usual_chars")) * F.sqrt(m["n_tokens"])


def _entropy_apart(m: Column) -> Column:
    return m["entropy"] - F.col("slope") * F.log2(m["n_tokens"]) - F.col("intercept")


def learn_bands(measured: DataFrame) -> DataFrame:
    """The usual range of each measure per language and per script, one row each, from all of (``lang``, ``m``).

    ``m`` holds ``text_measures``. Texts that fail the base rules don't count.
    Medians and quartiles set the ranges, so a share of poor texts does not
    widen them. Entropy is compared with other texts of the same length.
    Returns ``level`` (``lang`` or ``script``), ``name`` and the struct ``usual``.
    """
    m = F.col("m")
    levels = [F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in
              (("lang", F.col("lang")), ("script", m["script"]))]
    used = measured.where(~fails_base_rules(m)).select("m", F.explode(F.array(*levels)).alias("band"))
    length = F.log2(m["n_tokens"])
    centres = used.groupBy(F.col("band").alias("of")).agg(
        F.count("*").alias("n"),
        F.percentile_approx(m["chars_per_token"], 0.5).alias("usual_chars"),
        F.percentile_approx(m["byte_share"], 0.99).alias("usual_bytes"),
        F.regr_slope(m["entropy"], length).alias("slope"),
        F.regr_intercept(m["entropy"], length).alias("intercept"),
    ).where(F.col("n") >= FEWEST).drop("n")
    around = used.join(F.broadcast(centres), F.col("band").eqNullSafe(F.col("of")))

    def deviation(apart: Column) -> Column:
        quartiles = F.percentile_approx(apart, [0.25, 0.75])
        return (quartiles[1] - quartiles[0]) / 1.349

    spread = around.groupBy(*centres.columns).agg(
        deviation(_chars_apart(m)).alias("chars_sd"), deviation(_entropy_apart(m)).alias("entropy_sd")
    )
    return spread.select("of.*", F.struct(*spread.columns[1:]).alias("usual"))


def within_bands(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``lang`` and ``m``.

    A text is held against the bands of its language, or those of its script
    where the language has too few texts for its own.
    """
    m = F.col("m")
    judged = measured
    for level, name in (("lang", F.col("lang")), ("script", m["script"])):
        # One row per language or script.
        own = bands.where(F.col("level") == level).select(F.col("name").alias(f"_{level}"), F.col("usual").alias(f"_by_{level}"))
        judged = judged.join(F.broadcast(own), name.eqNullSafe(F.col(f"_{level}")), "left")
    judged = judged.select(*measured.columns, F.coalesce("_by_lang", "_by_script").alias("_usual"))
    judged = judged.select(*measured.columns, "_usual.*")
    low = (_chars_apart(m) < -LOW_CHARS * F.col("chars_sd")) & (_entropy_apart(m) < -LOW_ENTROPY * F.col("entropy_sd"))
    odd = F.coalesce(low | (m["byte_share"] > F.col("usual_bytes") + MORE_BYTES), F.lit(False))
    failed = fails_base_rules(m)
    return judged.select(*measured.columns, failed.alias("base_failed"), (~failed & ~odd).alias("kept"))


def judge_quality(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Measures and verdict of each of (``doc_id``, ``text``, ``lang``).

    A text fails the base rules if it is very short or repeats itself, and the
    vocabulary rules if both its token length and its entropy lie below the
    bands of its language (or script, see ``within_bands``), or its share of byte tokens above. A null language
    is one of its own; a null text counts as empty.
    """
    measured = reusable(docs.select("doc_id", "lang", text_measures("text", vocabulary).alias("m")))
    return within_bands(measured, learn_bands(measured)).select("doc_id", "m.*", "base_failed", "kept")


def good_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Documents are stored with their measures, so each is measured once.
    """
    path = new_path(docs.sparkSession, "measured")
    measures = text_measures("text", vocabulary).alias("m")
    docs.select(F.struct("*").alias("document"), "lang", measures).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return within_bands(measured, learn_bands(measured)).where("kept").select("document.*")
