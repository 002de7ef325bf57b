"""Encoding texts with public vocabularies, one lookup per repeated word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

#: White space after a space or line break, or either at the end of a text.
_LOOSE_SPACE = re.compile(r"[ \n](?:\s|\Z)")
#: A space that leads a word.
_WORD_SPACE = re.compile(r" (?=\S)")
#: Parts of more characters are encoded anew for each batch.
_LONGEST_KEPT = 48


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Location of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Values of words, computed once while they stay in use.

    ``compute`` maps a list of strings to one value each. Values are held in two
    generations of up to ``max_words`` short words. When the newer one is full, it
    replaces the older one, but words that are still asked for move on to the next. So
    frequent words stay, and memory does not grow with the data.
    """

    def __init__(self, compute, max_words: int = 500_000):
        self._compute = compute
        self._max_words = max_words
        self._values: dict[str, object] = {}
        self._older: dict[str, object] = {}

    def lookup(self, words: list[list[str]]) -> dict[str, object]:
        """A mapping that holds a value for every word of the given lists."""
        if len(self._values) > self._max_words:
            self._older, self._values = self._values, {}
        values, older = self._values, self._older
        missing = set(chain.from_iterable(words)).difference(values)
        known = missing & older.keys()
        values.update(zip(known, map(older.__getitem__, known)))
        missing = list(missing - known)
        if not missing:
            return values
        found = dict(zip(missing, self._compute(missing)))
        if max(map(len, missing)) > _LONGEST_KEPT:
            # Long words serve this batch only.
            self._values = values | {k: v for k, v in found.items() if len(k) <= _LONGEST_KEPT}
            return self._values | found
        values.update(found)
        return values


class _ByteLetters(dict):
    """How byte-level vocabularies write each character: one letter for each of its UTF-8 bytes."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        found = self[code] = "".join(part for part, _ in letters)
        return found


class TokenEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    The ids are those the tokenizer gives for the whole text. Words repeat, so
    each is encoded once: a text is cut at single spaces and line breaks, which
    no token of the supported vocabularies crosses. Plain words go straight to the
    tokenizer's model. Texts that may hold a special token are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._marks = {t.content[:2] for t in self._tokenizer.get_added_tokens_decoder().values()}
        upper, lower, self._line_break = self._each([" A", " a", "\n"])
        self._ignores_case = upper == lower
        self._letters = _ByteLetters()
        self._space = "" if self._ignores_case else self._letters[32]
        self._punctuation = dict(zip(".,", self._each([".", ","])))
        self._first = WordCache(lambda words: self._words(words, ""), 50_000)
        self._later = WordCache(lambda words: self._words(words, " "))

    def _each(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _words(self, words: list[str], lead: str) -> list[bytes]:
        """Encode distinct words with ``lead`` in front of each."""
        tokenize, letters, space = self._tokenizer.model.tokenize, self._letters, self._space if lead else ""
        found: dict[str, bytes] = {}
        others = []
        for word in words:
            # A stop or comma after a letter is a token of its own.
            stem, end = (word[:-1], self._punctuation[word[-1]]) if word[-1:] in self._punctuation else (word, b"")
            if stem.isalpha() and (stem.isascii() or max(stem) < "\u0100"):
                if self._ignores_case:
                    stem = stem.lower()
                plain = stem if stem.isascii() else stem.translate(letters)
                found[word] = array("I", [t.id for t in tokenize(space + plain)]).tobytes() + end
            else:
                others.append(word)
        found.update(zip(others, self._each([lead + w for w in others])))
        return [found[w] for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        whole = [i for i, t in enumerate(texts) if any(m in t for m in self._marks)]
        if whole:
            texts = list(texts)
            special = self._each([texts[i] for i in whole])
            for i in whole:
                texts[i] = ""
        lines = [[_WORD_SPACE.split(t)] if _LOOSE_SPACE.search(t) else [x.split(" ") for x in t.split("\n")] for t in texts]
        first = self._first.lookup([[x[0] for x in t] for t in lines])
        later = self._later.lookup([x[1:] for t in lines for x in t])
        get = later.__getitem__
        ids = [self._line_break.join([first[x[0]] + b"".join(map(get, x[1:])) for x in t]) for t in lines]
        for i, found in zip(whole, special if whole else []):
            ids[i] = found
        return ids


@lru_cache(maxsize=1)
def resident(kind: type, path: str):
    """The one vocabulary that a Python worker holds; its word cache serves all tasks there."""
    return kind(path)


def token_encoder(path: str) -> TokenEncoder:
    """This worker's encoder for the tokenizer at ``path``."""
    return resident(TokenEncoder, path)
