"""Rules that hold at every size, and the whole pipeline, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np

import corpus_pipeline
from revlens.llm.fertility import judge_quality, script_of
from revlens.llm.mixing import mixed_documents
from revlens.llm.toxicity import damped
from revlens.llm.vocabulary import tokenizer_path

WORDS = "the river bends past old mills while seven grey herons wait for silver fish under cold rain and nobody speaks".split()
DOCS = "doc_id long, text string, lang string, source string"


def sentence(rng: random.Random, n: int = 60) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_scripts():
    texts = {"abc": "LATIN", "été": "LATIN", "привет abc": "CYRILLIC", "日本": "CJK", "12 %": None, "": None, "٣ §": None}
    assert {t: script_of(t) for t in texts} == texts


def test_a_rare_language_is_held_against_its_script(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng), "en", "a") for i in range(600)]
    # Made-up garbage: signs that the vocabulary lacks and so spells in bytes, after Latin words.
    garbage = " ".join(w + "\U0001fae0\U0001fad7" for w in sentence(rng).split())
    rows += [(1000, garbage, "rare", "a"), (1001, sentence(rng), "rare", "a"), (1002, garbage, "en", "a"), (1003, garbage, None, "a")]
    judged = judge_quality(spark.createDataFrame(rows, DOCS), tokenizer_path("piece_bpe_32k.model")).collect()
    kept = {r.doc_id: r.kept for r in judged if not r.base_failed}
    assert [kept[i] for i in (1000, 1001, 1002, 1003)] == [False, True, False, False]


def test_more_telling_words_always_count_more():
    found = damped(np.array([(1.0, w, 3.0) for w in (-0.5, 0.0, 19.0, 21.0, 5000.0)]))
    assert found[0, 1] == found[1, 1] == 0 and (np.diff(found[1:, 1]) > 0).all()


def test_mixing_takes_rows_without_ids_and_with_shared_ids(spark):
    rng = random.Random(4)
    rows = [(None if i % 2 else 7, f"{sentence(rng)} {i}", "en", "a") for i in range(40)]
    mixed = mixed_documents(spark.createDataFrame(rows, DOCS), weights=(1,))
    # One source: each row is taken once.
    assert Counter(map(tuple, mixed.collect())) == Counter(rows)


def test_whole_pipeline(spark, scratch):
    rng = random.Random(6)
    texts = [sentence(rng) for _ in range(60)]
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [rows[0], (60, texts[1], "en", "a"), (61, None, "en", "a"), (62, "", None, None), (63, "too short", "en", "a"), (64, "1 2 3 " * 9, None, "b")]
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(scratch, "documents.parquet"))
    packed = corpus_pipeline.run(spark, scratch).collect()
    found = {r.doc_id for r in packed}
    assert found and found <= set(range(60))
    empty = os.path.join(scratch, "empty")
    spark.createDataFrame([], DOCS).write.parquet(os.path.join(empty, "documents.parquet"))
    assert corpus_pipeline.run(spark, empty).count() == 0
