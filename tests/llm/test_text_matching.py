"""Word search, the shingle join and periodic runs against brute force, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from revlens.llm import ranked_search, similar_sets
from revlens.llm.periodic_runs import find_runs, periodic_runs
from revlens.llm.ranked_search import index_documents, search, search_segment
from revlens.llm.similar_sets import similar_documents

DOCS = "doc_id long, text string, set_key string, item string, runs int, score int"
WORDS = "Ash birch cedar elm fir hazel larch maple oak pine rowan willow 日本 é 7".split()


@pytest.fixture(scope="module")
def rows():
    """Near copies of a few texts, exact copies, nulls, an empty, a blank, a short and a very long text."""
    rng = random.Random(11)

    def prose(n: int) -> list[str]:
        return [rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n)]

    texts = [None, "", " \n\t", "one", "one two", "ONE two", " ".join(prose(30_000))]
    for size in (9, 20, 60, 200):
        base = prose(size)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy[: rng.choice([None, None, -1, -3])]))
    found = [(i * 3, t, "x", "y", 1, 2) for i, t in enumerate(texts)]
    return found + [found[20], (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_documents_are_linked_as_by_comparing_all_pairs(docs, rows, no_docs):
    sets = {}
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets[row[0]] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    lowest = {name: name for name in sets}
    links = [(a, b) for a, b in combinations(sorted(n for n in sets if sets[n]), 2)
             if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = similar_documents(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == {(n, len(s), lowest[n]) for n, s in sets.items()}
    assert len(links) > 100
    assert similar_documents(no_docs).count() == 0


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    """Each text differs from the first in one or two words, so most pairs of them are similar enough."""
    rng = random.Random(5)
    base = [f"{rng.choice(WORDS)}{i}" for i in range(150)]
    texts = [list(base) for _ in range(300)]
    for i, text in enumerate(texts[1:]):
        for place in rng.sample(range(150), 1 + i % 2):
            text[place] = f"new{i}"
    compared, compare = [], similar_sets.linked_sets

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return compare(pairs, sets, percent)

    monkeypatch.setattr(similar_sets, "linked_sets", counted)
    made = []
    checkpoint = similar_sets.reusable

    def stored(df):
        result = checkpoint(df)
        if {"a", "b"} <= set(result.columns):
            made.append(result.count())
        return result

    monkeypatch.setattr(similar_sets, "reusable", stored)
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in similar_documents(docs).collect()} == {0}
    assert sum(compared) < 20 * len(texts)
    assert max(made) < 10 * len(texts)


def expected_matches(rows, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def terms(text):
        return [t.translate(lower) for t in pattern.findall(text or "")]

    documents = [(row[0], terms(row[1])) for row in rows]
    n, length = sum(bool(t) for _, t in documents), sum(len(t) for _, t in documents)
    holders = Counter(t for _, found in documents for t in set(found))
    for item, text in items:
        scored = []
        for name, found in documents:
            times, damping = Counter(found), 25 + (75 * len(found) * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * damping))
                for t in terms(text) if times[t]
            )
            if score:
                scored.append((-score, name))
        yield from ((item, rank, name, -score) for rank, (score, name) in enumerate(sorted(scored)[:k], 1))


@pytest.mark.parametrize("documents_in_a_segment", [7, 4096])
def test_search_ranks_as_scoring_every_document(spark, docs, rows, scratch, monkeypatch, documents_in_a_segment):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCUMENTS", documents_in_a_segment)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)
    rng = random.Random(2)
    items = [(i, " ".join(rng.choice(rows[10:])[1].split()[:12]) if i else None) for i in range(12)]
    items += [(20, ""), (21, "nowhere to be found"), (22, "oak1 OAK1 oak1, oak2")]
    path = os.path.join(scratch, "index")
    index_documents(docs.where("doc_id is not null"), path)
    found = search(spark, path, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected_matches(rows[:-1], items, 10))


def test_search_of_nothing(spark, docs, no_docs, scratch):
    none, some = os.path.join(scratch, "none"), os.path.join(scratch, "some")
    index_documents(no_docs, none)
    index_documents(docs, some)
    items = spark.createDataFrame([(1, "oak1")], "item_id long, text string")
    assert search(spark, none, items).count() == 0
    assert search(spark, some, items.limit(0)).count() == 0


def test_skipping_lists_loses_no_document():
    rng = np.random.default_rng(4)
    for _ in range(300):
        lists, total = [], np.zeros(60, np.int64)
        for size in rng.integers(0, 60, rng.integers(1, 8)):
            held = np.sort(rng.choice(60, size, replace=False))
            lists.append((held, rng.integers(1, 9, size) * rng.integers(1, 5)))
            total[held] += lists[-1][1]
        least = int(rng.integers(1, 40))
        found, scores = search_segment(lists, 60, least)
        assert dict(zip(found.tolist(), scores.tolist())) == {i: s for i, s in enumerate(total.tolist()) if s >= least}


def all_runs(words, shortest, repeats):
    """Every period is tried at every place; of one stretch, only the smallest counts."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(shortest, repeats * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("shortest, repeats", [(24, 3), (9, 3), (6, 2), (1, 2)])
def test_runs_are_those_of_trying_every_period(shortest, repeats):
    rng = random.Random(shortest)
    for _ in range(1500):
        n, kinds = rng.randrange(70), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.6:
            start, period = rng.randrange(n), rng.randrange(1, 8)
            words = [words[i if i < start else min(n - 1, start + (i - start) % period)] for i in range(n)]
        assert find_runs(np.array(words, np.int64), shortest, repeats) == all_runs(words, shortest, repeats)


def test_repeats_are_cut_to_their_first_period(spark, no_docs):
    chant = "row row row your boat\n" * 12
    texts = ["before " + chant + " after", None, "", "no repeats here", "ha " * 30, "tick tock " * 40_000]
    table = spark.createDataFrame([(i, t, "x", "y", 1, 2) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in periodic_runs(table).collect()}
    assert [tuple(r) for r in found[0].runs] == [(1, 60, 5)]
    assert found[0].collapsed == "before row row row your boat after"
    assert [found[i].collapsed for i in (1, 2, 3, 4, 5)] == ["", "", "no repeats here", "ha", "tick tock"]
    assert found[1].strongest is None and tuple(found[5].strongest) == (0, 80_000, 2)
    assert periodic_runs(no_docs).count() == 0


def test_a_search_reads_one_segment_at_a_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCUMENTS", 2)
    path = os.path.join(scratch, "segments")
    index_documents(spark.range(7).selectExpr("id AS doc_id", "'some words' AS text").coalesce(1), path)
    [file] = [pq.ParquetFile(os.path.join(path, f)).metadata for f in os.listdir(path) if f.endswith(".parquet")]
    assert [file.row_group(i).num_rows for i in range(file.num_row_groups)] == [1, 1, 1, 1]
