"""Corpus operators against brute force and exact round trips, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revlens.llm import extraction, fingerprint, packing, url_filter
from revlens.llm.fertility import good_documents, judge_quality, repeated_words
from revlens.llm.language import in_known_language, language_of, learn_profiles
from revlens.llm.mixing import mix_sources, mixed_documents
from revlens.llm.near_duplicates import MOST_BITS, fingerprint_batches, near_duplicates, one_per_group, segment_keys, simhash
from revlens.llm.packing import pack_documents
from revlens.llm.token_store import from_planes, read_tokens, to_planes, write_tokens
from revlens.llm.toxicity import CharacterModel, ToxicityModel, WordReader, learn_toxicity, toxicity_of
from revlens.llm.vocabulary import TokenEncoder, resident, tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, size string, key long, part int"
WORDS = "the river bends past old mills while seven grey herons wait for silver fish under cold rain".split()


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, repeated rows, an empty, a blank and a very long text, and columns named like the operators' own."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", words(rng, 30_000), "日本語のテキスト", "a\n\nb  c\n", *(words(rng, 60) for _ in range(20))]
    rows = [(i * 7, t, ["en", None][i % 2], ["a", "b", None][i % 3], "x", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[9], (None, None, None, None, None, None, None), (None, "lost text", "en", "a", "x", 1, 2)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    pieces = ["a", "B", "é", " ", "  ", "\n", "\t", " the", "|", " |", ".", ",", "'s", "23", "日本", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "É", "ñandú", "µ", "İ", "ſ", "\r", "\xa0"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(4000)]
    plain = Tokenizer.from_file(tokenizer_path(name))
    expected = [array("I", x.ids).tobytes() for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert TokenEncoder(tokenizer_path(name)).encode(texts) == expected


def test_planes_round_trip():
    for n in (0, 1, 16_384, 40_001):
        ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint32).astype("<u4").tobytes()
        planes, ends = to_planes(ids)
        assert from_planes(planes, ends) == ids


def test_token_store_keeps_ids_and_order(spark, odd_docs, no_docs, scratch):
    path = os.path.join(scratch, "tokens")
    write_tokens(odd_docs, path, tokenizer_path("byte_bpe_50k.json"))
    rows = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert len(rows) == odd_docs.count()
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    encoder = TokenEncoder(tokenizer_path("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    start = 0
    for r in rows:
        assert r.start == start and len(r.ids) == 4 * r.n_tokens
        start += r.n_tokens
        if r.doc_id is not None:
            assert bytes(r.ids) == encoder.encode([texts[r.doc_id]])[0] + b"\2\0\0\0"
    write_tokens(no_docs, path + "-none", tokenizer_path("byte_bpe_50k.json"))
    assert read_tokens(spark, path + "-none").count() == 0


def test_packing_covers_every_token_without_padding():
    rng = random.Random(2)
    lengths = [rng.choice([1, 3, 40, 700, 4096, 9000]) for _ in range(400)]
    seen = [0] * len(lengths)
    for sequence in packing.pack(lengths, 1024, 8):
        size = sum(n for _, _, n in sequence)
        assert size == 1024 or size & (size - 1) == 0
        for doc, start, n in sorted(sequence):
            assert n > 0
            seen[doc] += n
    assert seen == lengths and list(packing.pack([], 1024, 8)) == []


def test_packed_pieces_join_into_documents(odd_docs, no_docs):
    packed = pack_documents(odd_docs, tokenizer_path("word_bpe_49k.json"))
    rows = packed.where("doc_id = 28").orderBy("start").collect()
    assert sum(r.length for r in rows) == rows[0].doc_tokens > 30_000
    assert all(len(r.ids) == 4 * r.length for r in rows)
    assert pack_documents(no_docs, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randrange(1, 90)), None, rng.choice("aaaaaab"), None, None, None) for i in range(900)]
    rows += [(1000 + i, words(rng, 50), None, None, None, None, None) for i in range(3)]
    found = mix_sources(spark.createDataFrame(rows, DOCS)).toPandas()
    by = found.groupby(found.source.fillna("-")).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (by["size"] == by.source_size).all() and (abs(by.taken - by.target) <= 1).all()
    assert (found.taken <= 3 * found["size"]).all() and by.target["-"] == 450 and by.target["b"] == 3 * by["size"]["b"]
    assert abs(by.target.sum() - by["size"].sum()) < 1
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(no_docs).count() == 0
    assert mixed_documents(odd_docs).columns == odd_docs.columns


def test_fingerprints_ignore_order_and_add_up(spark):
    texts = ["one two three\nfour five six", "four five six\none two three", "one two three\nfour five", "one two three", "four five six"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r for r in fingerprint.fingerprint_texts(rows, ["id"]).collect()}
    assert found[0].fingerprint == found[1].fingerprint != found[2].fingerprint
    assert found[0].lanes == [a + b for a, b in zip(found[3].lanes, found[4].lanes)]


def test_long_repetitive_texts_stay_alike(spark):
    rows = [(i, "one " * n) for i, n in enumerate((80_000, 40_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprint.compare_with_edits(docs).collect()}
    assert found[0].near_edited > 0.75 and found[1].near_edited > 0.99 and found[1].near_next > 0.75


def test_edits_come_from_the_next_document(spark, odd_docs, no_docs):
    import hashlib

    rng = random.Random(4)
    texts = {i * i: words(rng, rng.randrange(1, 60)) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprint.compare_with_edits(docs, ranges=40).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_next <= 1
    near = sum(r.near_edited > r.near_next for r in found.values())
    assert near > 0.95 * len(found)
    assert fingerprint.compare_with_edits(odd_docs).count() == odd_docs.count()
    assert fingerprint.compare_with_edits(no_docs).count() == 0


def test_golay_keys_meet_for_all_close_fingerprints():
    rng = np.random.default_rng(6)
    a = rng.integers(0, 2**63, 3000, np.int64)
    b = a.copy()
    for i in range(len(a)):
        for bit in rng.choice(64, rng.integers(0, MOST_BITS + 1), replace=False):
            b.view("u8")[i] ^= np.uint64(1) << np.uint64(bit)
    near, exact = {}, {}
    for bits, keys, is_near in ((a, near, True), (b, exact, False)):
        for row, key in zip(*segment_keys(bits, is_near)):
            keys.setdefault(row, set()).add(int(key))
    assert all(near[i] & exact[i] for i in range(len(a)))


def test_groups_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(7)
    texts = [None, "", "x"]
    for _ in range(60):
        base = words(rng, 150).split()
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(w if rng.random() > 0.01 else "new" for w in base))
    bits = [simhash(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 3) for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == bits
    assert {r.doc_id for r in one_per_group(docs).collect()} == set(group)
    assert near_duplicates(odd_docs).count() == odd_docs.count() and near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: one repeated whole, one id used for two texts, and a copy without an id.
    one, two, three = ("the quick brown fox jumps over", "an entirely different text stands here", "lorem ipsum dolor sit")
    rows = [(1, one, "x"), (1, one, "x"), (2, one, "y"), (2, two, "y"), (None, two, "z"), (None, three, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one, "x"), (2, two, "y"), (None, three, "z")], key=str)


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    known = {"en": "the cat sat with the other cats that they were thinking of", "fr": "le chat est avec les autres chats que vous pensez dans la maison"}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(t.split(), k=12)), lang, "a", "x", 1, 2) for i, (lang, t) in enumerate([*known.items()] * 50)]
    profiles = learn_profiles(spark.createDataFrame(rows[:60], DOCS))
    found = spark.createDataFrame(rows[60:], DOCS).select("lang", language_of("text", profiles).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 < r.found.score <= 1 for r in found)
    assert profiles.identify(None) == profiles.identify("12 !?") == ("und", 0.0)
    kept = in_known_language(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("trim(text) = ''").count() == 0
    assert in_known_language(no_docs).count() == 0


def test_texts_in_an_unnamed_language_are_left_out(spark):
    known = {
        "en": "the cat sat with other cats that they were thinking of when night came down over this quiet old town",
        "fr": "le chat est avec les autres chats que vous pensez dans la maison quand nous sommes partis vers une ville",
    }
    other = "kissa istui muiden kissojen kanssa joita he ajattelivat kun tuli hiljaiseen vanhaan kaupunkiin"
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choices(t.split(), k=rng.choice([6, 40]))), lang) for i, (lang, t) in enumerate([*known.items()] * 100)]
    rows += [(1000 + i, " ".join(rng.choices(other.split(), k=40)), None) for i in range(50)]
    rows += [(2000 + i, " ".join(rng.choices(known["fr"].split(), k=40)), None) for i in range(50)]
    kept = in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if not 1000 <= r[0] < 2000}


def test_quality_counts_and_odd_rows(odd_docs, no_docs):
    assert repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert repeated_words(b"a a a a a a".split()) == 6 and repeated_words(b"a b c d e f".split()) == 0
    judged = judge_quality(odd_docs, tokenizer_path("piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in judged.where("doc_id IS NOT NULL").collect()}
    assert judged.count() == odd_docs.count()
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert rows[28].n_words == 30_000 and rows[28].kept
    assert good_documents(odd_docs, tokenizer_path("piece_bpe_32k.model")).columns == odd_docs.columns
    assert judge_quality(no_docs, tokenizer_path("piece_bpe_32k.model")).count() == 0


def test_disguised_words_are_restored():
    counts: dict[str, int] = {}
    for word in ["stupid", "loser", "the", "then", "other", "worthless"] * 5:
        padded = f"  {word} "
        for i in range(len(padded) - 2):
            counts[padded[i : i + 3]] = counts.get(padded[i : i + 3], 0) + 1
    reader = WordReader(CharacterModel(counts))
    disguised = {"$tup1d": "stupid", "l0ser!!": "loser", "s.t.u.p.i.d": "stupid", "stuuuupid": "stupid", "worthless,": "worthless", "the": "the", "1999": "1999"}
    assert {w: reader.plain(w) for w in disguised} == disguised
    assert "l o s e r" in reader.words("you L O S E R, there")


def test_long_disguises_are_restored():
    # Made-up insults, stretched or spelled out beyond the length of any word.
    counts: dict[str, int] = {}
    for word in ["stupid", "loser", "the", "then", "other", "you", "are", "such"] * 5:
        padded = f"  {word} "
        for i in range(len(padded) - 2):
            counts[padded[i : i + 3]] = counts.get(padded[i : i + 3], 0) + 1
    reader = WordReader(CharacterModel(counts))
    assert reader.plain("stu" + "u" * 60 + "pid") == reader.plain("s" + ".-" * 40 + "tupid") == "stupid"
    model = ToxicityModel(reader, {"loser$": 2.0, "stupid$": 3.0})
    phrase = " ".join("youaresuchastupidloserthen")
    weights = [model.evidence([t])[0, 1] for t in (phrase, "they said " + phrase, " ".join("youaresuchanother"), "los" + "e" * 99 + "r")]
    assert weights == [5.0, 5.0, 0.0, 2.0]
    assert len(reader.plain("a1." * 50_000)) >= 50_000 and reader.plain("." * 50_000 + "x") == "...x"


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows, marks = [], []
    for i in range(400):
        toxic = i % 4 == 0
        text = words(rng, 40).split() + (["stupid", "loser"] if toxic else [])
        if toxic and i >= 300:
            text[-2:] = ["$tup1d", "l0ser"]
        rng.shuffle(text)
        rows.append((i, " ".join(text), None, None, None, None, None))
        marks.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    model = learn_toxicity(docs, labels.where("doc_id < 300"))
    found = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_of("text", model).alias("score")).collect()}
    assert sum((found[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert odd_docs.where(toxicity_of("text", model).between(0, 1)).count() == odd_docs.count()
    none = learn_toxicity(no_docs, labels.limit(0))
    assert odd_docs.where(toxicity_of("text", none).between(0, 1)).count() == odd_docs.count()


def test_only_near_copies_count_once(spark):
    # Made-up texts of the same words in other orders: no two are copies, but for the last 200.
    rng = random.Random(10)
    texts = []
    for i in range(80):
        order = WORDS * 3 + ["loser"] * (i % 4 == 0)
        rng.shuffle(order)
        texts.append((" ".join(order), int(i % 4 == 0)))
    texts += [(" ".join(WORDS * 3 + ["pebble"]), 1)] * 200
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    weights = learn_toxicity(docs, labels).weights
    assert "loser$" in weights and "pebble$" not in weights


PAGE = """<!doctype html><html><head><title>t</title><script>var a = "</p>";</script></head><body>
<div class="cookie-notice">We use cookies</div><nav><a href="/">Home {i}</a></nav><div id="sidebar"><p>Side {i}</p></div>
<div class="wrap"><p>Subscribe to our paper for more of this</p><h1>Title&nbsp;{i}</h1><p>First <b>bo</b>ld   &amp; {i}<br>line
<p>Second &lt;{i}&gt;</div><form><p>Write to us</p></form><section class="comments"><p>Nice {i}</p></section>
<footer>&copy; {i}</footer></body></html>"""


def test_varying_slots_are_the_text(spark):
    pages = [(i, f"https://a.example/{i}", PAGE.replace("{i}", str(i))) for i in range(9)]
    pages += [(20, None, None), (21, "https://b.example/", ""), (None, None, "<p>alone</p>"), (22, "x", "<div>" * 3000 + "deep <")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_pages(rows).collect()}
    assert found[3] == "Title 3\n\nFirst bold & 3 line\n\nSecond <3>"
    assert (found[20], found[21], found[None], found[22]) == ("", "", "alone", "deep <")
    assert extraction.extract_pages(rows.limit(0)).count() == 0


def test_simple_tree_matching():
    a = extraction.parse("<div><p>1</p><ul><li>x</li></ul><p>2</p></div>")
    b = extraction.parse("<div><h1>0</h1><p>1</p><ul><li>x</li><li>y</li></ul></div>")
    assert sorted(x.tag for x, _ in extraction.align(a, b)) == ["div", "li", "p", "page", "ul"]


def test_tree_matching_is_the_largest():
    """Against trying all ways to pair the children of small trees."""
    rng = random.Random(8)

    def tree(depth):
        inner = "".join(tree(depth - 1) for _ in range(rng.randrange(4))) if depth else ""
        tag = rng.choice(["div", "ul", "table"])
        return f"<{tag}>{inner}</{tag}>"

    def size(a, b):
        if a.tag != b.tag:
            return 0

        def pairs(x, y):
            if not (x and y):
                return 0
            return max(pairs(x[1:], y), pairs(x, y[1:]), size(x[0], y[0]) and size(x[0], y[0]) + pairs(x[1:], y[1:]))

        return 1 + pairs(a.children, b.children)

    for _ in range(150):
        a, b = extraction.parse(tree(3)), extraction.parse(tree(3))
        assert len(extraction.align(a, b)) == size(a, b)


def test_names_that_hold_or_describe_an_article_drop_nothing(spark):
    pages = ['<div class="layout has-sidebar"><article><p>text</p></article></div>', '<article class="post no-comments"><p>text</p></article>',
             '<div class="sidebar-layout"><div class="site-footer">x</div><article><p>text</p></article></div>']
    rows = spark.createDataFrame([(i, f"http://h{i}.org/", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    assert [r.text for r in extraction.extract_pages(rows).collect()] == ["text"] * 3


def test_rules_and_templates_judge_urls(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/ads/": "block"}
    urls = [
        ("http://WWW.Example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/?q", "m.example.com", "/en/", "example.com/en/", "block"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls += [(f"http://a.net/ads/{i}", "a.net", f"/ads/{i}", "net/ads/", "block") for i in range(30)]
    urls += [(f"http://a.net/news/{i}", "a.net", f"/news/{i}", None, "allow") for i in range(30)]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [tuple(found[i][1:5]) for i in range(len(urls))] == [u[1:] for u in urls]
    assert found[10].template == "/ads/*" and found[10].purity > 0.9
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_rare_blocked_sections_leave_others_allowed(spark):
    rules = {"net/es/": "block", "net/fr/": "block", "net/de/ad-": "block"}
    urls = [f"http://small.net/{s}/{i}" for s in ("es", "fr", "de", "it") for i in range(2)]
    urls += [f"http://large.net/{s}/{i}" for s in ("es", "fr", *(f"topic-{chr(97 + k)}" for k in range(26))) for i in range(4)]
    urls += [f"http://ads.net/de/{s}-{chr(97 + i)}" for s in ("ad", "news") for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    blocked = {i for i, u in enumerate(urls) if "/es/" in u or "/fr/" in u or "/ad-" in u}
    assert {i for i, r in found.items() if r.verdict == "block"} == blocked and len(found) == len(urls)
    assert {found[i].template for i in blocked if "ads.net" in urls[i]} == {"/de/ad-*"}


def test_labels_decide_pages_without_a_rule(spark):
    urls = [f"http://a.org/{s}/{i}" for s in ("Shop", "%73hop", "/shop", "news", "about") for i in range(20)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, label string")
    labels = [(f"http://a.org/shop/old{i}", "block") for i in range(30)] + [(f"http://a.org/news/old{i}", "allow") for i in range(30)]
    found = url_filter.judge_urls(pages, {"com/": "allow"}, spark.createDataFrame(labels, "page_url string, label string"))
    verdicts = {r.page_id: r.verdict for r in found.collect()}
    assert [verdicts[i] for i in range(100)] == ["block"] * 60 + ["allow"] * 40


def test_template_names_stay_short():
    names = [f"/s{i}/x" for i in range(3000)]
    templates = pd.DataFrame({"host": "h", "template": names, "allowed": 0, "blocked": 0, "unlabelled": 1})
    merged = url_filter.merge_branches(templates)
    assert merged["merged"].str.len().max() < 20 and merged["merged"].nunique() == 1


def test_checksums_agree(spark):
    [row] = spark.sql("SELECT X'0100000002000000' AS ids").select(F.crc32("ids").alias("c")).collect()
    assert row.c == zlib.crc32(array("I", [1, 2]).tobytes())


def test_fingerprints_free_the_vocabulary_of_earlier_tasks():
    resident(str, "words")
    [found] = fingerprint_batches([pa.RecordBatch.from_pydict({"doc_id": [1], "text": [""]})], 3)
    assert found.to_pylist() == [{"doc_id": 1, "bits": 0}]
    assert resident.cache_info().currsize == 0
