"""Records before each review, turning points, highlights and topics, on reviews made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.ml import PipelineModel

from revlens import jobs
from revlens.ml.topics import business_topics, fit_topics
from revlens.operators.histories import history_features, turning_points
from revlens.operators.text_features import highlights

REVIEW = "review_id string, business_id string, user_id string, stars int, date string"


def test_history_counts_only_earlier_reviews(spark):
    rng = random.Random(3)
    days = ["2020-01-01", "2020-01-01T00:00:00Z", "2020-01-01 00:00:01", " 2020-01-02 10:00:00", "2019-12-31 23:59:59", "2020-02-30", None]
    times = [0, 0, 1, 122400, -1, None, None]  # seconds from the start of 2020
    rows, at = [], []
    for i in range(600):
        pick = rng.randrange(len(days))
        business = rng.choice(["hot"] * 5 + ["a", "A", None])
        rows.append((f"r{i}", business, rng.choice(["u", "v", None]), rng.choice([1, 4, 5, None]), days[pick]))
        at.append(times[pick])

    def record(i: int, key: int):
        if at[i] is None or rows[i][key] is None:
            return None, None
        before = [r[3] for r, t in zip(rows, at) if r[key] == rows[i][key] and t is not None and t < at[i]]
        stars = [s for s in before if s is not None]
        return len(before), sum(stars) / len(stars) if stars else None

    expected = {r[0]: (*r[:4], *record(i, 1), *record(i, 2)) for i, r in enumerate(rows)}
    found = history_features(spark.createDataFrame(rows, REVIEW)).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r) for r in found} == expected
    assert history_features(spark.createDataFrame([], REVIEW)).count() == 0


def test_turning_point_is_the_first_of_equal_gains(spark):
    stars = {"falls": [5, 5, 4, 1, 1, 2], "steady": [3] * 6, "once": [4], "symmetric": [1, 5, 1]}
    rows = [(f"{b}{m}", b, "u", s, f"2021-{m + 1:02}-15") for b, all_stars in stars.items() for m, s in enumerate(all_stars)]
    rows += [("x", "once", "u", 1, "2021-01-31 10:00:00"), ("y", "once", "u", 1, "soon"), ("z", None, "u", 1, "2021-03-01")]
    found = {r.business_id: r for r in turning_points(spark.createDataFrame(rows, REVIEW)).collect()}
    assert set(found) == {"falls", "steady", "symmetric"}
    falls = found["falls"]
    assert (str(falls.turning_month), falls.reviews_before, falls.reviews_after) == ("2021-04-01", 3, 3)
    assert abs(falls.gain - 1.5 * (14 / 3 - 4 / 3) ** 2) < 1e-9
    assert (str(found["steady"].turning_month), found["steady"].gain) == ("2021-02-01", 0.0)
    assert str(found["symmetric"].turning_month) == "2021-02-01"


def test_highlights_need_mentions_in_several_reviews(spark):
    rows = [("a", ["noodle", "noodle", "good"]), ("a", ["noodle", "broth", "good"]), ("a", ["broth"]), ("a", ["once", "once"]),
            ("b", ["good"]), ("b", ["good"]), (None, ["noodle"]), ("c", []), ("c", None)]
    found = highlights(spark.createDataFrame(rows, "business_id string, filtered array<string>")).collect()
    # Terms of equal score are in order; three businesses count, though one of them has no terms.
    assert [tuple(r)[:4] for r in found if r.business_id == "a"] == [("a", 1, "broth", 2), ("a", 2, "noodle", 2), ("a", 3, "good", 2)]
    assert [r.term for r in found if r.business_id == "b"] == ["good"]


def test_topics_tell_themes_apart(spark, scratch):
    rng = random.Random(5)
    themes = {"diner": "noodle broth rice dumpling spicy".split(), "garage": "engine brake tyre oil mechanic".split()}
    rows = [(b, " ".join(rng.choices(words, k=12))) for b, words in themes.items() for _ in range(150)]
    rows += [("diner", ""), ("diner", "!!"), (None, "noodle engine")]
    source, model, target = (os.path.join(scratch, n) for n in ("clean", "model", "topics"))
    spark.createDataFrame(rows, "business_id string, text string").write.parquet(source)
    assert jobs.review_topics_job(spark, source, model, target, n_topics=2) == 4
    found = spark.read.parquet(target).collect()
    for business, words in themes.items():
        shares = [r for r in found if r.business_id == business]
        best = max(shares, key=lambda r: r.share)
        assert best.share > 0.8 and set(best.terms[:5]) == set(words) and best.reviews == 150
        assert abs(sum(r.share for r in shares) - 1) < 1e-6
    assert len(PipelineModel.load(model).stages) == 4


def test_topics_score_each_review_once(spark, capsys):
    rows = [("diner", "noodle broth"), ("diner", "broth, Noodle!"), ("garage", "engine"), ("garage", "?"), ("closed", ""), (None, "engine")]
    clean = spark.createDataFrame(rows * 5, "business_id string, text string")
    model, counted = fit_topics(clean, topics=2, rounds=2, share=1.0)
    stored, anew = business_topics(model, counted), business_topics(model, clean)
    capsys.readouterr()
    for scored, column in ((stored, "(counts#"), (anew, "(text#")):
        scored.explain()
        assert capsys.readouterr().out.count(f"UDF{column}") == 1
    found = {(r.business_id, r.topic): (r.reviews, round(r.share, 6)) for r in stored.collect()}
    assert {key: reviews for key, (reviews, _) in found.items()} == {("diner", 0): 10, ("diner", 1): 10, ("garage", 0): 5, ("garage", 1): 5}
    assert found == {(r.business_id, r.topic): (r.reviews, round(r.share, 6)) for r in anew.collect()}
