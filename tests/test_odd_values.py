"""Reviews whose stars, votes or lines are unusable, on small tables made up for the test."""

from __future__ import annotations

import json
import os

import pytest

from revlens import __main__ as command_line
from revlens.ml.segments import segment_users
from revlens.operators import aggregates, dedup
from revlens.plans import cleaned, models, profiles
from revlens.sources.json_lines import parse_review_lines

FIELDS = "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, text string, date string"
TOO_MANY = 1e12  # no int, so cleaning makes it null


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Business b1 has a month without usable stars between two with them; user u3 never gave usable ones."""
    path = str(tmp_path_factory.mktemp("odd-values"))
    rows = [
        ("r1", "u1", "b1", 4.0, 1, 0, 0, "good", "2020-01-05 10:00:00"),
        ("r2", "u3", "b1", TOO_MANY, int(TOO_MANY), 0, 0, "odd", "2020-02-05 10:00:00"),
        ("r3", "u2", "b1", 2.0, 0, 0, 0, "bad", "2020-03-05 10:00:00"),
        ("r4", "u2", "b1", TOO_MANY, int(TOO_MANY), 0, 0, "odd", "2020-03-06 10:00:00"),
        ("r4", "u2", "b1", TOO_MANY, int(TOO_MANY), 0, 0, "odd", "2020-03-06 10:00:00"),
        ("r3", "u2", "b1", 3.0, 0, 0, 0, "better", "2021-03-05 10:00:00"),
    ]
    spark.createDataFrame(rows, FIELDS).coalesce(1).write.parquet(os.path.join(path, "reviews.parquet"))
    places = spark.createDataFrame([("b1", "Town ")], "business_id string, city string")
    places.write.parquet(os.path.join(path, "businesses.parquet"))
    return path


def test_months_without_stars_keep_their_place(spark, folder):
    rows = {(r.year, r.month): r for r in cleaned.monthly_lag_features(spark, folder).collect()}
    assert set(rows) == {(2020, 2), (2020, 3), (2021, 3)}
    assert rows[2020, 2].avg_rating is None and rows[2020, 2].lag_avg1 == 4.0
    assert rows[2020, 3].avg_rating == 2.0 and rows[2020, 3].lag_avg1 is None


def test_means_count_usable_stars_only(spark, folder):
    [town] = cleaned.city_rating_summary(spark, folder).collect()
    assert (town.city_key, town.reviews, town.avg_stars) == ("town", 6, 3.0)


def test_votes_and_lengths_of_reviews_without_stars(spark, folder):
    votes = {r.stars: r for r in cleaned.vote_totals_by_star(spark, folder).collect()}
    assert votes[None].useful == 0 and votes[None].reviews == 3
    lengths = {r.stars: r for r in cleaned.review_length_by_star(spark, folder).collect()}
    assert (lengths[None].p50, lengths[None].p90) == (3, 3)


def test_models_leave_out_what_has_no_stars(spark, folder):
    assert models.naive_forecast_rmse(spark, folder).count() == 1
    clean = cleaned.clean_reviews(spark, folder)
    found = segment_users(clean, ks=(2,))
    assert {r.user_id: r.segment is None for r in found.segments().collect()} == {"u1": False, "u2": False, "u3": True}


def test_key_audit_versions_and_growth(spark, folder):
    audit = {r.review_id: (r.copies, r.versions) for r in profiles.review_key_audit(spark, folder).collect()}
    assert audit == {"r3": (2, 2), "r4": (2, 1)}
    latest = {r.review_id: r.text for r in dedup.latest_versions(cleaned.clean_reviews(spark, folder)).collect()}
    assert latest == {"r1": "good", "r2": "odd", "r3": "better", "r4": "odd"}
    growth = aggregates.business_review_growth(cleaned.clean_reviews(spark, folder)).collect()
    assert {(r.year, r.reviews, r.prev_year_reviews) for r in growth} == {(2020, 5, 0), (2021, 1, 5)}


def test_only_lone_objects_are_records(spark):
    lines = {
        '{"review_id": "a"}': True,
        ' {"review_id": "a"} ': True,
        '{"review_id": "}]"}': True,
        "{}": True,
        '{"review_id": "a"}}': False,
        '{"review_id": "a"} x': False,
        '{"review_id": "a"}]': False,
        '{"review_id": "a"}, {"review_id": "b"}': False,
        '{"review_id": "a"} {"review_id": "b"}': False,
        '{"review_id": "a", "review_id": "b"}': True,
        '[{"review_id": "a"}]': False,
        "null": False,
        "": False,
    }
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no long, line string")
    records, rejects = parse_review_lines(df)
    assert {r.line_no for r in records.collect()} == {i for i, x in enumerate(lines.values()) if x}
    assert {r.line for r in rejects.collect()} == {x for x, is_record in lines.items() if not is_record}


def test_clean_upsert_and_preview_from_the_command_line(spark, folder, scratch, capsys):
    table, lines = os.path.join(scratch, "versions"), os.path.join(scratch, "lines")
    record = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 1.0, "text": "changed", "date": "2022-01-01"}
    row = ("f", 1, "2022-01-02 00:00:00", json.dumps(record))
    delivery = spark.createDataFrame([row], "file_name string, line_no long, received_at string, line string")
    delivery.selectExpr("file_name", "line_no", "CAST(received_at AS timestamp_ntz) AS received_at", "line").write.parquet(lines)
    command_line.main(["clean", "--source", f"{folder}/reviews.parquet", "--target", table, "--files", "1", "--versioned"])
    command_line.main(["upsert", "--table", table, "--lines", lines])
    capsys.readouterr()
    command_line.main(["preview", "--table", table, "--rows", "1"])
    [first] = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (first["review_id"], first["text"]) == ("r1", "changed")
