"""Orders, lookups, places, forecasts, recommendations and monthly versions, on stored tables and rows made up for the tests."""

from __future__ import annotations

import glob
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.ml import recommend
from revlens.ml.forecast import forecast_next_month
from revlens.operators.businesses import clean_businesses, nearby_pairs
from revlens.operators.enrichment import look_up
from revlens.operators.ranking import numbered_rows
from revlens.plans import deliveries
from revlens.sources import monthly_versions, versioned
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder with the cleaned reviews of the test data."""
    path = str(tmp_path_factory.mktemp("stored") / "cleaned")
    jobs.clean_reviews_job(spark, os.path.join(data_dir("sf0.01"), "reviews.parquet"), path, n_files=5)
    return path


def table(name: str) -> str:
    return os.path.join(data_dir("sf0.01"), f"{name}.parquet")


def test_numbers_follow_the_order_without_gaps(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "A", "é", " a", None]), rng.choice([1, 2, None]), i % 3) for i in range(2000)]
    numbered = numbered_rows(spark.createDataFrame(rows, "name string, size int, other int").repartition(7), ["name", "size"])
    found = [tuple(r) for r in numbered.orderBy("position").collect()]
    assert [r[0] for r in found] == list(range(1, 2001))
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0))
    assert [r[1:3] for r in found] == [r[:2] for r in order]
    assert Counter(r[1:] for r in found) == Counter(rows)
    assert numbered_rows(spark.createDataFrame([], "name string"), ["name"]).count() == 0


def test_sorted_files_hold_unbroken_ranges(spark, stored, scratch):
    target = os.path.join(scratch, "sorted")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the small table stays in several parts
    try:
        rows = jobs.sort_reviews_job(spark, stored, target)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [spark.read.parquet(f).agg(F.min("position"), F.max("position"), F.count("*")).first()
             for f in glob.glob(os.path.join(target, "*.parquet"))]
    ranges = sorted(tuple(r) for r in files if r[2])
    assert len(ranges) > 1 and ranges[0][0] == 1 and ranges[-1][1] == rows
    assert all(last - first + 1 == n for first, last, n in ranges)


def test_lookup_keeps_every_row(spark):
    # One key holds most rows, many are null, and some match nothing.
    keys = ["hot"] * 3000 + [None] * 1500 + [f"k{i % 900}" for i in range(3000)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, key string")
    names = {f"k{i}": f"name {i}" for i in range(0, 900, 2)} | {"hot": "much read", "idle": "never read"}
    found = look_up(rows, spark.createDataFrame(list(names.items()), "key string, name string"), "key", {"label": "name"}, ["id"])
    assert sorted(map(tuple, found.collect())) == [(i, k, names.get(k)) for i, k in enumerate(keys)]


def test_enriched_reviews_are_stored_by_year(spark, stored, scratch):
    target = os.path.join(scratch, "wide")
    rows = jobs.enrich_reviews_job(spark, stored, table("businesses"), table("reviewers"), target)
    assert rows == spark.read.parquet(stored).count()
    assert spark.read.parquet(os.path.join(target, "year=2019")).count() == spark.read.parquet(target).where("year = 2019").count() > 0


def far(a, b) -> float:
    """Distance in km by the angle between the two directions from the centre."""
    def direction(place):
        lat, lon = map(math.radians, place)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    return 2 * 6371 * math.asin(min(1.0, math.dist(direction(a), direction(b)) / 2))


def test_nearby_places_are_those_of_comparing_all(spark):
    rng = random.Random(9)
    centres = [(90.0, 0.0), (-89.995, 120.0), (89.97, -60.0), (0.0, 180.0), (60.0, -180.0), (-33.9, 151.2), (51.5, 0.0)]
    places = []
    for lat, lon in centres:
        for _ in range(60):
            north = max(-90.0, min(90.0, lat + rng.uniform(-0.03, 0.03)))
            east = lon + rng.uniform(-0.03, 0.03) / max(math.cos(math.radians(north)), 0.0001)
            places.append((north, (east + 180) % 360 - 180, rng.sample("abcd", rng.randrange(4))))
    places += [(10.0, 10.0, ["a", "b"])] * 80  # one crowded cell
    places += [(float("nan"), 1.0, ["a"]), (91.0, 1.0, ["a"]), (1.0, 181.0, ["a"]), (None, 1.0, ["a"]), (90.0, 77.0, ["a"]), (90.0, -5.0, ["a"])]
    rows = [(i, *p) for i, p in enumerate(places)]
    pairs = nearby_pairs(spark.createDataFrame(rows, "id int, latitude double, longitude double, kinds array<string>"), 2.0)
    valid = [r for r in rows if r[1] is not None and abs(r[1]) <= 90 and abs(r[2]) <= 180]
    want = {(a[0], b[0]) for a in valid for b in valid if a[0] != b[0] and set(a[3]) & set(b[3]) and far(a[1:3], b[1:3]) <= 2}
    found = [tuple(r) for r in pairs.collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_business_attributes_lose_their_quotes(spark, scratch):
    schema = spark.read.parquet(table("businesses")).schema
    blank = dict.fromkeys(schema.names)
    hours = {"monday": "9:0-17:0", "sunday": " "}
    rows = [
        blank | {"business_id": "1", "attributes": {"price_range": "u'2'", "wifi": "u\"Free\"", "outdoor_seating": " 'True' ", "takes_reservations": "None"},
                 "hours": hours, "categories": " Bars, bars,Bars ,, Food", "city": " New York ", "postal_code": " ", "is_open": 2},
        blank | {"business_id": "2", "attributes": {"price_range": "5", "wifi": "''", "outdoor_seating": "no"}, "is_open": 0},
    ]
    one, two = clean_businesses(spark.createDataFrame(rows, schema)).orderBy("business_id").collect()
    assert (one.price_range, one.wifi, one.outdoor_seating, one.takes_reservations) == (2, "free", True, None)
    assert (one.categories, one.open_days, one.city, one.postal_code, one.is_open) == (["Bars", "bars", "Food"], 1, "new york", None, None)
    assert (two.price_range, two.wifi, two.outdoor_seating, two.categories, two.open_days, two.is_open) == (None, None, None, None, None, False)
    assert jobs.clean_businesses_job(spark, table("businesses"), os.path.join(scratch, "b")) == spark.read.parquet(table("businesses")).count()


def test_every_business_gets_the_coming_month(spark, stored, scratch):
    schema = "business_id string, year int, month int, avg_rating double, review_count long"
    rows = [("a", 2020, 11, 2.0, 3), ("a", 2020, 12, 4.0, 1), ("b", 2019, 1, 5.0, 2), (None, 2020, 3, 1.0, 1), (None, 2020, 2, 3.0, 1), ("c", 2021, 1, None, 4)]
    found = {r.business_id: r for r in forecast_next_month(spark.createDataFrame(rows, schema)).forecasts.collect()}
    assert {k: tuple(r)[1:5] for k, r in found.items()} == {"a": (2021, 1, 4.0, 1), "b": (2021, 1, 5.0, 2), None: (2021, 1, 1.0, 1)}
    assert all(1.0 <= r.prediction <= 4.0 for r in found.values())
    assert forecast_next_month(spark.createDataFrame(rows[2:3], schema)).forecasts.count() == 0
    assert forecast_next_month(spark.createDataFrame([], schema)).forecasts.count() == 0
    report = jobs.forecast_next_month_job(spark, stored, os.path.join(scratch, "model"), os.path.join(scratch, "next"))
    assert report["rows"] > 50 and 0 < report["latest_month_rmse"] < 3


def test_recommendations_follow_tastes(spark):
    # Two groups of reviewers like opposite halves of the businesses.
    rng = random.Random(3)
    rated = [(f"u{u:02}", f"b{b:02}", 5.0 if u % 2 == b % 2 else 1.0) for u in range(60) for b in range(40) if rng.random() < 0.4]
    ratings = spark.createDataFrame(rated, "user_id string, business_id string, rating double")
    opened = spark.createDataFrame([(f"b{b:02}",) for b in range(30)] + [("unrated",)], "business_id string")
    found = recommend.recommend(recommend.learn_tastes(ratings), ratings, opened, 5).collect()
    done = {(u, b) for u, b, _ in rated}
    assert not done & {(r.user_id, r.business_id) for r in found}
    assert all(r.business_id < "b30" for r in found)
    for user in {u for u, _, _ in rated}:
        mine = sorted((r for r in found if r.user_id == user), key=lambda r: r.recommendation_rank)
        left = sum((user, f"b{b:02}") not in done for b in range(30))
        assert [r.recommendation_rank for r in mine] == list(range(1, min(5, left) + 1))
        assert all(a.predicted_stars >= b.predicted_stars for a, b in zip(mine, mine[1:]))
    liked = [int(r.user_id[1:]) % 2 == int(r.business_id[1:]) % 2 for r in found]
    assert sum(liked) > 0.9 * len(liked)


def test_recommendation_job(spark, stored, scratch):
    errors = jobs.recommend_businesses_job(
        spark, stored, table("businesses"), os.path.join(scratch, "tastes"), os.path.join(scratch, "recommended")
    )
    assert 0 < errors["rmse"] < errors["rmse_mean"]
    assert spark.read.parquet(os.path.join(scratch, "tastes", "reviewers")).count() > 100


def test_monthly_versions_resume_after_a_stop(spark, scratch, monkeypatch):
    lines = spark.read.parquet(table("review_lines"))
    # The lines of the few test files are spread over four months.
    moved = lines.withColumn("received_at", (
        F.expr("timestampadd(MONTH, -cast(line_no % 4 as int), received_at)").cast("timestamp_ntz")
    ))
    delivery = os.path.join(scratch, "lines")
    moved.write.parquet(delivery)
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    changes = jobs.publish_review_versions_job(spark, table("reviews"), delivery, whole, keep=2)
    assert [c["version"] for c in changes] == list(range(len(changes))) and len(changes) == 5
    for before, after in zip(changes, changes[1:]):
        assert after["rows"] == before["rows"] - after["removed_rows"] + after["delivered_ids"]
    assert len(os.listdir(os.path.join(whole, "versions"))) == 3  # the first and the last two

    publish, calls = versioned.publish, []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return publish(*args, **kwargs)

    monkeypatch.setattr(monthly_versions.versioned, "publish", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.publish_review_versions_job(spark, table("reviews"), delivery, stopped)
    assert jobs.publish_review_versions_job(spark, table("reviews"), delivery, stopped) == changes
    rows = [sorted(map(repr, versioned.read_current(spark, root).collect())) for root in (whole, stopped)]
    assert rows[0] == rows[1]


def test_last_version_has_the_rows_of_one_merge(spark):
    last = deliveries.publish_review_versions(spark, data_dir("odd")).orderBy("version").collect()[-1]
    assert last.rows == deliveries.upsert_review_delivery(spark, data_dir("odd")).count()


def test_later_versions_do_not_shuffle_the_table(spark, scratch, monkeypatch):
    shuffles, publish = [], versioned.publish

    def watched(df, root, **options):
        shuffles.append(df._jdf.queryExecution().toString().count("Exchange"))
        return publish(df, root, **options)

    monkeypatch.setattr(versioned, "publish", watched)
    clean = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "review_id string, stars int")
    delivered = spark.createDataFrame(
        [("a", 4, "2021-01-05", 1), ("a", 5, "2021-01-09", 1), ("c", 1, "2021-02-01", 1), ("a", 2, "2021-03-01", 1)],
        "review_id string, stars int, received_at string, line_no int",
    ).selectExpr("review_id", "stars", "CAST(received_at AS timestamp_ntz) AS received_at", "'f' AS file_name", "line_no")
    root = os.path.join(scratch, "lifetimes")
    changes = monthly_versions.merge_monthly_deliveries(spark, root, clean, delivered).orderBy("version").collect()
    assert [tuple(r)[2:] for r in changes] == [(0, 0, 0, 3), (1, 1, 2, 2), (1, 0, 0, 3), (1, 1, 1, 3)]
    assert sorted(map(tuple, versioned.read_current(spark, root).collect())) == [("a", 2), ("b", 3), ("c", 1)]
    assert shuffles[1:] == [0, 0, 0]
