"""Jobs leave the right files behind: landed deliveries, cleaned tables, merges, models."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import deliveries
from revlens.sources import versioned
from tests.conftest import data_dir


def test_land_files_writes_lines_in_order_and_refuses_overwrite(spark, scratch):
    lines_path = os.path.join(data_dir("odd"), "review_lines.parquet")
    target = os.path.join(scratch, "landed")
    table = os.path.join(scratch, "manifest")
    totals = jobs.ingest_review_files_job(spark, lines_path, target, table)
    manifest = {r.file_name: r for r in spark.read.parquet(table).collect()}
    assert totals == {"files": len(manifest), "lines": sum(r.lines for r in manifest.values())}
    lines = spark.read.parquet(lines_path)
    assert sum(r.lines for r in manifest.values()) == lines.count()
    for name, info in manifest.items():
        with open(os.path.join(target, name), encoding="utf-8") as fh:
            content = fh.read().split("\n")[:-1]
        expected = [r.line for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        assert content == expected
        assert sum(len(x) for x in content) == info.chars
    with pytest.raises(FileExistsError):
        jobs.ingest_review_files_job(spark, lines_path, target, table)


def test_clean_job_writes_files_and_reruns_the_same(spark, scratch):
    source = os.path.join(data_dir("sf0.01"), "reviews.parquet")
    target = os.path.join(scratch, "cleaned")
    n = jobs.clean_reviews_job(spark, source, target, n_files=100)
    assert len(glob.glob(os.path.join(target, "*.parquet"))) == 100
    first = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert jobs.clean_reviews_job(spark, source, target, n_files=100) == n
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == first


def test_json_source_drops_broken_lines(spark, scratch):
    path = os.path.join(scratch, "raw.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"review_id": "r1", "stars": 5.0, "text": "Great food", "useful": 1}\n')
        fh.write("{broken\n")
        fh.write('{"review_id": "r2", "stars": 4.0, "text": "ok"}\n')
    target = os.path.join(scratch, "cleaned")
    assert jobs.clean_reviews_job(spark, path, target, fmt="json", n_files=2) == 2


def test_upsert_publishes_atomically_and_is_idempotent(spark, scratch):
    folder = data_dir("sf0.01")
    root = os.path.join(scratch, "table")
    versioned.publish(spark.read.parquet(os.path.join(folder, "reviews.parquet")).limit(0), root)
    cleaned = jobs.clean_reviews(spark.read.parquet(os.path.join(folder, "reviews.parquet")))
    versioned.publish(cleaned, root)
    lines = os.path.join(folder, "review_lines.parquet")
    jobs.upsert_review_delivery_job(spark, root, lines)
    once = sorted(map(tuple, versioned.read_current(spark, root).collect()), key=repr)
    want = sorted(map(tuple, deliveries.upsert_review_delivery(spark, folder).collect()), key=repr)
    assert once == want
    jobs.upsert_review_delivery_job(spark, root, lines)
    assert sorted(map(tuple, versioned.read_current(spark, root).collect()), key=repr) == once


def test_quarantine_job_counts(spark, scratch):
    source = os.path.join(data_dir("odd"), "reviews.parquet")
    counts = jobs.quarantine_invalid_reviews_job(
        spark, source, os.path.join(scratch, "valid"), os.path.join(scratch, "bad")
    )
    valid = spark.read.parquet(os.path.join(scratch, "valid")).count()
    assert valid + sum(counts.values()) == spark.read.parquet(source).count()
    assert set(counts) <= {"missing_stars", "bad_stars", "missing_text", "bad_date", "bad_votes"}


def test_rating_model_saves_and_reloads(spark, scratch):
    source = os.path.join(data_dir("sf0.01"), "reviews.parquet")
    cleaned = os.path.join(scratch, "cleaned")
    jobs.clean_reviews_job(spark, source, cleaned, n_files=4)
    model_path = os.path.join(scratch, "model")
    out = os.path.join(scratch, "predictions")
    acc = jobs.predict_ratings_job(spark, cleaned, model_path, out, fraction=0.2)["accuracy"]
    assert acc is not None and 0 <= acc <= 1
    saved = spark.read.parquet(out)
    reloaded = PipelineModel.load(model_path)
    test_rows = spark.read.parquet(cleaned).join(saved.select("review_id"), "review_id", "left_semi").dropDuplicates()
    again = reloaded.transform(test_rows).select("review_id", "prediction")
    merged = saved.dropDuplicates(["review_id"]).join(again.dropDuplicates(["review_id"]), "review_id")
    assert merged.where(saved.prediction != again.prediction).count() == 0
    scored = jobs.score_review_lines_job(
        spark, os.path.join(data_dir("sf0.01"), "review_lines.parquet"), model_path, os.path.join(scratch, "scored")
    )
    assert scored == deliveries.clean_review_lines(spark, data_dir("sf0.01")).count()


def test_segment_and_forecast_jobs_write_apart(spark, scratch):
    source = os.path.join(data_dir("sf0.01"), "reviews.parquet")
    cleaned = os.path.join(scratch, "cleaned")
    jobs.clean_reviews_job(spark, source, cleaned, n_files=4)
    seg = jobs.segment_users_job(spark, cleaned, os.path.join(scratch, "seg_model"), os.path.join(scratch, "segments"))
    assert seg["k"] in (3, 5, 8) and len(seg["candidates"]) == 3
    segments = spark.read.parquet(os.path.join(scratch, "segments"))
    assert segments.select("segment").distinct().count() <= seg["k"]
    assert PipelineModel.load(os.path.join(scratch, "seg_model")).stages[-1].getK() == seg["k"]
    fixed = jobs.forecast_ratings_job(spark, cleaned, os.path.join(scratch, "fc_model"), os.path.join(scratch, "fc"))
    tuned = jobs.forecast_ratings_job(
        spark, cleaned, os.path.join(scratch, "fc_tuned_model"), os.path.join(scratch, "fc_tuned"), tuned=True
    )
    assert fixed["rmse"] is not None and tuned["rmse"] is not None
    assert len(tuned["candidates"]) == 4 and tuned["winner"] in [(t, d) for t, d, _ in tuned["candidates"]]
    a = spark.read.parquet(os.path.join(scratch, "fc")).select("business_id", "year", "month")
    b = spark.read.parquet(os.path.join(scratch, "fc_tuned")).select("business_id", "year", "month")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parse_and_orphan_jobs(spark, scratch):
    folder = data_dir("odd")
    report = jobs.parse_review_lines_job(
        spark, os.path.join(folder, "review_lines.parquet"), os.path.join(scratch, "records"), os.path.join(scratch, "rejects")
    )
    total = spark.read.parquet(os.path.join(folder, "review_lines.parquet")).count()
    assert report.records + report.rejected == total and report.rejected >= 1
    n = jobs.orphan_reviews_job(
        spark,
        os.path.join(folder, "reviews.parquet"),
        os.path.join(folder, "businesses.parquet"),
        os.path.join(folder, "reviewers.parquet"),
        os.path.join(scratch, "orphans"),
    )
    assert n == spark.read.parquet(os.path.join(scratch, "orphans")).count() and n > 0


def test_command_line_clean(scratch):
    import subprocess
    import sys

    target = os.path.join(scratch, "cli_cleaned")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    out = subprocess.run(
        [sys.executable, "-m", "revlens", "clean", "--source", os.path.join(data_dir("sf0.001"), "reviews.parquet"),
         "--target", target, "--files", "3"],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert len(glob.glob(os.path.join(target, "*.parquet"))) == 3
