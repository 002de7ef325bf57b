"""Batch jobs: the named computations plus the writes and model saves around them.

Every job takes its inputs and targets as paths, returns what it reports
(counts, metrics, the chosen parameters) and leaves results in storage.
Writes replace earlier output, so rerunning a stopped job gives the same
result.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.ml import forecast as forecasting
from revlens.ml import rating, recommend, segments, topics
from revlens.ml.metrics import accuracy, rmse
from revlens.operators import quality
from revlens.operators.aggregates import monthly_stats
from revlens.operators.cleaning import clean_reviews
from revlens.operators.businesses import clean_businesses
from revlens.operators.dedup import latest_versions, upsert
from revlens.operators.enrichment import enrich_reviews
from revlens.operators.histories import history_features
from revlens.operators.profiling import explore_tables
from revlens.operators.ranking import numbered_rows
from revlens.operators.text_features import highlights, tokenize
from revlens.operators.windows import lag_features, require_history
from revlens.schema import CLEAN_COLUMNS, REVIEW_COLUMNS, SORTED_COLUMNS
from revlens.sources import versioned
from revlens.sources.json_lines import parse_review_lines, read_json_reviews
from revlens.sources.landing import land_files
from revlens.sources.monthly_versions import merge_monthly_deliveries
from revlens.sources.tables import reusable, write_parquet


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return read_json_reviews(spark, path) if fmt == "json" else spark.read.parquet(path)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing an earlier one."""
    model.write().overwrite().save(path)


def clean_reviews_job(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                      n_files: int = 100, rel_err: float = 0.0, versioned_table: bool = False) -> int:
    """Clean raw reviews and write them as ``n_files`` Parquet files; returns rows written.

    With ``versioned_table`` they become a new version of the table at ``target``, to which
    deliveries can then be merged.
    """
    cleaned = clean_reviews(_read(spark, source, fmt), rel_err=rel_err)
    if versioned_table:
        return spark.read.parquet(versioned.publish(cleaned, target, n_files)).count()
    write_parquet(cleaned, target, n_files)
    return spark.read.parquet(target).count()


def ingest_review_files_job(spark: SparkSession, lines_source: str, target: str, manifest: str) -> dict[str, int]:
    """Land delivered files unchanged under ``target`` and write the per-file manifest; returns its totals."""
    write_parquet(land_files(spark.read.parquet(lines_source), target), manifest)
    totals = spark.read.parquet(manifest).agg(F.count("*").alias("files"), F.sum("lines").alias("lines"))
    return totals.first().asDict()


@dataclass
class ParseReport:
    records: int
    rejected: int


def parse_review_lines_job(spark: SparkSession, lines_source: str, records_target: str,
                           quarantine_target: str) -> ParseReport:
    """Parse delivered lines with the fixed schema; quarantine non-object lines."""
    lines = spark.read.parquet(lines_source)
    records, rejects = parse_review_lines(lines)
    write_parquet(records.select("file_name", "line_no", *REVIEW_COLUMNS), records_target)
    write_parquet(rejects.select("file_name", "line_no", "received_at", "line"), quarantine_target)
    return ParseReport(spark.read.parquet(records_target).count(), spark.read.parquet(quarantine_target).count())


def clean_review_lines_job(spark: SparkSession, lines_source: str, target: str, quarantine_target: str) -> ParseReport:
    """Parse and clean a delivery; write cleaned rows and quarantined lines."""
    lines = spark.read.parquet(lines_source)
    records, rejects = parse_review_lines(lines)
    cleaned = clean_reviews(records.select("file_name", "line_no", *REVIEW_COLUMNS))
    write_parquet(cleaned.select("file_name", "line_no", *CLEAN_COLUMNS), target)
    write_parquet(rejects.select("file_name", "line_no", "received_at", "line"), quarantine_target)
    return ParseReport(spark.read.parquet(target).count(), spark.read.parquet(quarantine_target).count())


def quarantine_invalid_reviews_job(spark: SparkSession, source: str, valid_target: str,
                                   quarantine_target: str) -> dict[str, int]:
    """Write valid and invalid raw reviews apart; return the count per broken rule."""
    valid, invalid = quality.validate(spark.read.parquet(source))
    write_parquet(valid, valid_target)
    write_parquet(invalid, quarantine_target)
    counts = quality.reason_counts(spark.read.parquet(quarantine_target)).collect()
    return {r.reason: r.rows for r in counts}


def orphan_reviews_job(spark: SparkSession, reviews: str, businesses: str, reviewers: str, target: str) -> int:
    """Write reviews with an unknown business or author to a quarantine table."""
    found = quality.orphans(spark.read.parquet(reviews), spark.read.parquet(businesses), spark.read.parquet(reviewers))
    write_parquet(found, target)
    return spark.read.parquet(target).count()


def upsert_review_delivery_job(spark: SparkSession, table_root: str, lines_source: str) -> str:
    """Merge a cleaned delivery into the versioned cleaned table; returns the new version."""
    target = versioned.read_current(spark, table_root)
    records, _ = parse_review_lines(spark.read.parquet(lines_source))
    delivery = clean_reviews(records.select("file_name", "line_no", "received_at", *REVIEW_COLUMNS))
    merged = upsert(target.select(*CLEAN_COLUMNS), delivery, "review_id", ("received_at", "file_name", "line_no"))
    return versioned.publish(merged, table_root)


def predict_ratings_job(spark: SparkSession, cleaned: str, model_path: str, predictions_path: str,
                        fraction: float = 0.05, grid: Sequence[Mapping[str, int]] = ({},)) -> dict:
    """Fit the rating model (the best of ``grid``), save it and write test predictions.

    Returns the test accuracy, the winner's parameters and every candidate's validation accuracy. Give a
    search its own paths, so that it does not replace the fixed classifier's outputs.
    """
    fitted = rating.fit_rating_model(versioned.read_table_or_version(spark, cleaned), fraction, grid=grid)
    save_model(fitted.model, model_path)
    write_parquet(fitted.predictions(), predictions_path)
    return {
        "accuracy": accuracy(spark.read.parquet(predictions_path), "stars", "predicted_stars"),
        "winner": dict(grid[fitted.winner]),
        "candidates": [(dict(params), score) for params, score in zip(grid, fitted.scores)],
    }


def score_review_lines_job(spark: SparkSession, lines_source: str, model_path: str, target: str) -> int:
    """Score a delivery's cleaned lines with a saved rating model."""
    model = PipelineModel.load(model_path)
    records, _ = parse_review_lines(spark.read.parquet(lines_source))
    cleaned = clean_reviews(records.select("file_name", "line_no", *REVIEW_COLUMNS))
    scored = rating.predictions(model, cleaned, ("file_name", "line_no", "review_id"))
    write_parquet(scored, target)
    return spark.read.parquet(target).count()


def segment_users_job(spark: SparkSession, cleaned: str, model_path: str, segments_path: str) -> dict:
    """Choose k, save the winning model, write segments; returns k and every candidate."""
    seg = segments.segment_users(versioned.read_table_or_version(spark, cleaned))
    save_model(seg.model, model_path)
    write_parquet(seg.segments(), segments_path)
    return {"k": seg.k, "candidates": seg.candidates}


def _lagged(spark: SparkSession, cleaned: str) -> DataFrame:
    return require_history(lag_features(monthly_stats(versioned.read_table_or_version(spark, cleaned)))).select(
        "business_id", "year", "month", "avg_rating", "review_count", "lag_avg1", "lag_cnt1"
    )


def forecast_ratings_job(spark: SparkSession, cleaned: str, model_path: str, forecasts_path: str,
                         tuned: bool = False) -> dict:
    """Fit the fixed or tuned forecast, save it, write test forecasts; returns RMSE.

    Give the tuned run its own model and forecast paths so it does not
    replace the fixed forecast's outputs.
    """
    lagged = _lagged(spark, cleaned)
    result = forecasting.forecast_ratings_tuned(lagged) if tuned else forecasting.forecast_ratings(lagged)
    save_model(result.model, model_path)
    write_parquet(result.predictions, forecasts_path)
    written = spark.read.parquet(forecasts_path)
    return {
        "rmse": rmse(written, "avg_rating", "prediction"),
        "winner": result.winner,
        "candidates": result.candidates,
    }


def preview(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a stored table ordered by all its columns."""
    df = versioned.read_table_or_version(spark, path)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def sort_reviews_job(spark: SparkSession, cleaned: str, target: str) -> int:
    """Store the cleaned reviews in numbered order; each file holds one unbroken range of positions."""
    clean = versioned.read_table_or_version(spark, cleaned)
    write_parquet(numbered_rows(clean, SORTED_COLUMNS, SORTED_COLUMNS[:-2]), target)
    return spark.read.parquet(target).count()


def clean_businesses_job(spark: SparkSession, source: str, target: str) -> int:
    """Write the typed business table; returns its rows."""
    write_parquet(clean_businesses(spark.read.parquet(source)), target)
    return spark.read.parquet(target).count()


def enrich_reviews_job(spark: SparkSession, cleaned: str, businesses: str, reviewers: str, target: str,
                       files_per_year: int = 16) -> int:
    """Write the cleaned reviews with their businesses and authors, one folder per year."""
    clean = versioned.read_table_or_version(spark, cleaned)
    wide = enrich_reviews(clean, spark.read.parquet(businesses), spark.read.parquet(reviewers))
    spread = F.pmod(F.xxhash64("review_id", "date"), F.lit(files_per_year))
    wide.repartition("year", spread).write.mode("overwrite").partitionBy("year").parquet(target)
    return spark.read.parquet(target).count()


def publish_review_versions_job(spark: SparkSession, source: str, lines_source: str, table_root: str, keep: int = 3) -> list[dict]:
    """Start the versioned table from raw reviews if there is none, merge deliveries month by month, list all changes."""
    records, _ = parse_review_lines(spark.read.parquet(lines_source))
    delivered = clean_reviews(records.select("file_name", "line_no", "received_at", *REVIEW_COLUMNS))
    changes = merge_monthly_deliveries(spark, table_root, clean_reviews(spark.read.parquet(source)), delivered, keep)
    return [r.asDict() for r in changes.collect()]  # one row per month


def forecast_next_month_job(spark: SparkSession, cleaned: str, model_path: str, forecasts_path: str) -> dict:
    """Forecast the coming month, save the model, write the forecasts; returns the error for the latest known month."""
    monthly = reusable(monthly_stats(versioned.read_table_or_version(spark, cleaned)))
    outlook = forecasting.forecast_next_month(monthly)
    if outlook.model is not None:
        save_model(outlook.model, model_path)
    write_parquet(outlook.forecasts, forecasts_path)
    return {"rows": spark.read.parquet(forecasts_path).count(), "latest_month_rmse": forecasting.latest_month_error(monthly)}


def recommend_businesses_job(spark: SparkSession, cleaned: str, businesses: str, model_path: str, target: str) -> dict:
    """Learn tastes, save the model, write recommendations; returns held-out errors beside those of the mean."""
    rated = reusable(recommend.ratings(versioned.read_table_or_version(spark, cleaned)))
    tastes = recommend.learn_tastes(rated)
    tastes.save(model_path)
    opened = spark.read.parquet(businesses).where("is_open = 1")
    write_parquet(recommend.recommend(tastes, rated, opened), target)
    return recommend.held_out_errors(rated)


def review_history_job(spark: SparkSession, cleaned: str, target: str) -> int:
    """Write what was known of each review's business and author before it; returns the rows."""
    write_parquet(history_features(latest_versions(versioned.read_table_or_version(spark, cleaned))), target)
    return spark.read.parquet(target).count()


def highlights_job(spark: SparkSession, cleaned: str, target: str) -> int:
    """Write the words that set each business's reviews apart; returns the rows."""
    write_parquet(highlights(tokenize(latest_versions(versioned.read_table_or_version(spark, cleaned)))), target)
    return spark.read.parquet(target).count()


def review_topics_job(spark: SparkSession, cleaned: str, model_path: str, target: str, n_topics: int = topics.TOPICS) -> int:
    """Find topics, save the model, write their share in each business's reviews; returns the rows."""
    model, counted = topics.fit_topics(versioned.read_table_or_version(spark, cleaned), n_topics)
    save_model(model, model_path)
    write_parquet(topics.business_topics(model, counted), target)
    return spark.read.parquet(target).count()


def profile_job(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> dict[str, int]:
    """Write every profile of a raw review table under ``target``; returns the rows of each."""
    rows = {}
    for name, table in explore_tables(_read(spark, source, fmt)).items():
        path = posixpath.join(target, name)
        write_parquet(table, path)
        rows[name] = spark.read.parquet(path).count()
    return rows
