"""Each query with an exact SQL statement agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from revlens.plans import businesses, cleaned, deliveries, models, profiles, text
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = {
    "review_null_counts": (profiles.review_null_counts, profiles.REVIEW_NULL_COUNTS_SQL),
    "review_column_profile": (profiles.review_column_profile, profiles.REVIEW_COLUMN_PROFILE_SQL),
    "describe_review_scores": (profiles.describe_review_scores, profiles.DESCRIBE_REVIEW_SCORES_SQL),
    "summarize_review_columns": (profiles.summarize_review_columns, profiles.SUMMARIZE_REVIEW_COLUMNS_SQL),
    "yearly_review_counts": (profiles.yearly_review_counts, profiles.YEARLY_REVIEW_COUNTS_SQL),
    "star_distribution": (profiles.star_distribution, profiles.STAR_DISTRIBUTION_SQL),
    "word_count_histogram": (profiles.word_count_histogram, profiles.WORD_COUNT_HISTOGRAM_SQL),
    "review_length_p99": (profiles.review_length_p99, profiles.REVIEW_LENGTH_P99_SQL),
    "review_text_measures": (profiles.review_text_measures, profiles.REVIEW_TEXT_MEASURES_SQL),
    "drop_duplicate_reviews": (profiles.drop_duplicate_reviews, profiles.DROP_DUPLICATE_REVIEWS_SQL),
    "review_key_audit": (profiles.review_key_audit, profiles.REVIEW_KEY_AUDIT_SQL),
    "quarantine_invalid_reviews": (profiles.quarantine_invalid_reviews, profiles.QUARANTINE_INVALID_REVIEWS_SQL),
    "orphan_reviews": (profiles.orphan_reviews, profiles.ORPHAN_REVIEWS_SQL),
    "clean_reviews": (cleaned.clean_reviews, cleaned.CLEAN_REVIEWS_SQL),
    "user_features": (cleaned.user_features, cleaned.USER_FEATURES_SQL),
    "monthly_business_stats": (cleaned.monthly_business_stats, cleaned.MONTHLY_BUSINESS_STATS_SQL),
    "monthly_lag_features": (cleaned.monthly_lag_features, cleaned.MONTHLY_LAG_FEATURES_SQL),
    "business_month_gap_counts": (cleaned.business_month_gap_counts, cleaned.BUSINESS_MONTH_GAP_COUNTS_SQL),
    "sample_reviews": (cleaned.sample_reviews, cleaned.SAMPLE_REVIEWS_SQL),
    "split_reviews": (cleaned.split_reviews, cleaned.SPLIT_REVIEWS_SQL),
    "preview_cleaned_reviews": (cleaned.preview_cleaned_reviews, cleaned.PREVIEW_CLEANED_REVIEWS_SQL),
    "latest_review_versions": (cleaned.latest_review_versions, cleaned.LATEST_REVIEW_VERSIONS_SQL),
    "city_rating_summary": (cleaned.city_rating_summary, cleaned.CITY_RATING_SUMMARY_SQL),
    "yearly_star_mix": (cleaned.yearly_star_mix, cleaned.YEARLY_STAR_MIX_SQL),
    "business_rating_summary": (cleaned.business_rating_summary, cleaned.BUSINESS_RATING_SUMMARY_SQL),
    "top_reviewed_businesses": (cleaned.top_reviewed_businesses, cleaned.TOP_REVIEWED_BUSINESSES_SQL),
    "prolific_reviewers": (cleaned.prolific_reviewers, cleaned.PROLIFIC_REVIEWERS_SQL),
    "monthly_review_volume": (cleaned.monthly_review_volume, cleaned.MONTHLY_REVIEW_VOLUME_SQL),
    "vote_totals_by_star": (cleaned.vote_totals_by_star, cleaned.VOTE_TOTALS_BY_STAR_SQL),
    "review_length_by_star": (cleaned.review_length_by_star, cleaned.REVIEW_LENGTH_BY_STAR_SQL),
    "category_rating_summary": (cleaned.category_rating_summary, cleaned.CATEGORY_RATING_SUMMARY_SQL),
    "elite_year_ratings": (cleaned.elite_year_ratings, cleaned.ELITE_YEAR_RATINGS_SQL),
    "open_status_ratings": (cleaned.open_status_ratings, cleaned.OPEN_STATUS_RATINGS_SQL),
    "price_range_ratings": (cleaned.price_range_ratings, cleaned.PRICE_RANGE_RATINGS_SQL),
    "opening_days_ratings": (cleaned.opening_days_ratings, cleaned.OPENING_DAYS_RATINGS_SQL),
    "reviewer_tenure_activity": (cleaned.reviewer_tenure_activity, cleaned.REVIEWER_TENURE_ACTIVITY_SQL),
    "wifi_ratings": (cleaned.wifi_ratings, cleaned.WIFI_RATINGS_SQL),
    "business_review_growth": (cleaned.business_review_growth, cleaned.BUSINESS_REVIEW_GROWTH_SQL),
    "sort_cleaned_reviews": (cleaned.sort_cleaned_reviews, cleaned.SORT_CLEANED_REVIEWS_SQL),
    "enrich_reviews": (cleaned.enrich_reviews, cleaned.ENRICH_REVIEWS_SQL),
    "reviewer_rating_drift": (cleaned.reviewer_rating_drift, cleaned.REVIEWER_RATING_DRIFT_SQL),
    "clean_businesses": (businesses.clean_businesses, businesses.CLEAN_BUSINESSES_SQL),
    "outdoor_seating_ratings": (businesses.outdoor_seating_ratings, businesses.OUTDOOR_SEATING_RATINGS_SQL),
    "nearby_competitors": (businesses.nearby_competitors, businesses.NEARBY_COMPETITORS_SQL),
    "url_labels": (businesses.url_labels, businesses.URL_LABELS_SQL),
    "review_history_features": (cleaned.review_history_features, cleaned.REVIEW_HISTORY_FEATURES_SQL),
    "rating_turning_points": (cleaned.rating_turning_points, cleaned.RATING_TURNING_POINTS_SQL),
    "business_highlights": (text.business_highlights, text.BUSINESS_HIGHLIGHTS_SQL),
    "tokenize_reviews": (text.tokenize_reviews, text.TOKENIZE_REVIEWS_SQL),
    "review_vocabulary": (text.review_vocabulary, text.REVIEW_VOCABULARY_SQL),
    "review_term_counts": (text.review_term_counts, text.REVIEW_TERM_COUNTS_SQL),
    "review_tfidf": (text.review_tfidf, text.REVIEW_TFIDF_SQL),
    "star_label_index": (text.star_label_index, text.STAR_LABEL_INDEX_SQL),
    "top_terms_per_star": (text.top_terms_per_star, text.TOP_TERMS_PER_STAR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    query, sql = CASES[name]
    path = data_dir(folder)
    got = query(spark, path)
    columns, want = rows_of_duck(duck(path), sql)
    assert got.columns == list(columns)
    assert_same_rows(rows_of_spark(got), want)


DELIVERY_CASES = {
    "ingest_review_files": (deliveries.ingest_review_files, deliveries.INGEST_REVIEW_FILES_SQL),
    "parse_review_lines": (deliveries.parse_review_lines, deliveries.PARSE_REVIEW_LINES_SQL),
    "clean_review_lines": (deliveries.clean_review_lines, deliveries.CLEAN_REVIEW_LINES_SQL),
    "upsert_review_delivery": (deliveries.upsert_review_delivery, deliveries.UPSERT_REVIEW_DELIVERY_SQL),
    "stream_late_lines": (deliveries.stream_late_lines, deliveries.STREAM_LATE_LINES_SQL),
    "majority_class_accuracy": (models.majority_class_accuracy, models.MAJORITY_CLASS_ACCURACY_SQL),
    "naive_forecast_rmse": (models.naive_forecast_rmse, models.NAIVE_FORECAST_RMSE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DELIVERY_CASES))
def test_delivery_query_matches_sql(spark, name, folder):
    query, sql = DELIVERY_CASES[name]
    path = data_dir(folder)
    got = query(spark, path)
    columns, want = rows_of_duck(duck(path), sql)
    assert got.columns == list(columns)
    assert_same_rows(rows_of_spark(got), want)
