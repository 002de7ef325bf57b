"""Every named query returns its documented columns and Spark types."""

from __future__ import annotations

import pytest

from revlens.plans import cleaned, deliveries, models, profiles, text
from tests.conftest import data_dir

SCHEMAS = {
    "wifi_ratings": (cleaned.wifi_ratings, "wifi string, businesses bigint, reviews bigint, avg_stars double"),
    "business_review_growth": (cleaned.business_review_growth, "business_id string, year int, reviews bigint, prev_year_reviews bigint, change bigint"),
    "price_range_ratings": (cleaned.price_range_ratings, "price_range string, businesses bigint, reviews bigint, avg_stars double"),
    "opening_days_ratings": (cleaned.opening_days_ratings, "open_days int, businesses bigint, reviews bigint, avg_stars double"),
    "reviewer_tenure_activity": (cleaned.reviewer_tenure_activity, "tenure_years int, reviewers bigint, reviews bigint, avg_stars double"),
    "user_features": (cleaned.user_features, "user_id string, review_count bigint, avg_rating_given double, avg_review_length double"),
    "monthly_business_stats": (cleaned.monthly_business_stats, "business_id string, year int, month int, avg_rating double, review_count bigint"),
    "monthly_lag_features": (cleaned.monthly_lag_features, "business_id string, year int, month int, avg_rating double, review_count bigint, lag_avg1 double, lag_cnt1 bigint"),
    "sample_reviews": (cleaned.sample_reviews, "review_id string, user_id string, business_id string, stars int, useful int, funny int, cool int, text string, date string, review_length double"),
    "split_reviews": (cleaned.split_reviews, "review_id string, part string"),
    "tokenize_reviews": (text.tokenize_reviews, "review_id string, words array<string>, filtered array<string>"),
    "review_vocabulary": (text.review_vocabulary, "term string, term_index int, count bigint, doc_freq bigint"),
    "review_term_counts": (text.review_term_counts, "review_id string, term string, count bigint"),
    "review_tfidf": (text.review_tfidf, "review_id string, term string, weight double"),
    "star_label_index": (text.star_label_index, "stars int, reviews bigint, label double"),
    "ingest_review_files": (deliveries.ingest_review_files, "file_name string, received_at timestamp_ntz, lines bigint, chars bigint"),
    "parse_review_lines": (deliveries.parse_review_lines, "file_name string, line_no bigint, review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, cool bigint, text string, date string"),
    "clean_reviews": (cleaned.clean_reviews, "review_id string, user_id string, business_id string, stars int, useful int, funny int, cool int, text string, date string, review_length double"),
    "clean_review_lines": (deliveries.clean_review_lines, "file_name string, line_no bigint, review_id string, user_id string, business_id string, stars int, useful int, funny int, cool int, text string, date string, review_length double"),
    "predict_ratings": (models.predict_ratings, "review_id string, stars int, label double, prediction double, predicted_stars int"),
    "segment_users": (models.segment_users, "user_id string, segment int"),
    "forecast_ratings": (models.forecast_ratings, "business_id string, year int, month int, prediction double, avg_rating double"),
    "forecast_ratings_tuned": (models.forecast_ratings_tuned, "business_id string, year int, month int, prediction double, avg_rating double"),
    "preview_cleaned_reviews": (cleaned.preview_cleaned_reviews, "review_id string, user_id string, business_id string, stars int, useful int, funny int, cool int, text string, date string, review_length double"),
    "segment_k_selection": (models.segment_k_selection, "k int, silhouette double, is_best boolean"),
    "segment_sizes": (models.segment_sizes, "segment int, users bigint"),
    "segment_silhouette": (models.segment_silhouette, "users bigint, segments int, silhouette double"),
    "majority_class_accuracy": (models.majority_class_accuracy, "stars int, train_rows bigint, test_rows bigint, accuracy double"),
    "naive_forecast_rmse": (models.naive_forecast_rmse, "train_rows bigint, test_rows bigint, rmse_lag double, rmse_mean double"),
    "clean_reviews_sketch_cap": (cleaned.clean_reviews_sketch_cap, "review_id string, user_id string, business_id string, stars int, useful int, funny int, cool int, text string, date string, review_length double"),
    "rating_confusion_matrix": (models.rating_confusion_matrix, "stars int, predicted_stars int, reviews bigint"),
    "score_review_lines": (models.score_review_lines, "file_name string, line_no bigint, review_id string, stars int, prediction double, predicted_stars int"),
    "review_null_counts": (profiles.review_null_counts, "column_name string, nulls bigint"),
    "review_column_profile": (profiles.review_column_profile, "position int, column_name string, data_type string, non_null bigint, total_rows bigint"),
    "describe_review_scores": (profiles.describe_review_scores, "column_name string, n bigint, mean double, stddev double, min double, max double"),
    "summarize_review_columns": (profiles.summarize_review_columns, "column_name string, n bigint, mean double, stddev double, min double, q25 double, q50 double, q75 double, max double"),
    "yearly_review_counts": (profiles.yearly_review_counts, "year int, reviews bigint"),
    "star_distribution": (profiles.star_distribution, "stars double, reviews bigint"),
    "word_count_histogram": (profiles.word_count_histogram, "bin int, lo double, hi double, reviews bigint"),
    "review_length_p99": (profiles.review_length_p99, "rows bigint, p99 double"),
    "review_length_p99_approx": (profiles.review_length_p99_approx, "rows bigint, p99_approx double"),
    "review_text_measures": (profiles.review_text_measures, "review_id string, review_length int, word_count int, year int, month int"),
    "drop_duplicate_reviews": (profiles.drop_duplicate_reviews, "review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, cool bigint, text string, date string"),
    "latest_review_versions": (cleaned.latest_review_versions, "review_id string, user_id string, business_id string, stars int, useful int, funny int, cool int, text string, date string, review_length double"),
    "orphan_reviews": (profiles.orphan_reviews, "review_id string, user_id string, business_id string, missing_business boolean, missing_user boolean"),
    "quarantine_invalid_reviews": (profiles.quarantine_invalid_reviews, "review_id string, reason string"),
    "upsert_review_delivery": (deliveries.upsert_review_delivery, "review_id string, user_id string, business_id string, stars int, useful int, funny int, cool int, text string, date string, review_length double"),
    "city_rating_summary": (cleaned.city_rating_summary, "city_key string, businesses bigint, reviews bigint, avg_stars double"),
    "stream_late_lines": (deliveries.stream_late_lines, "file_name string, line_no bigint, event_time timestamp_ntz, watermark timestamp_ntz"),
    "approx_distinct_reviewers_per_business": (cleaned.approx_distinct_reviewers_per_business, "business_id string, reviews bigint, reviewers_est bigint"),
    "approx_vote_quantiles": (cleaned.approx_vote_quantiles, "column_name string, q double, rows bigint, value double"),
    "approx_top_terms": (text.approx_top_terms, "term string, est_count bigint"),
    "yearly_star_mix": (cleaned.yearly_star_mix, "year int, stars int, reviews bigint, share double"),
    "top_terms_per_star": (text.top_terms_per_star, "stars int, term_rank int, term string, count bigint"),
    "business_rating_summary": (cleaned.business_rating_summary, "business_id string, reviews bigint, avg_stars double, stddev_stars double, first_day date, last_day date"),
    "top_reviewed_businesses": (cleaned.top_reviewed_businesses, "business_rank int, business_id string, name string, city string, reviews bigint, share double"),
    "prolific_reviewers": (cleaned.prolific_reviewers, "reviewer_rank int, user_id string, name string, fans bigint, reviews bigint, avg_stars double"),
    "monthly_review_volume": (cleaned.monthly_review_volume, "year int, month int, reviews bigint, avg_stars double, businesses bigint"),
    "business_month_gap_counts": (cleaned.business_month_gap_counts, "gap_months int, business_months bigint"),
    "vote_totals_by_star": (cleaned.vote_totals_by_star, "stars int, reviews bigint, useful bigint, funny bigint, cool bigint"),
    "review_length_by_star": (cleaned.review_length_by_star, "stars int, reviews bigint, avg_length double, p50 double, p90 double"),
    "review_key_audit": (profiles.review_key_audit, "review_id string, copies bigint, versions bigint"),
    "category_rating_summary": (cleaned.category_rating_summary, "category string, businesses bigint, reviews bigint, avg_stars double"),
    "elite_year_ratings": (cleaned.elite_year_ratings, "elite_year boolean, reviewers bigint, reviews bigint, avg_stars double"),
    "open_status_ratings": (cleaned.open_status_ratings, "is_open bigint, businesses bigint, reviews bigint, avg_stars double"),
    "forecast_tuning_report": (models.forecast_tuning_report, "num_trees int, max_depth int, validation_rmse double, is_best boolean"),
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_schema(spark, name):
    query, schema = SCHEMAS[name]
    df = query(spark, data_dir("sf0.001"))
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == schema
