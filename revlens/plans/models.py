"""Model queries: rating prediction, reviewer segments and rating forecasts.

Each query fits its model on the given tables and returns the result table;
the jobs in ``revlens.jobs`` do the same and also save models and outputs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from revlens.ml import forecast, rating, recommend, segments, topics
from revlens.operators.aggregates import monthly_stats
from revlens.plans import inputs
from revlens.plans.cleaned import CLEAN, LAGGED_CTE, MONTHLY_STATS_CTE, lag_feature_table
from revlens.plans.deliveries import cleaned_delivery
from revlens.plans.sql_fragments import unit_hash
from revlens.sources.tables import new_path, reusable

RATING_FRACTION = 0.05


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stars for the held-out rows of a keyed 5% sample of cleaned reviews."""
    return rating.fit_rating_model(inputs.cleaned_reviews(spark, data_dir), RATING_FRACTION).predictions()


def predict_ratings_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same predictions by the vocabulary size and number of trees that validate best."""
    return rating.fit_rating_model(inputs.cleaned_reviews(spark, data_dir), RATING_FRACTION, grid=rating.GRID).predictions()


def majority_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the most frequent train star, the bar to beat."""
    return rating.majority_baseline(inputs.cleaned_reviews(spark, data_dir), RATING_FRACTION)


MAJORITY_CLASS_ACCURACY_SQL = (CLEAN + """,
sampled AS (
  SELECT stars, CASE WHEN """ + unit_hash("split:42", "coalesce(review_id, '')") + """ < 0.8 THEN 'train' ELSE 'test' END AS part
  FROM clean WHERE """ + unit_hash("sample:42", "coalesce(review_id, '')") + """ < 0.05),
top AS (
  SELECT stars FROM (SELECT stars, count(*) AS n FROM sampled WHERE part = 'train' GROUP BY stars)
  ORDER BY n DESC, CAST(stars AS VARCHAR) ASC LIMIT 1)
SELECT (SELECT stars FROM top) AS stars,
       count(*) FILTER (WHERE part = 'train') AS train_rows,
       count(*) FILTER (WHERE part = 'test') AS test_rows,
       CASE WHEN count(*) FILTER (WHERE part = 'test') > 0
            THEN count(*) FILTER (WHERE part = 'test' AND stars = (SELECT stars FROM top))
                 / count(*) FILTER (WHERE part = 'test') END AS accuracy
FROM sampled""")


def rating_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test reviews per pair of true and predicted stars."""
    return rating.confusion_matrix(predict_ratings(spark, data_dir))


def score_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stars for newly delivered, cleaned review lines.

    The rating model is fitted on the cleaned review table as in
    ``predict_ratings``, saved, and loaded again to score every kept delivery line.
    """
    fitted = rating.fit_rating_model(inputs.cleaned_reviews(spark, data_dir), RATING_FRACTION).model
    path = new_path(spark, "rating-model")
    fitted.write().save(path)
    model = PipelineModel.load(path)
    lines = cleaned_delivery(spark, data_dir)
    return rating.predictions(model, lines, ("file_name", "line_no", "review_id")).select(
        "file_name", "line_no", "review_id", "stars", "prediction", "predicted_stars"
    )


def _segmentation(spark: SparkSession, data_dir: str) -> segments.Segmentation:
    return segments.segment_users(inputs.cleaned_reviews(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural segment of every reviewer, k chosen from 3, 5 and 8."""
    return _segmentation(spark, data_dir).segments()


def segment_k_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation silhouette of each candidate k and the one chosen."""
    return _segmentation(spark, data_dir).report()


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per segment of the chosen segmentation."""
    return segments.segment_sizes(segment_users(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the final segmentation over all users."""
    return segments.segment_silhouette(_segmentation(spark, data_dir))


def forecast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each held-out business-month's rating by a 50-tree forest."""
    return forecast.forecast_ratings(lag_feature_table(spark, data_dir)).predictions


def forecast_ratings_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast with forest size and depth chosen on a validation part."""
    return forecast.forecast_ratings_tuned(lag_feature_table(spark, data_dir)).predictions


def forecast_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each forest size and depth tried by the tuned forecast."""
    return forecast.forecast_ratings_tuned(lag_feature_table(spark, data_dir)).report()


def naive_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of repeating last active month's rating and of the train mean."""
    return forecast.naive_errors(lag_feature_table(spark, data_dir))


NAIVE_FORECAST_RMSE_SQL = (
    CLEAN + MONTHLY_STATS_CTE + LAGGED_CTE + """,
parts AS (
  SELECT *, CASE WHEN """ + unit_hash("split:42", "concat_ws(':', coalesce(business_id, ''), CAST(year AS VARCHAR), CAST(month AS VARCHAR))")
    + """ < 0.8 THEN 'train' ELSE 'test' END AS part
  FROM lagged WHERE lag_avg1 IS NOT NULL AND avg_rating IS NOT NULL)
SELECT count(*) FILTER (WHERE part = 'train') AS train_rows, count(*) FILTER (WHERE part = 'test') AS test_rows,
       sqrt(avg(CASE WHEN part = 'test' THEN pow(lag_avg1 - avg_rating, 2) END)) AS rmse_lag,
       sqrt(avg(CASE WHEN part = 'test' THEN pow((SELECT avg(avg_rating) FROM parts WHERE part = 'train') - avg_rating, 2) END))
         AS rmse_mean
FROM parts"""
)


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business's forecast rating for the month after the latest known one."""
    return forecast.forecast_next_month(monthly_stats(inputs.cleaned_reviews(spark, data_dir))).forecasts


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten open businesses that each reviewer has not rated and would probably like best."""
    rated = reusable(recommend.ratings(inputs.cleaned_reviews(spark, data_dir)))
    return recommend.recommend(recommend.learn_tastes(rated), rated, inputs.businesses(spark, data_dir).where("is_open = 1"))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring themes of review text and their share in each business's reviews."""
    return topics.business_topics(*topics.fit_topics(inputs.cleaned_reviews(spark, data_dir)))
