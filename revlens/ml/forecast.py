"""Monthly business rating forecasts from the previous active month."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.hashing import unit_hash
from revlens.ml.metrics import rmse
from revlens.operators.windows import lag_features
from revlens.sources.tables import reusable

FEATURES = ("lag_avg1", "lag_cnt1", "year", "month")
KEY = ("business_id", "year", "month")
# Candidates of the tuned forecast, in order: (trees, depth).
GRID = ((50, 5), (50, 10), (100, 5), (100, 10))


def forecast_pipeline(num_trees: int = 50, max_depth: int = 5, seed: int = 42, memory_mb: int = 1024) -> Pipeline:
    """Lag features assembled in order, then a variance-split regression forest.

    ``memory_mb`` bounds the statistics gathered per pass over the data; a
    larger value splits more tree nodes per pass (fewer jobs), with the same trees.
    """
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol="avg_rating", numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed, maxMemoryInMB=memory_mb),
        ]
    )


def split_months(lagged: DataFrame, seed: int = 42, salt: str = "split", ratio: float = 0.8) -> DataFrame:
    """Label business-months ``train``/``test`` by ``u('salt:seed:business:year:month')``."""
    u = unit_hash(salt, seed, *KEY)
    return lagged.withColumn("part", F.when(u < F.lit(ratio), F.lit("train")).otherwise(F.lit("test")))


def rated_months(lagged: DataFrame) -> DataFrame:
    """Business-months with a rating, after a month with one; the others can't be learned from or scored."""
    return lagged.where(F.col("avg_rating").isNotNull() & F.col("lag_avg1").isNotNull())


def _forecasts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(*KEY, "prediction", "avg_rating")


@dataclass
class Forecast:
    """The chosen forest size and depth, every candidate's score, and the split rows."""

    rows: DataFrame
    candidates: list[tuple[int, int, float | None]]
    winner: tuple[int, int]
    seed: int = 42

    @cached_property
    def model(self) -> PipelineModel:
        """The winner fitted on all train rows."""
        return forecast_pipeline(*self.winner, self.seed).fit(self.rows.where(F.col("part") == "train"))

    @cached_property
    def predictions(self) -> DataFrame:
        """Forecasts of the test rows."""
        return _forecasts(self.model, self.rows.where(F.col("part") == "test"))

    def report(self) -> DataFrame:
        """One row per candidate with its validation RMSE and whether it won."""
        spark = self.rows.sparkSession
        rows = [(t, d, r, (t, d) == self.winner) for t, d, r in self.candidates]
        return spark.createDataFrame(rows, "num_trees int, max_depth int, validation_rmse double, is_best boolean")


def forecast_ratings(lagged: DataFrame, num_trees: int = 50, max_depth: int = 5, seed: int = 42) -> Forecast:
    """Fit one forest on train business-months and predict the test ones.

    A backtest over observed months: the previous active month may lie any
    number of months back, the split is random by key, and no future month is
    produced.
    """
    rows = reusable(split_months(rated_months(lagged), seed))
    return Forecast(rows, [], (num_trees, max_depth), seed)


def forecast_ratings_tuned(lagged: DataFrame, grid: Sequence[tuple[int, int]] = GRID, seed: int = 42,
                           parallelism: int = 4) -> Forecast:
    """Choose trees and depth on a keyed validation part of the train rows.

    Train rows with ``u('validate:seed:key') < 0.8`` fit each candidate and
    the rest score it by RMSE; the lowest wins, the earlier on a tie. Up to
    ``parallelism`` candidates are fitted at once. The winner is refitted on
    all train rows and predicts the test rows.
    """
    rows = reusable(split_months(rated_months(lagged), seed))
    train = rows.where(F.col("part") == "train")
    inner = split_months(train.drop("part"), seed, "validate")
    fit_rows = inner.where(F.col("part") == "train").persist()
    check_rows = inner.where(F.col("part") == "test").persist()

    def score(params: tuple[int, int]) -> tuple[int, int, float | None]:
        trees, depth = params
        model = forecast_pipeline(trees, depth, seed).fit(fit_rows)
        return trees, depth, rmse(_forecasts(model, check_rows), "avg_rating", "prediction")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scored = list(pool.map(score, grid))
    ranked = [(i, c) for i, c in enumerate(scored) if c[2] is not None]
    best = min(ranked, key=lambda ic: (ic[1][2], ic[0]))[1] if ranked else scored[0]
    fit_rows.unpersist()
    check_rows.unpersist()
    return Forecast(rows, scored, (best[0], best[1]), seed)


def naive_errors(lagged: DataFrame, seed: int = 42) -> DataFrame:
    """Test RMSE of repeating the lag month and of predicting the train mean."""
    rows = split_months(rated_months(lagged), seed)
    mean = rows.where(F.col("part") == "train").agg(F.avg("avg_rating")).scalar()
    test = F.col("part") == "test"
    out = rows.agg(
        F.count_if(F.col("part") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.sqrt(F.avg(F.when(test, F.pow(F.col("lag_avg1") - F.col("avg_rating"), 2)))).alias("rmse_lag"),
        F.sqrt(F.avg(F.when(test, F.pow(mean - F.col("avg_rating"), 2)))).alias("rmse_mean"),
    )
    return out


@dataclass
class Outlook:
    """Forecasts for the month after the latest known one, and the model that made them (none without history)."""

    model: PipelineModel | None
    forecasts: DataFrame


def _month_number(year: str = "year", month: str = "month") -> F.Column:
    return F.col(year) * 12 + F.col(month) - 1


def forecast_next_month(monthly: DataFrame, num_trees: int = 50, max_depth: int = 5, seed: int = 42) -> Outlook:
    """Forecast every business's rating for the calendar month after the latest one in ``monthly``.

    The forest learns from all business-months with a rating that follow one with a
    rating. Each business, even one with a single month, then gets a new
    row: the coming month, with the rating and count of its own latest rated month, however old.
    """
    known = reusable(monthly.where("year is not null and month is not null and avg_rating is not null"))
    history = reusable(rated_months(lag_features(monthly)).select("avg_rating", *FEATURES))
    latest = F.max(F.struct(_month_number().alias("at"), "avg_rating", "review_count")).alias("last")
    coming = known.agg(F.max(_month_number()) + 1).scalar()
    rows = known.groupBy("business_id").agg(latest).select(
        "business_id", F.floor(coming / 12).cast("int").alias("year"), (coming % 12 + 1).cast("int").alias("month"),
        F.col("last.avg_rating").alias("lag_avg1"), F.col("last.review_count").alias("lag_cnt1"),
    )
    if history.isEmpty():
        return Outlook(None, rows.withColumn("prediction", F.lit(None).cast("double")).limit(0))
    model = forecast_pipeline(num_trees, max_depth, seed).fit(history)
    return Outlook(model, model.transform(rows).select("business_id", "year", "month", "lag_avg1", "lag_cnt1", "prediction"))


def latest_month_error(monthly: DataFrame, num_trees: int = 50, max_depth: int = 5, seed: int = 42) -> float | None:
    """RMSE of forecasting the latest rated month from all months before it; None if no business can be compared."""
    known = monthly.where("year is not null and month is not null and avg_rating is not null")
    at = known.agg(F.max(_month_number())).first()[0]
    outlook = forecast_next_month(monthly.where(_month_number() < F.lit(at)), num_trees, max_depth, seed)
    actual = known.where(_month_number() == F.lit(at)).select("business_id", "avg_rating")
    if outlook.model is None:
        return None
    # The months before may end long before the latest; it is still the latest that is judged.
    rows = outlook.forecasts.drop("prediction").withColumns({"year": F.lit(at // 12), "month": F.lit(at % 12 + 1)})
    judged = outlook.model.transform(rows).withColumnRenamed("business_id", "forecast_id")
    both = judged.join(actual, F.col("forecast_id").eqNullSafe(F.col("business_id")))
    return rmse(both, "avg_rating", "prediction")
