"""Star-rating prediction from review text: TF-IDF features and a random forest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IDF, CountVectorizerModel, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN
from revlens.ml.metrics import accuracy
from revlens.operators.sampling import sample_rows, split_column
from revlens.operators.text_features import fit_vocabulary, star_label_index
from revlens.sources.tables import reusable

#: Candidates of the tuned classifier, in order.
GRID = tuple({"vocab_size": terms, "num_trees": trees} for terms in (1000, 2000) for trees in (20, 50))


class OrderedVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Fits a ``CountVectorizerModel`` whose vocabulary has a fixed order.

    Among terms in at least ``minDF`` rows, keeps the ``vocabSize`` with the
    highest total count, ties by term, so the fitted model does not depend on
    partitioning. The result is a stock MLlib model, so saved pipelines hold
    only built-in stages. The vocabulary is at most ``vocabSize`` terms, the
    only thing collected to the driver. When no term qualifies, the model
    has one term that never occurs, so text carries no signal.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size", TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "minimum rows containing a term", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "filtered", outputCol: str = "rawFeatures",
                 vocabSize: int = 1000, minDF: int = 5):
        super().__init__()
        self._setDefault(vocabSize=1000, minDF=5)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        vocab = fit_vocabulary(
            dataset, self.getInputCol(), self.getOrDefault(self.vocabSize), self.getOrDefault(self.minDF)
        )
        terms = [r.term for r in vocab.orderBy("term_index").select("term").collect()]
        if not terms:
            # No term is frequent enough: keep one term that never occurs (tokens are
            # never empty), so every vector is zero and the model predicts the majority.
            terms = [""]
        return CountVectorizerModel.from_vocabulary(terms, inputCol=self.getInputCol(), outputCol=self.getOutputCol())


def rating_pipeline(vocab_size: int = 1000, min_df: int = 5, num_trees: int = 20, max_depth: int = 5,
                    seed: int = 42) -> Pipeline:
    """Tokens, stop words, ordered vocabulary, IDF, frequency-ranked labels, forest.

    Unseen star values at scoring time get an extra label instead of failing.
    """
    return Pipeline(
        stages=[
            # Matching the words is several times faster than splitting at every other character.
            RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True,
                           minTokenLength=1),
            StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=list(ENGLISH_STOP_WORDS)),
            OrderedVocabulary(inputCol="filtered", outputCol="rawFeatures", vocabSize=vocab_size, minDF=min_df),
            IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=min_df),
            StringIndexer(inputCol="stars", outputCol="label", stringOrderType="frequencyDesc",
                          handleInvalid="keep"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                   maxDepth=max_depth, seed=seed),
        ]
    )


def rating_rows(clean: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Keyed sample of cleaned reviews labelled ``train`` or ``test`` in ``part``."""
    sampled = sample_rows(clean, fraction, seed, ("review_id",))
    return split_column(sampled, (0.8, 0.2), seed, ("review_id",), "split", "part", ("train", "test"))


def star_values(model: PipelineModel) -> list[str]:
    """Star values of the fitted label index, in label order."""
    return list(model.stages[4].labels)


def predictions(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Scored rows with label and prediction indices and the stars they stand for."""
    labels = F.array(*[F.lit(int(v)) for v in star_values(model)])
    scored = model.transform(rows)
    return scored.select(
        *keep,
        F.col("stars").cast("int").alias("stars"),
        "label",
        "prediction",
        F.get(labels, F.col("prediction").cast("int")).alias("predicted_stars"),
    )


def score_candidates(train: DataFrame, grid: Sequence[Mapping[str, int]], seed: int = 42,
                     parallelism: int = 4) -> list[float | None]:
    """Validation accuracy of each candidate, a set of ``rating_pipeline`` parameters.

    A keyed 80% of the train rows fit each candidate and the rest score it; a
    candidate has no accuracy (None) when no row is left to score. Up to
    ``parallelism`` candidates are fitted at once.
    """
    inner = split_column(train, (0.8, 0.2), seed, ("review_id",), "validate", "inner", ("fit", "check"))
    fit_rows, check_rows = (inner.where(F.col("inner") == part) for part in ("fit", "check"))

    def score(params: Mapping[str, int]) -> float | None:
        model = rating_pipeline(seed=seed, **params).fit(fit_rows)
        return accuracy(predictions(model, check_rows), "stars", "predicted_stars")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(score, grid))


@dataclass
class RatingModel:
    """A fitted classifier, the labelled sample rows, and each candidate's validation accuracy with the winner's place."""

    model: PipelineModel
    rows: DataFrame
    scores: list[float | None]
    winner: int = 0

    def predictions(self) -> DataFrame:
        """Predicted stars of the held-out test rows."""
        return predictions(self.model, self.rows.where(F.col("part") == "test"))


def fit_rating_model(clean: DataFrame, fraction: float = 0.05, seed: int = 42,
                     grid: Sequence[Mapping[str, int]] = ({},)) -> RatingModel:
    """Fit on the train rows of the keyed sample.

    ``grid`` lists candidates as ``rating_pipeline`` parameters. With several,
    the most accurate in ``score_candidates`` is fitted, the earlier on a tie;
    a single one is fitted at once.
    """
    rows = reusable(rating_rows(clean, fraction, seed).select("review_id", "text", "stars", "part"))
    train = rows.where(F.col("part") == "train")
    scores = score_candidates(train, grid, seed) if len(grid) > 1 else [None]
    known = [-1.0 if s is None else s for s in scores]
    winner = known.index(max(known))
    return RatingModel(rating_pipeline(seed=seed, **grid[winner]).fit(train), rows, scores, winner)


def majority_baseline(clean: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Accuracy of always predicting the most frequent train star on the test rows.

    The most frequent star (label 0 of the train rows' index) is a scalar
    subquery; everything else is one aggregate over the labelled sample.
    """
    rows = rating_rows(clean, fraction, seed).select("stars", "part")
    train = rows.where(F.col("part") == "train")
    top = star_label_index(train).where(F.col("label") == 0).select("stars").scalar()
    test = F.col("part") == "test"
    out = rows.agg(
        F.count_if(F.col("part") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.count_if(test & (F.col("stars") == top)).alias("hits"),
    )
    return out.select(
        top.cast("int").alias("stars"),
        "train_rows",
        "test_rows",
        F.when(F.col("test_rows") > 0, F.col("hits") / F.col("test_rows")).alias("accuracy"),
    )


def confusion_matrix(predicted: DataFrame) -> DataFrame:
    """Test rows per pair of true and predicted stars."""
    return predicted.groupBy("stars", "predicted_stars").agg(F.count(F.lit(1)).alias("reviews"))
