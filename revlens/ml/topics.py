"""Recurring themes of review text, and how strongly each business's reviews touch them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN
from revlens.ml.rating import OrderedVocabulary
from revlens.sources.tables import reusable

TOPICS = 10


def fit_topics(clean: DataFrame, topics: int = TOPICS, vocab_size: int = 2000, min_df: int = 5, seed: int = 42,
               rounds: int = 50, share: float = 0.05) -> tuple[PipelineModel, DataFrame]:
    """Tokens, stop words, ordered vocabulary, then latent Dirichlet allocation.

    Returns the model and each review's ``business_id`` and term ``counts``. These are
    stored, so that neither the fitting steps nor ``business_topics`` tokenize any text anew. The
    model is fitted online: each of ``rounds`` steps reads a random ``share`` of the
    reviews, and only ``topics`` times ``vocab_size`` numbers reach the driver.
    """
    words = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True,
                           minTokenLength=1),
            StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=list(ENGLISH_STOP_WORDS)),
            OrderedVocabulary(inputCol="filtered", outputCol="counts", vocabSize=vocab_size, minDF=min_df),
        ]
    ).fit(clean)
    counted = reusable(words.transform(clean).select("business_id", "counts"))
    lda = LDA(featuresCol="counts", topicDistributionCol="mixture", k=topics, seed=seed, maxIter=rounds,
              optimizer="online", subsamplingRate=share)
    return PipelineModel([*words.stages, lda.fit(counted)]), counted


def topic_terms(model: PipelineModel, n: int = 10) -> DataFrame:
    """The ``n`` heaviest terms of each topic, heaviest first."""
    vocabulary = F.array(*map(F.lit, model.stages[2].vocabulary))
    described = model.stages[3].describeTopics(n)
    return described.select("topic", F.transform("termIndices", lambda i: F.get(vocabulary, i)).alias("terms"))


def business_topics(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """For each business and topic: the topic's terms and its mean share in the business's reviews.

    ``reviews`` have their ``text`` or, as ``fit_topics`` returns them, their term ``counts``.
    Reviews without a business or without a term of the vocabulary don't count;
    ``reviews`` is the number of those that do. The shares of a business sum to 1.
    """
    scorer = model.stages[3] if "counts" in reviews.columns else model
    mixed = scorer.transform(reviews.where(F.col("business_id").isNotNull()))
    shares = mixed.select("business_id", vector_to_array("mixture").alias("mixture"))
    # A review without known terms has a mixture of zeros. It is left out here, not by a filter
    # on the mixture: Spark would move that below the model and score every review twice.
    known = F.array_max("mixture") > 0
    means = F.array(*[F.avg(F.when(known, F.get("mixture", F.lit(i)))) for i in range(model.stages[3].getK())])
    grouped = shares.groupBy("business_id").agg(F.count_if(known).alias("reviews"), means.alias("shares"))
    each = grouped.where("reviews > 0").select("business_id", "reviews", F.posexplode("shares").alias("topic", "share"))
    return each.join(F.broadcast(topic_terms(model)), "topic").select("business_id", "topic", "terms", "reviews", "share")
