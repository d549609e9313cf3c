"""Topic modelling with online variational LDA (Hoffman et al., 2010).

Fits run on a fixed number of partitions, hash-partitioned and sorted by the
document key, so that the fit's mini-batch sampling, and therefore the
topics, do not depend on how the input happened to be laid out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from narrata.operators.tasks import ship_by_value

@dataclass(frozen=True)
class LdaSettings:
    k: int = 5
    max_iter: int = 25
    seed: int = 42
    subsampling_rate: float = 0.05
    learning_decay: float = 0.51
    learning_offset: float = 1024.0
    optimize_doc_concentration: bool = True

    def estimator(self, features_col: str) -> LDA:
        return LDA(
            k=self.k,
            maxIter=self.max_iter,
            seed=self.seed,
            optimizer="online",
            subsamplingRate=self.subsampling_rate,
            learningDecay=self.learning_decay,
            learningOffset=self.learning_offset,
            optimizeDocConcentration=self.optimize_doc_concentration,
            featuresCol=features_col,
            topicDistributionCol="topic_distribution",
        )


def fit_layout(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Fix partitioning and row order before a fit, and keep it in memory or on disk."""
    return df.repartition(partitions, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)


def fit_lda(features: DataFrame, settings: LdaSettings, features_col: str, key: str, partitions: int) -> LocalLDAModel:
    laid_out = fit_layout(features.select(key, features_col), key, partitions)
    try:
        return settings.estimator(features_col).fit(laid_out)
    finally:
        laid_out.unpersist()


def dominant_topic(weights: Column) -> Column:
    """0-based position of the largest weight, the first on ties; 0 for all zeros."""
    return (F.array_position(weights, F.array_max(weights)) - 1).cast("int")


def topic_mixtures(model: LocalLDAModel, features: DataFrame, key: str, features_col: str) -> DataFrame:
    """``(key, topic_weights, topic)`` for every row of ``features``."""
    model = model.copy({model.featuresCol: features_col})
    scored = model.transform(features.select(key, features_col))
    weights = vector_to_array("topic_distribution").alias("topic_weights")
    return scored.select(key, weights).withColumn("topic", dominant_topic(F.col("topic_weights")))


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the logarithm of the gamma function, for positive ``x``."""
    x = np.array(x, np.float64)
    below = np.zeros_like(x)
    for _ in range(8):
        below += 1 / x
        x += 1
    square = 1 / (x * x)
    return np.log(x) - 0.5 / x - square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240))) - below


def log_gamma(x: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(x)


def _document_bounds(alpha: np.ndarray, word_topics):
    """Sums, for each batch, the bounds on its documents' log-likelihoods."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_topics.value
        for batch in batches:
            terms, counts, mixture = (batch.column(name) for name in ("terms", "counts", "mixture"))
            sizes = np.diff(terms.offsets.to_numpy())
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            document = np.repeat(np.arange(len(sizes)), sizes)
            # The weights that inference gives a document's topics sum to those of its terms and alpha.
            total = np.bincount(document, counts, len(sizes)) + alpha.sum()
            gamma = mixture.flatten().to_numpy().reshape(len(sizes), -1) * total[:, None]
            topics = digamma(gamma) - digamma(total)[:, None]
            likelihood = np.full(len(terms), -np.inf)
            for k in range(len(alpha)):
                likelihood = np.logaddexp(likelihood, topics[document, k] + words[terms, k])
            bound = (counts * likelihood).sum() + ((alpha - gamma) * topics).sum() + log_gamma(gamma).sum()
            bound += len(sizes) * (math.lgamma(alpha.sum()) - log_gamma(alpha).sum()) - log_gamma(total).sum()
            yield pa.RecordBatch.from_arrays([pa.array([bound])], ["bound"])

    return run


def log_likelihood(model: LocalLDAModel, features: DataFrame, features_col: str) -> float:
    """Variational lower bound on the log-likelihood of all documents.

    The value of ``LocalLDAModel.logLikelihood``, which weighs the whole
    vocabulary anew for each document; here a document costs only its own terms.
    """
    ship_by_value()
    model = model.copy({model.featuresCol: features_col})
    alpha = model.estimatedDocConcentration().toArray()
    weights = model.topicsMatrix().toArray()
    eta = model.getTopicConcentration() if model.isDefined("topicConcentration") else 1 / len(alpha)
    words = digamma(weights) - digamma(weights.sum(axis=0))

    vector = F.unwrap_udt(features_col)
    places = F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i))
    entries = F.filter(F.arrays_zip(places.alias("term"), vector["values"].alias("count")), lambda e: e["count"] != 0)
    scored = model.transform(features.select(features_col)).select(
        entries.alias("entries"), vector_to_array("topic_distribution").alias("mixture")
    )
    documents = scored.where(F.size("entries") > 0).select(
        F.col("entries.term").alias("terms"), F.col("entries.count").alias("counts"), "mixture"
    )
    shared = features.sparkSession.sparkContext.broadcast(words)
    of_documents = documents.mapInArrow(_document_bounds(alpha, shared), "bound double").agg(F.sum("bound")).first()[0]
    of_topics = ((eta - weights) * words).sum() + log_gamma(weights).sum() - weights.size * math.lgamma(eta)
    of_topics += len(alpha) * math.lgamma(eta * len(weights)) - log_gamma(weights.sum(axis=0)).sum()
    return float((of_documents or 0.0) + of_topics)


def lda_quality(model: LocalLDAModel, features: DataFrame, features_col: str, total_weight: float) -> dict:
    """Variational bound on the log-likelihood and the log-perplexity it implies.

    ``total_weight`` is the sum of all feature values.
    """
    ll = log_likelihood(model, features, features_col)
    return {
        "log_likelihood": ll,
        "total_weight": float(total_weight),
        "log_perplexity": (-ll / total_weight) if total_weight else None,
    }


def topic_terms(model: LocalLDAModel, vocabulary: DataFrame, n: int = 15) -> DataFrame:
    """``(topic, rank, term, weight)``: the ``n`` heaviest terms of every topic.

    ``describeTopics`` returns term distributions normalised to sum to 1.
    """
    described = model.describeTopics(n)
    exploded = described.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"),
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("tw.termIndices").cast("int").alias("term_id"),
        F.col("tw.termWeights").alias("weight"),
    )
    vocab = F.broadcast(vocabulary.select("term_id", "term"))
    return exploded.join(vocab, "term_id").select("topic", "rank", "term", "weight")


def match_topics(shared: list[list[int]]) -> list[int]:
    """For each new topic, the old one it continues: one to one, with the greatest sum of shared documents.

    ``shared[i][j]`` counts the documents of new topic i and old topic j. Of
    equal sums the smallest list wins. Works through sets of used topics, so
    it suits up to about 15 topics.
    """
    k = len(shared)

    @cache
    def best(i: int, used: int) -> tuple[int, list[int]]:
        if i == k:
            return 0, []
        options = []
        for j in range(k):
            if not used >> j & 1:
                total, rest = best(i + 1, used | 1 << j)
                options.append((-total - shared[i][j], [j, *rest]))
        total, chosen = min(options)
        return -total, chosen

    return best(0, 0)[1]
