"""Decision trees over sparse weights, against MLlib's own."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from narrata.operators.trees import save_decision_tree


def documents(spark, n: int, terms: int, per_document: int):
    """Made-up documents whose class depends on two of their terms."""
    rng, rows = np.random.default_rng(7), []
    for _ in range(n):
        held = {int(t): float(w) for t, w in zip(rng.integers(0, terms, per_document), rng.integers(1, 60, per_document))}
        held |= {t: float(rng.integers(1, 60)) for t in (1, 2) if rng.random() < 0.6}
        label = (held.get(1, 0) > 20) + 2 * (held.get(2, 0) > 35) if rng.random() < 0.9 else rng.integers(0, 4)
        rows.append((Vectors.sparse(terms, held), float(label)))
    return spark.createDataFrame(rows, ["tfidf", "label"]).repartition(3)


def estimator(depth: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="tfidf", labelCol="label", maxDepth=depth, maxBins=32, impurity="gini", seed=42)


@pytest.mark.parametrize("n, task_documents", [(20, 1000), (400, 1000), (400, 60), (400, 0)])
def test_same_nodes_as_mllib(spark, scratch, n, task_documents):
    docs = documents(spark, n, 30, 6)
    save_decision_tree(estimator(6), docs, f"{scratch}/sparse", 4, task_documents)
    estimator(6).fit(docs).write().save(f"{scratch}/dense")
    sparse, dense = (spark.read.parquet(f"{scratch}/{kind}/data").orderBy("id").collect() for kind in ("sparse", "dense"))
    assert len(dense) > 3
    assert sparse == dense


def test_documents_without_terms(spark, scratch):
    docs = spark.createDataFrame([(Vectors.sparse(5, {}), label) for label in (0.0, 1.0, 1.0)], ["tfidf", "label"])
    save_decision_tree(estimator(3), docs, f"{scratch}/tree", 2)
    model = DecisionTreeClassificationModel.load(f"{scratch}/tree")
    assert (model.numNodes, model.numClasses, model.predict(Vectors.sparse(5, {}))) == (1, 2, 1.0)


def test_memory_does_not_grow_with_the_vocabulary(spark, scratch):
    """With a number for each document and term, these would take over 12 GB."""
    docs = documents(spark, 12_000, 262_144, 5)
    save_decision_tree(estimator(4), docs, f"{scratch}/tree", 4)
    model = DecisionTreeClassificationModel.load(f"{scratch}/tree")
    assert model.numFeatures == 262_144
    assert [model.predict(Vectors.sparse(262_144, held)) for held in ({}, {1: 50.0}, {2: 50.0}, {1: 50.0, 2: 50.0})] == [0, 1, 2, 3]
