"""Classifiers that predict a document's topic from its TF-IDF vector."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.functions.hashing import split_side

MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest"]


def estimators(features_col: str = "tfidf", label_col: str = "label") -> dict:
    """The three classifiers: logistic regression, a deep tree and a shallow forest."""
    common = {"featuresCol": features_col, "labelCol": label_col}
    return {
        "logistic_regression": LogisticRegression(
            maxIter=10, regParam=0.0, standardization=True, fitIntercept=True, family="multinomial", **common
        ),
        "decision_tree": DecisionTreeClassifier(maxDepth=20, maxBins=32, impurity="gini", seed=42, **common),
        "random_forest": RandomForestClassifier(numTrees=50, maxDepth=5, seed=42, **common),
    }


def with_split(df: DataFrame, key: str = "complaint_id", seed: int = 42, train_percent: int = 70) -> DataFrame:
    return df.withColumn("side", split_side(F.col(key), seed, train_percent))
