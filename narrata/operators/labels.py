"""Classifiers that give documents a text label, such as a product or a theme.

Labels are numbered by code point and fits run on a fixed layout, so neither
the order of rows nor that of labels has a say in the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.operators.classify import estimators
from narrata.operators.topics import fit_layout

# The model holds one weight per term and label in memory, so it can't be fitted on free text.
MAX_LABELS = 1_000


@dataclass
class LabelModel:
    """A logistic regression and the labels that its classes stand for."""

    labels: list[str]
    model: LogisticRegressionModel

    def predict(self, docs: DataFrame, label_col: str) -> DataFrame:
        """``docs`` without ``tfidf``, with the likeliest label and the model's probability of it."""
        kept = [c for c in docs.columns if c != "tfidf"]
        return self.model.transform(docs).select(
            *kept,
            F.element_at(F.lit(self.labels), F.col("prediction").cast("int") + 1).alias(label_col),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )


def fit_labels(docs: DataFrame, label_col: str, key: str, partitions: int) -> LabelModel | None:
    """Fit the labels of ``docs`` on their ``tfidf`` vectors; None if no document has a label."""
    labelled = docs.where(F.col(label_col).isNotNull())
    labels = sorted(r[0] for r in labelled.select(label_col).distinct().limit(MAX_LABELS + 1).collect())
    if len(labels) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values")
    if not labels:
        return None
    number = (F.array_position(F.lit(labels), F.col(label_col)) - 1).cast("double")
    laid_out = fit_layout(labelled.select(key, "tfidf", number.alias("label")), key, partitions)
    try:
        return LabelModel(labels, estimators()["logistic_regression"].fit(laid_out))
    finally:
        laid_out.unpersist()
