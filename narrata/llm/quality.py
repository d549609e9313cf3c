"""Text quality by support vectors on Naive Bayes features.

Features are the byte pairs and triples that a text holds. Each is scaled by
the log ratio of its frequency in good and in bad texts, and a linear model
with hinge loss is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.slices import raw_bytes, text_slices

# Pairs have a feature each, triples share as many by their hash.
PAIRS = 1 << 16
FEATURES = 2 * PAIRS
# Labelled texts that a model is fitted on, at most.
SAMPLE_ROWS = 8_000
EPOCHS = 12
# Upper bound of a text's weight in the fit.
COST = 1.0
# Score from which a text counts as good.
ACCEPTED = 0.7


def indicators(data: np.ndarray) -> np.ndarray:
    """The features that a text's bytes have, each once."""
    present = np.zeros(FEATURES, bool)
    wide = data.astype(np.uint32)
    present[wide[:-1] << 8 | wide[1:]] = True
    triples = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)
    present[PAIRS + (triples >> np.uint32(16))] = True
    return np.flatnonzero(present)


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's share among the features of good and of bad texts."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(texts, good.astype(int), strict=True):
        counts[label, features] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(texts: list[np.ndarray], values: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the linear hinge-loss model, by dual coordinate descent.

    Each step solves for one text's dual variable exactly. Texts have unit
    length, so that long ones don't weigh more; rarer classes cost more.
    """
    weights = np.zeros(FEATURES)
    duals = np.zeros(len(texts))
    signs = np.where(good, 1.0, -1.0)
    cost = COST * len(texts) / (2 * np.where(good, good.sum(), (~good).sum()))
    lengths = np.array([np.sqrt((values[f] ** 2).sum()) or 1.0 for f in texts])
    random = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            features = texts[i]
            row = values[features] / lengths[i]
            slope = signs[i] * (row @ weights[features]) - 1
            changed = min(max(duals[i] - slope, 0.0), cost[i])
            if changed != duals[i]:
                weights[features] += (changed - duals[i]) * signs[i] * row
                duals[i] = changed
    return weights


def margins(texts: list[np.ndarray], values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Signed distance of each text from the boundary; 0 for texts without features."""
    product = values * weights
    squares = values**2
    return np.array([product[f].sum() / (np.sqrt(squares[f].sum()) or 1.0) for f in texts])


def calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the share of good texts, by Newton steps."""
    a, b = 1.0, 0.0
    # As if each class had one more text, half of it on the wrong side: keeps the curve finite.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        gap, spread = p - target, p * (1 - p) + 1e-9
        slope = np.array([gap @ margin, gap.sum()])
        curve = np.array([[spread @ margin**2, spread @ margin], [spread @ margin, spread.sum()]]) + np.eye(2) * 1e-6
        step = np.linalg.solve(curve, slope)
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(a), float(b)


def _features(texts: pa.Array) -> list[np.ndarray]:
    data, bounds = raw_bytes(texts)
    return [indicators(data[start:stop]) for start, stop in zip(bounds[:-1], bounds[1:], strict=True)]


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        packed = [f.astype(np.int32).tobytes() for f in _features(part.column("text"))]
        yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(packed, pa.binary())], ["good", "features"])


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from all rows: four fifths fit the weights, the rest the curve to scores."""
    texts: list[np.ndarray] = []
    labels: list[bool] = []
    for batch in batches:
        texts += [np.frombuffer(f, np.int32) for f in batch.column("features").to_pylist()]
        labels += batch.column("good").to_pylist()
    good = np.array(labels, bool)
    weights, a, b = np.zeros(FEATURES), 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
    fitted = np.arange(len(texts)) % 5 != 4
    if min(good[fitted].sum(), (~good[fitted]).sum()) > 0:
        chosen = [t for t, use in zip(texts, fitted, strict=True) if use]
        values = log_count_ratios(chosen, good[fitted])
        found = fit_hinge(chosen, values, good[fitted])
        rest = [t for t, use in zip(texts, fitted, strict=True) if not use] or chosen
        a, b = calibrate(margins(rest, values, found), good[~fitted] if (~fitted).any() else good[fitted])
        weights = np.stack([values, found]).ravel()
    else:
        weights = np.zeros(2 * FEATURES)
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([a]), pa.array([b])], ["weights", "a", "b"])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> tuple[bytes, float, float]:
    """Fit a model on at most ``SAMPLE_ROWS`` labelled texts, chosen by a hash of their ids.

    ``labels`` has 1 for good and 0 for bad. Null ids and labels and ids with
    both labels are left out. Without labels of both kinds the model gives
    every text the same score, from the labels' shares.
    """
    marks = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).dropna()
    agreed = marks.groupBy("id").agg(F.min("good").alias("good"), F.max("good").alias("most")).where("good = most")
    chosen = agreed.select("id", "good").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("good", "text")
    described = sample.mapInArrow(_describe, "good boolean, features binary")
    # Sorted, so that the fit doesn't depend on how tasks come in.
    ordered = described.repartition(1).sortWithinPartitions("features", "good")
    model = ordered.mapInArrow(_fit, "weights binary, a double, b double").first()
    if model is None:  # nothing is labelled
        return bytes(2 * FEATURES * 8), 0.0, 0.0
    return bytes(model.weights), model.a, model.b


def score_quality(
    docs: DataFrame, model: tuple[bytes, float, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score whole texts: the id column and ``score`` from 0 to 1, one row for each row of ``docs``.

    Null and empty texts have no features and get the score of a margin of 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, weights = np.frombuffer(model[0]).reshape(2, FEATURES)
        for part in text_slices(batches, "text"):
            margin = margins(_features(part.column("text")), values, weights)
            score = 1 / (1 + np.exp(-np.clip(model[1] * margin + model[2], -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score, pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, by their ids; no label of theirs is learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of those that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = score_quality(docs, fit_quality(docs, labels.where(~held_out()), label_col="quality"))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
