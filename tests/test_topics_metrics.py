"""Dominant topics, planted-topic recovery, and classification metrics."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from narrata.operators import features as fx
from narrata.operators import topics as tp


def test_dominant_topic_first_maximum(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([0.0, 0.0, 0.0],), ([0.1, 0.0, 0.9],)], "w array<double>")
    assert [r[0] for r in df.select(tp.dominant_topic(F.col("w"))).collect()] == [1, 0, 2]


def test_planted_topics_are_recovered(spark):
    rng = random.Random(42)
    sets = [[f"t{s}w{i}" for i in range(30)] for s in range(5)]
    rows = []
    for s, words in enumerate(sets):
        for d in range(100):
            rows.append((f"{s}-{d:03d}", [rng.choice(words) for _ in range(50)], s))
    docs = spark.createDataFrame(rows, "complaint_id string, all_tokens array<string>, planted int")
    vocab = fx.fit_vocabulary(docs, len(rows), min_df=3, max_df_fraction=0.95)
    feats = fx.vectorizer(vocab).transform(docs)
    model = tp.fit_lda(feats, tp.LdaSettings(), "tfidf", "complaint_id", 4)
    mix = tp.topic_mixtures(model, feats, "complaint_id", "tfidf").join(docs.select("complaint_id", "planted"), "complaint_id")
    pairs = mix.groupBy("planted").agg(F.collect_set("topic").alias("topics")).collect()
    assigned = {r["planted"]: r["topics"] for r in pairs}
    assert all(len(t) == 1 for t in assigned.values())
    assert len({t[0] for t in assigned.values()}) == 5
    weights = mix.select(F.aggregate("topic_weights", F.lit(0.0), lambda a, b: a + b).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in weights)


def test_log_likelihood_equals_mllib_and_counts_only_own_terms(spark):
    rng = random.Random(7)
    rows = [(str(d), [f"w{int(rng.random() ** 2 * 200)}" for _ in range(rng.randrange(60))]) for d in range(300)]
    docs = spark.createDataFrame(rows, "complaint_id string, all_tokens array<string>")
    feats = fx.vectorizer(fx.fit_vocabulary(docs, len(rows))).transform(docs)
    model = tp.fit_lda(feats, tp.LdaSettings(), "tfidf", "complaint_id", 4)
    expected = model.copy({model.featuresCol: "tfidf"}).logLikelihood(feats)
    # Inference starts at random and stops near its end, so two runs differ a little.
    for part in (feats, feats):  # a session may ask more than once
        assert tp.log_likelihood(model, part, "tfidf") == pytest.approx(expected, rel=1e-4)


def predictions(spark, pairs, model="m"):
    return spark.createDataFrame([(model, str(i), a, b) for i, (a, b) in enumerate(pairs)], "model string, complaint_id string, label int, prediction int")
