"""Vocabulary, IDF and TF-IDF against hand-derived values and MLlib."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from narrata.operators import features as fx
from narrata.operators.sizing import ordered_index
from narrata.plans.project import ComplaintProject


def corpus(spark, docs):
    return spark.createDataFrame(
        [(str(i), d.split(" ")) for i, d in enumerate(docs)], "complaint_id string, all_tokens array<string>"
    )


def test_vocabulary_and_weights(spark):
    docs = corpus(spark, ["z a a b", "z a b", "z a c", "z b d"])
    counts = fx.doc_term_counts(docs)
    vocab = fx.fit_vocabulary(docs, 4)
    rows = vocab.orderBy("term_id").collect()
    assert [r["term"] for r in rows] == ["a", "b"]
    assert all(abs(r["idf"] - math.log(5 / 4)) < 1e-12 for r in rows)
    long = {(r["complaint_id"], r["term"]): r["tfidf"] for r in fx.tfidf_long(counts, vocab).collect()}
    assert abs(long[("0", "a")] - 0.446287) < 1e-6 and abs(long[("0", "b")] - 0.223144) < 1e-6
    vec = fx.vectorizer(vocab).transform(docs).orderBy("complaint_id").first()["tfidf"].toArray()
    assert abs(vec[0] - 0.446287) < 1e-6 and abs(vec[1] - 0.223144) < 1e-6


def test_weights_from_written_vectors(spark, scratch):
    docs = corpus(spark, ["z a a b", "z a b", "z a c", "z b d", "z"])
    vocab = fx.fit_vocabulary(docs, 5)
    fx.vectorizer(vocab).transform(docs).write.parquet(f"{scratch}/vectors")
    stored = f"complaint_id string, tf {fx.STORED_VECTOR}, tfidf {fx.STORED_VECTOR}"
    terms = fx.vector_terms(spark.read.schema(stored).parquet(f"{scratch}/vectors"), vocab, ["complaint_id"])
    assert sorted(map(tuple, terms.collect())) == sorted(map(tuple, fx.tfidf_long(fx.doc_term_counts(docs), vocab).collect()))


def test_vocabulary_matches_countvectorizer_terms(spark):
    import random

    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    docs = corpus(spark, [" ".join(rng.choice(words[: 10 + i % 50]) for _ in range(30)) for i in range(120)])
    ours = {r["term"] for r in fx.fit_vocabulary(docs, 120).collect()}
    cv = CountVectorizer(inputCol="all_tokens", outputCol="v", minDF=3.0, maxDF=0.95).fit(docs)
    assert ours == set(cv.vocabulary)


def test_ranking_breaks_ties_by_term(spark):
    docs = corpus(spark, ["b a", "a b", "b a c", "c a b", "c"])
    vocab = fx.fit_vocabulary(docs, 5, min_df=1, max_df_fraction=1.0)
    assert [r["term"] for r in vocab.orderBy("term_id").collect()] == ["a", "b", "c"]
    capped = fx.fit_vocabulary(docs, 5, min_df=1, max_df_fraction=1.0, max_terms=2)
    assert capped.count() == 2


def test_ordered_index_matches_a_plain_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1013).alias("v"), F.col("id"))
    ranked = ordered_index(df.repartition(9), [F.desc("v"), F.asc("id")], "pos")
    got = [(r["v"], r["id"]) for r in ranked.orderBy("pos").collect()]
    expected = sorted(((r["v"], r["id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert got == expected
    assert sorted(r["pos"] for r in ranked.collect()) == list(range(5000))


def test_perplexity_needs_no_row_for_each_term(spark, data_root, scratch):
    """The total weight comes from the vectors, so the far larger table of documents and terms isn't written."""
    project = ComplaintProject(spark, f"{data_root}/sf0.001", workspace_root=scratch)
    total, counted = project.total_tfidf, fx.total_weight(project.stored_vectors(), "tf")
    assert not project.ws.has("tfidf")
    sums = project.tfidf().selectExpr("sum(tfidf)", "sum(tf)").first()
    assert (total, counted) == (pytest.approx(sums[0]), sums[1]) and total > 0
    assert fx.total_weight(project.stored_vectors().where("false"), "tfidf") == 0
