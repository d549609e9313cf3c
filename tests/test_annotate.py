"""Tokenising, stop words, lemmas, tags, bigrams and the merged token list."""

from __future__ import annotations

from pyspark.sql import functions as F

from narrata.operators.annotate import Lexicons, annotate, tokens_with_bigrams


def lexicons(spark, stops=(), lemmas=(), tags=()):
    return Lexicons.from_tables(
        spark.createDataFrame([(w,) for w in stops], "word string"),
        spark.createDataFrame(list(lemmas), "form string, lemma string"),
        spark.createDataFrame(list(tags), "word string, tag string"),
    )


def run(spark, texts, lex):
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "complaint_id string, text string")
    out = annotate(docs, lex).withColumn("with_bigrams", tokens_with_bigrams(F.col("selected"), F.col("bigrams")))
    return {r["complaint_id"]: r for r in out.collect()}


def test_tag_filter_and_merge(spark):
    # Lemma and tag lists of the merge cases; tags come from the lexicon.
    lex = lexicons(
        spark,
        tags=[("bank", "NN"), ("charge", "VBD"), ("fee", "NN"), ("loan", "NNP"), ("rate", "NNS")],
    )
    rows = run(spark, ["bank charge fee", "loan rate", "bank rate", "fee", "rate", ""], lex)
    assert rows["0"]["selected"] == ["bank", "fee"]
    assert rows["0"]["all_tokens"] == ["bank", "fee", "bank", "charge", "charge", "fee"]
    assert rows["0"]["with_bigrams"] == ["bank", "fee", "bank charge", "charge fee"]
    assert rows["1"]["selected"] == [] and rows["1"]["all_tokens"] == ["loan", "rate"]
    assert rows["2"]["all_tokens"] == ["bank", "bank", "rate"]
    assert rows["3"]["all_tokens"] == ["fee", ""]
    assert rows["4"]["all_tokens"] == [""]
    assert rows["5"]["lemmas"] == [] and rows["5"]["all_tokens"] == [""] and rows["5"]["with_bigrams"] == []


def test_stop_words_lemmas_and_unknown_tags(spark):
    # Dirty stop list: case, outer space and a repeat.
    lex = lexicons(
        spark,
        stops=["The", " a ", "the", "ON"],
        lemmas=[("fees", "fee"), ("charged", "charge"), ("charged", "chargeb"), ("The", "x")],
        tags=[("fee", "NN"), ("charge", "VB"), ("charge", "NNP")],
    )
    rows = run(spark, ["the fees charged on a card\tthe\n fees", "   "], lex)
    r = rows["0"]
    assert r["n_tokens"] == 8
    assert r["lemmas"] == ["fee", "charge", "card", "fee"]
    assert r["tags"] == ["NN", "NNP", "NN", "NN"]
    assert r["bigrams"] == ["fee charge", "charge card", "card fee"]
    assert r["selected"] == ["fee", "card", "fee"]
    assert rows["1"]["n_tokens"] == 0 and rows["1"]["lemmas"] == []


def test_annotation_does_not_depend_on_partitioning(spark):
    lex = lexicons(spark, stops=["a"], tags=[("b", "JJ")])
    texts = [" ".join(["a", "b", "c"][j % 3] for j in range(i % 17)) for i in range(200)]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "complaint_id string, text string")
    one = {r["complaint_id"]: r["all_tokens"] for r in annotate(docs.coalesce(1), lex).collect()}
    many = {r["complaint_id"]: r["all_tokens"] for r in annotate(docs.repartition(7), lex).collect()}
    assert len(one) == 200 and one == many
    # A document of stop words only keeps its row.
    assert one["1"] == [""]


def test_large_lexicons_are_joined_with_the_same_result(spark):
    lex = lexicons(
        spark,
        stops=["the", "i̇", "ὀδυσσεύς"],
        lemmas=[("fees", "fee"), ("cards", "credit card")],
        tags=[("fee", "NN"), ("card", "VBD"), ("credit card", "VB"), ("paid", "VBD")],
    )
    texts = ["The fees paid on  cards\tthe\x0bfees", " x", None, "", "\n", "İ ὈΔΥΣΣΕΎΣ paid", "cards cards"]
    docs = spark.createDataFrame([(i, f"c{i}", t) for i, t in enumerate(texts)], "id int, kind string, text string")
    # Neither plan may take documents apart if it needn't.
    whole = annotate(docs, lex, "id", keep=["kind"])
    joined = annotate(docs, lex, "id", max_broadcast_rows=1, keep=["kind"])
    assert "Generate" not in whole._jdf.queryExecution().toString() and "Generate" in joined._jdf.queryExecution().toString()
    assert whole.dtypes == joined.dtypes
    assert sorted(whole.collect()) == sorted(joined.collect())
