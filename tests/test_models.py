"""Generation chains, chunking, the call journal and zero-shot normalisation."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from narrata.operators import generate as gen
from narrata.operators import zeroshot as zs


def themes(spark, n=5):
    return spark.createDataFrame([(i, f"theme {i}") for i in range(n)], "theme_id int, theme string")


def test_plan_quota(spark):
    plan = gen.generation_plan(themes(spark), budget=12)
    assert plan.count() == 10
    assert {r["n"] for r in plan.groupBy("theme_id").agg(F.count(F.lit(1)).alias("n")).collect()} == {2}


def test_chain_keeps_latest_good_reply(spark, scratch):
    replies = {1: "a", 2: None, 3: "  ", 4: "b"}

    def model(prompt, request):
        reply = replies[request["sample_idx"]]
        if reply is None:
            raise RuntimeError("made-up failure for the test")
        return reply

    plan = gen.generation_plan(themes(spark, 1), budget=4)
    log = {r["sample_idx"]: r for r in gen.run_generation(plan, model, f"{scratch}/journal").collect()}
    assert [log[i]["status"] for i in (1, 2, 3, 4)] == ["ok", "failed", "empty", "ok"]
    assert [log[i]["complaint"] for i in (1, 4)] == ["a", "b"]
    base = "Write a consumer complaint about theme 0."
    assert log[1]["prompt"] == base
    assert all(log[i]["prompt"] == base + " Make it differ from: a" for i in (2, 3, 4))


def test_journal_prevents_repeated_calls(spark, scratch):
    calls = spark.sparkContext.accumulator(0)

    def model(prompt, request):
        calls.add(1)
        return f"reply {request['sample_idx']}"

    plan = gen.generation_plan(themes(spark, 2), budget=6)
    first = sorted(map(tuple, gen.run_generation(plan, model, f"{scratch}/j").collect()))
    again = sorted(map(tuple, gen.run_generation(plan, model, f"{scratch}/j").collect()))
    assert first == again
    assert calls.value == 6


def test_journal_serves_larger_budgets(spark, scratch):
    calls = spark.sparkContext.accumulator(0)

    def model(prompt, request):
        calls.add(1)
        return f"reply {request['sample_idx']}"

    for budget in (4, 10):
        assert gen.run_generation(gen.generation_plan(themes(spark, 2), budget), model, f"{scratch}/j").count() == budget
    assert calls.value == 10


def test_payload_bytes_and_chunks(spark):
    log = spark.createDataFrame(
        [(0, "é", i, "p", "😀", "ok") for i in range(1, 4)] + [(1, "é", i, "p", "😀", "ok") for i in range(1, 4)],
        gen.LOG_SCHEMA,
    )
    rows = gen.sized_chunks(log, chunk_bytes=10).orderBy("theme_id", "sample_idx").collect()
    assert [r["bytes"] for r in rows] == [6] * 6
    assert [r["chunk"] for r in rows] == [1, 1, 2, 2, 3, 4]


def test_zero_shot_normalisation_and_ties(spark):
    labels = [(0, "x"), (1, "y"), (2, "z")]

    def scorer(texts, names):
        # Made-up scores: text "tie" scores every label alike.
        return np.array([[1.0, 1.0, 1.0] if t == "tie" else [0.0, 2.0, 1.0] for t in texts])

    df = spark.createDataFrame([("a", "tie"), ("b", "other")], "k string, t string")
    scores = zs.label_scores(df, "k", "t", labels, scorer)
    best = {r["k"]: (r["label"], r["score"]) for r in zs.best_label(scores, "k", labels).collect()}
    assert best["a"] == ("x", pytest.approx(1 / 3))
    assert best["b"][0] == "y"
    allrows = zs.all_label_scores(scores, "k", labels).collect()
    assert len(allrows) == 6
    assert sum(r["score"] for r in allrows if r["k"] == "b") == pytest.approx(1.0)


def test_zero_shot_cuts_texts(spark):
    def scorer(texts, names):
        # Equal scores exactly when the text was cut to 512 characters.
        return np.array([[float(len(t) - 512), 0.0] for t in texts])

    df = spark.createDataFrame([("a", "é" * 700)], "k string, t string")
    r = zs.label_scores(df, "k", "t", [(0, "long"), (1, "short")], scorer).first()
    assert r["scores"][0] == pytest.approx(0.5)


def test_rerun_over_the_same_texts_calls_no_model(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def scorer(texts, names):
        seen.add(len(texts))
        return np.array([[float(len(t)), 1.0] for t in texts])

    rows = [(i, f"text {'x' * (i % 50)} {i}") for i in range(300)] + [(300, None), (301, "")]
    df = spark.createDataFrame(rows, "k bigint, t string")
    labels = [(0, "long"), (1, "short")]

    def journaled(rows):
        scores = zs.journaled_label_scores(rows, "k", "t", labels, scorer, f"{scratch}/calls", group_rows=100)
        return sorted((r["k"], tuple(r["scores"])) for r in scores.collect())

    first = journaled(df.repartition(3))
    calls = seen.value
    # Null and empty texts are scored alike, at most once in each group.
    assert 301 <= calls <= 302
    assert journaled(df.repartition(7)) == first
    assert seen.value == calls
    plain = zs.label_scores(df, "k", "t", labels, scorer).collect()
    assert sorted((r["k"], tuple(r["scores"])) for r in plain) == first


def test_merged_answers_survive_a_crash(spark, scratch):
    """The worker dies during the 70th call; only that call is made again."""

    def model(prompt, request):
        mark = f"{scratch}/calls-{request['sample_idx']}"
        again = os.path.exists(mark)
        with open(mark, "a") as calls:
            calls.write("x")
        if request["sample_idx"] == 70 and not again:
            raise SystemExit(1)
        return f"reply {request['sample_idx']}"

    plan = gen.generation_plan(themes(spark, 1), 130)
    with pytest.raises(Exception):
        gen.run_generation(plan, model, f"{scratch}/j").collect()
    log = gen.run_generation(plan, model, f"{scratch}/j").collect()
    assert sorted((r["sample_idx"], r["complaint"]) for r in log) == [(i, f"reply {i}") for i in range(1, 131)]
    assert {i for i in range(1, 131) if os.path.getsize(f"{scratch}/calls-{i}") > 1} == {70}
    files = [f for _, _, names in os.walk(f"{scratch}/j") for f in names if f.endswith(".parquet")]
    assert len(files) < 10


def test_chunks_do_not_depend_on_blocks(spark):
    rows = [(t, f"theme {t}", i, "p", "x" * (i * 7 % 11), "ok" if i % 5 else "failed") for t in range(3) for i in range(1, 40)]
    log = spark.createDataFrame(rows, gen.LOG_SCHEMA)
    size, expected = 0, []
    for t, theme, i, _, text, status in rows:
        if status == "ok":
            expected.append((t, i, 1 + size // 50))
            size += len(theme) + len(text)
    for block in (1, 7, 1000):
        found = gen.sized_chunks(log, 50, block).select("theme_id", "sample_idx", "chunk")
        assert sorted(map(tuple, found.collect())) == expected
