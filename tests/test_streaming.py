"""Request streams survive stops, restarts and redeliveries."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from narrata import workspace
from narrata.plans import model_jobs, stream_jobs
from narrata.plans.project import ComplaintProject
from narrata.streaming import requests as rs
from narrata.streaming.sinks import batch_ids, publish_batch, read_sink


def test_requests_arriving_out_of_order_across_restarts(spark, data_root, scratch):
    """Files land newest first, and the job is stopped after each; no request is lost or repeated."""
    requests = spark.read.parquet(f"{data_root}/sf0.01/scoring_requests.parquet")
    rows = requests.orderBy(F.desc("received_at"), "request_id").collect()
    folder = f"{scratch}/scoring_requests.parquet"
    os.makedirs(folder)
    files = 6
    for i in range(files):
        part = spark.createDataFrame(rows[i * len(rows) // files : (i + 1) * len(rows) // files], rs.REQUEST_SCHEMA)
        part.coalesce(1).write.parquet(f"{scratch}/staged-{i}")
        for name in os.listdir(f"{scratch}/staged-{i}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/staged-{i}/{name}", f"{folder}/{i}-{name}")
        if i % 2:
            landed = stream_jobs.stream_distinct_requests(spark, scratch)
            counts = stream_jobs.stream_request_counts_by_hour(spark, scratch)
            expected = len({r.request_id for r in rows[: (i + 1) * len(rows) // files]})
            assert landed.count() == landed.select("request_id").distinct().count() == expected
            assert counts.agg(F.sum("requests")).first()[0] == expected


def test_replayed_batch_gives_the_same_requests(spark, scratch):
    ledger = f"{scratch}/ledger"
    batch = spark.sql("SELECT id AS request_id, timestamp'2024-01-01' AS received_at FROM range(4)")
    days = batch.select("request_id", F.to_date("received_at").alias("received_day"))
    publish_batch(days.where("request_id < 2"), ledger, 0, ["received_day"])
    publish_batch(days.where("request_id >= 2"), ledger, 1, ["received_day"])
    assert {r.request_id for r in rs.first_deliveries(batch, ledger, 1).collect()} == {2, 3}


def test_batches_publish_once(spark, scratch):
    df = spark.range(5)
    assert publish_batch(df, f"{scratch}/s", 0)
    assert not publish_batch(df, f"{scratch}/s", 0)
    assert read_sink(spark, f"{scratch}/s", "id bigint").count() == 5
    assert read_sink(spark, f"{scratch}/missing", "id bigint").count() == 0


def test_arriving_requests_are_labelled_once(spark, scratch):
    labels = spark.createDataFrame([(0, "loan"), (1, "card")], "label_id int, label string")
    labels.coalesce(1).write.parquet(f"{scratch}/zero_shot_labels.parquet")
    seen = spark.sparkContext.accumulator(0)

    def scorer(texts, names):
        # Made-up scores: the label that the text names wins.
        seen.add(len(texts))
        return [[float(n in t) for n in names] for t in texts]

    for turn, texts in enumerate([["my loan", "my card"], ["my card again", "my loan"]]):
        day = datetime(2024, 1, 1)
        rows = spark.createDataFrame([(2 * turn + i, day, day, "web", t) for i, t in enumerate(texts)], rs.REQUEST_SCHEMA)
        rows.union(rows).coalesce(1).write.mode("append").parquet(f"{scratch}/scoring_requests.parquet")
        result = model_jobs.stream_label_requests(spark, scratch, scorer, "made-up scores").collect()
        assert seen.value == 2 * (turn + 1)
    assert {r.request_id: r.label for r in result} == {0: "loan", 1: "card", 2: "card", 3: "loan"}
    assert len(result) == 4


def test_only_days_of_the_batch_are_read(spark, scratch):
    ledger = f"{scratch}/ledger"
    earlier = "(1, date'2024-01-01'), (2, date'2024-01-02'), (3, null)"
    publish_batch(spark.sql(f"SELECT * FROM VALUES {earlier} AS t(request_id, received_day)"), ledger, 0, ["received_day"])
    batch = "(1, timestamp'2024-01-01 10:00:00'), (3, null), (4, null), (2, timestamp'2024-01-01 11:00:00')"
    fresh = rs.first_deliveries(
        spark.sql(f"SELECT bigint(request_id), received_at FROM VALUES {batch} AS t(request_id, received_at)"), ledger, 1
    )
    assert sorted(r.request_id for r in fresh.collect()) == [2, 4]
    dated = rs.first_deliveries(spark.sql("SELECT 1L AS request_id, timestamp'2024-01-01' AS received_at"), ledger, 1)
    plan = dated._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-01" in plan.split("PartitionFilters", 1)[1].split("PushedFilters")[0]
    assert dated.count() == 0


def test_new_code_does_not_restart_a_stream(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    first = sorted(stream_jobs.score_request_stream(spark, folder).collect())
    monkeypatch.setattr(workspace, "_CODE_SIGNATURE", "a later version")
    assert sorted(stream_jobs.score_request_stream(spark, folder).collect()) == first
    # Nothing was fitted for the later version, as the stream keeps its models.
    later = ComplaintProject(spark, folder).ws
    assert not later.has("models/bundle") and not later.has("models/logistic_regression")


def test_ledger_holds_one_file_a_day(spark, scratch):
    """A batch over many days, spread over many tasks, doesn't leave a file for each pair of both."""
    times = "timestamp'2024-01-01' + make_interval(0, 0, 0, int(id % 20)) AS received_at"
    requests = spark.sql(f"SELECT id AS request_id, {times} FROM range(400)").repartition(16)
    publish_batch(rs.ledger_entries(requests), f"{scratch}/ledger", 0, ["received_day"])
    files = [name for _, _, names in os.walk(f"{scratch}/ledger") for name in names if name.endswith(".parquet")]
    assert len(files) == 20
    assert spark.read.parquet(f"{scratch}/ledger").select("request_id").distinct().count() == 400


def test_waiting_files_share_a_batch(spark, scratch):
    day = datetime(2024, 1, 1)
    rows = [(i, day, day, "web", "made-up text") for i in range(30)]
    spark.createDataFrame(rows, rs.REQUEST_SCHEMA).repartition(5).write.parquet(f"{scratch}/requests")
    for bound, batches in ((rs.BATCH_BYTES, 1), (1, 5)):
        stream = rs.request_stream(spark, f"{scratch}/requests", bound)
        sink = rs.run_requests(stream, f"{scratch}/{bound}", lambda requests, _: requests)
        assert len(batch_ids(spark, sink)) == batches
        assert sorted(r.request_id for r in spark.read.parquet(sink).collect()) == list(range(30))
