"""Streaming jobs: landing, scoring and counting requests, ingesting exports.

Each job runs its stream over the data available now with a checkpoint in
the shared workspace, then returns the table the stream maintains. Run
again after new files land, the stream resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.operators import scoring as sc
from narrata.operators.bundle import Bundle
from narrata.plans.project import ComplaintProject, saved_models
from narrata.sources.records import FLAT_COLUMNS
from narrata.sources.tables import table_path
from narrata.streaming import requests as rs
from narrata.streaming.sinks import read_sink
from narrata.workspace import Workspace

REQ = "request_id"
TEXT = "complaint_what_happened"


def _run_requests(
    spark: SparkSession, data_dir: str, name: str, handle: Callable[[DataFrame], DataFrame], model: str = ""
) -> str:
    source = table_path(data_dir, "scoring_requests")
    ws = Workspace.for_stream(spark, name, source, model)
    return rs.run_requests(rs.request_stream(spark, source), ws.root, lambda requests, _: handle(requests))


def stream_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the request stream as a table holding each request once."""
    sink = _run_requests(spark, data_dir, "distinct_requests", lambda requests: requests)
    return read_sink(spark, sink, rs.REQUEST_SCHEMA).select(*rs.REQUEST_SCHEMA.names)


def _stream_bundle(p: ComplaintProject, model: str) -> Bundle:
    """The models that request streams score with, kept as they were when the first stream began.

    A refit renumbers topics, so results of one stream must come from one fit.
    """
    ws = Workspace.for_stream(p.spark, "request_models", table_path(p.data_dir, "scoring_requests"), model)
    return ws.artefact("bundle", lambda path: saved_models(p, "logistic_regression").save(path), lambda path: Bundle.load(p.spark, path))


def _score_batch(p: ComplaintProject, model: str):
    bundle = _stream_bundle(p, model)
    names = p.table("topic_names")

    def score(batch: DataFrame) -> DataFrame:
        scorable = batch.where(F.col(REQ).isNotNull()).transform(
            lambda d: sc.scorable_requests(d, REQ, TEXT)
        )
        classified = sc.classify(sc.prepare(scorable, bundle, REQ, TEXT), bundle, REQ)
        return sc.name_predictions(classified, names)

    return score


SCORED_SCHEMA = "request_id bigint, prediction int, label string, confidence double"


def score_request_stream(spark: SparkSession, data_dir: str, model: str = "first") -> DataFrame:
    """Score requests as they arrive into a results table, once per request.

    New exports and new code don't restart the stream or change its models. A new
    name for ``model`` starts a stream over all requests with the models of today.
    """
    p = ComplaintProject(spark, data_dir)
    score = _score_batch(p, model)
    columns = [REQ, "prediction", "label", "confidence"]
    sink = _run_requests(spark, data_dir, "scored_requests", lambda requests: score(requests).select(*columns), model)
    return read_sink(spark, sink, SCORED_SCHEMA).select(*columns)


def stream_request_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per UTC hour of submission and channel, late arrivals included."""

    def count(requests: DataFrame) -> DataFrame:
        return rs.partial_counts(requests, [rs.hour_window("submitted_at"), F.col("channel")], ["window_start", "channel"])

    sink = _run_requests(spark, data_dir, "hourly_request_counts", count)
    partials = read_sink(spark, sink, "window_start timestamp, channel string, requests bigint")
    return rs.sum_partials(partials, ["window_start", "channel"])


def stream_hourly_topic_counts(spark: SparkSession, data_dir: str, model: str = "first") -> DataFrame:
    """Scored requests per UTC hour of submission and predicted topic, kept live.

    ``model`` is that of ``score_request_stream``.
    """
    p = ComplaintProject(spark, data_dir)
    score = _score_batch(p, model)

    def count(requests: DataFrame) -> DataFrame:
        scored = score(requests).join(requests.select(REQ, "submitted_at"), REQ)
        keys = [rs.hour_window("submitted_at"), F.col("prediction"), F.col("label")]
        return rs.partial_counts(scored, keys, ["window_start", "prediction", "label"])

    sink = _run_requests(spark, data_dir, "hourly_topic_counts", count, model)
    partials = read_sink(spark, sink, "window_start timestamp, prediction int, label string, requests bigint")
    return rs.sum_partials(partials, ["window_start", "prediction", "label"]).select(
        "window_start", "prediction", "label", "requests"
    )


def stream_ingest_complaint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving export files, flatten them and append new distinct records."""
    source = table_path(data_dir, "complaint_records")
    ws = Workspace.for_stream(spark, "ingested_records", source)
    sink = ws.path("sink")
    stream = rs.distinct_flat_records(rs.record_stream(spark, source))
    rs.run_to_sink(stream, ws.path("checkpoint"), sink=sink)
    return spark.read.parquet(sink).select(*FLAT_COLUMNS)
