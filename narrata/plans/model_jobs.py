"""Jobs around caller-supplied models: zero-shot labelling and text generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.operators import generate as gen
from narrata.operators import scoring as sc
from narrata.operators import zeroshot as zs
from narrata.operators.corpus import raw_narratives
from narrata.plans.project import KEY, ComplaintProject
from narrata.sources.tables import find_table, read_table, table_path
from narrata.streaming import requests as rs
from narrata.streaming.sinks import read_sink
from narrata.workspace import Workspace


def _complaint_scores(spark: SparkSession, data_dir: str, scorer: zs.Scorer, model_name: str):
    p = ComplaintProject(spark, data_dir)
    labels = zs.candidate_labels(p.table("zero_shot_labels"))
    ws = Workspace.for_inputs(
        spark,
        [find_table(spark, data_dir, t) for t in ("complaint_records", "zero_shot_labels")],
        {"zero_shot_model": model_name},
    )
    # Scores are written once, so each complaint meets the model once.
    scores = ws.table(
        "label_scores", lambda: zs.label_scores(raw_narratives(p.spread_records()), KEY, "raw", labels, scorer)
    )
    return scores, labels


def label_complaints(spark: SparkSession, data_dir: str, scorer: zs.Scorer, model_name: str) -> DataFrame:
    """``(complaint_id, label, score)``: each raw narrative's best candidate label."""
    scores, labels = _complaint_scores(spark, data_dir, scorer, model_name)
    return zs.best_label(scores, KEY, labels)


def candidate_scores(spark: SparkSession, data_dir: str, scorer: zs.Scorer, model_name: str) -> DataFrame:
    """``(complaint_id, label_id, label, score)`` for every complaint and candidate."""
    scores, labels = _complaint_scores(spark, data_dir, scorer, model_name)
    return zs.all_label_scores(scores, KEY, labels)


def stream_label_requests(spark: SparkSession, data_dir: str, scorer: zs.Scorer, model_name: str) -> DataFrame:
    """Label arriving requests continuously; each request is labelled once."""
    labels = zs.candidate_labels(read_table(spark, data_dir, "zero_shot_labels"))
    source = table_path(data_dir, "scoring_requests")
    ws = Workspace.for_stream(spark, "zero_shot_requests", source, model_name)

    def label(requests: DataFrame, batch_id: int) -> DataFrame:
        scorable = sc.scorable_requests(requests, "request_id", "complaint_what_happened")
        calls = ws.path(f"calls/batch_id={batch_id}")
        scores = zs.journaled_label_scores(scorable, "request_id", "complaint_what_happened", labels, scorer, calls)
        return zs.best_label(scores, "request_id", labels)

    sink = rs.run_requests(rs.request_stream(spark, source), ws.root, label)
    return read_sink(spark, sink, "request_id bigint, label string, score double")


def _generation_log(spark, data_dir, model, model_name, budget) -> tuple[DataFrame, Workspace]:
    themes = read_table(spark, data_dir, "generation_themes")
    ws = Workspace.for_inputs(
        spark, [table_path(data_dir, "generation_themes")], {"text_model": model_name, "budget": budget}
    )
    plan = gen.generation_plan(themes, budget)
    # Answers stay valid for other budgets and newer code, so their journal is the model's.
    journal = Workspace.for_stream(spark, "text_model_calls", "generation_themes", model_name).root
    log = ws.table("generation_log", lambda: gen.run_generation(plan, model, journal))
    return log, ws


def generation_status(
    spark: SparkSession, data_dir: str, model: gen.TextModel, model_name: str, budget: int = gen.DEFAULT_BUDGET
) -> DataFrame:
    """``(theme, sample_idx, prompt, status)`` for every request of the run."""
    log, _ = _generation_log(spark, data_dir, model, model_name, budget)
    return log.select("theme", "sample_idx", "prompt", "status")


def generate_complaints(
    spark: SparkSession,
    data_dir: str,
    model: gen.TextModel,
    model_name: str,
    budget: int = gen.DEFAULT_BUDGET,
    chunk_bytes: int = gen.DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """``(theme, sample_idx, complaint, bytes, chunk)``, written as one folder per chunk."""
    log, ws = _generation_log(spark, data_dir, model, model_name, budget)
    chunks = ws.table(f"corpus_chunks_{chunk_bytes}", lambda: gen.sized_chunks(log, chunk_bytes), ["chunk"])
    return chunks.select("theme", "sample_idx", "complaint", "bytes", F.col("chunk").cast("int").alias("chunk"))
