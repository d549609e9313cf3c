"""Synthetic complaint generation by chained calls to a caller's text model.

Each theme gets ``budget // n_themes`` requests, made in order: a request's
prompt names the theme and, once the theme has a kept reply, asks to differ
from the latest one. Replies are stripped; failed or empty replies are
dropped and leave the latest kept reply unchanged. Chains of different
themes run in parallel as separate groups; within a chain calls are
sequential by construction.

Every answer is journaled before use (see ``journal``), so the model is
called once per request even when tasks rerun, and the run log is written
once before sizes and chunks are derived from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from narrata.functions.text import utf8_bytes
from narrata.operators.journal import CallJournal
from narrata.operators.tasks import ship_by_value

# Prompt pieces: the request, and the request to differ from the last reply.
PROMPT_PREFIX = "Write a consumer complaint about "
PROMPT_SUFFIX = "."
DIFFER_PREFIX = " Make it differ from: "

DEFAULT_BUDGET = 5_000
DEFAULT_CHUNK_BYTES = 2 * 1024**3
# Answers that a task journals one by one before it merges their files.
MERGED_ANSWERS = 64
# Requests of a theme whose sizes one task adds up.
BLOCK_REQUESTS = 100_000

TextModel = Callable[[str, dict], str]

LOG_SCHEMA = "theme_id int, theme string, sample_idx int, prompt string, complaint string, status string"


def generation_plan(themes: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """``(theme_id, theme, sample_idx)``: ``budget // n_themes`` requests per theme."""
    n = themes.count()
    quota = budget // n if n else 0
    if quota < 1:
        return themes.select("theme_id", "theme", F.lit(None).cast("int").alias("sample_idx")).limit(0)
    return themes.select(
        F.col("theme_id").cast("int").alias("theme_id"),
        "theme",
        F.explode(F.sequence(F.lit(1), F.lit(quota))).alias("sample_idx"),
    )


def render_prompt(theme: str, previous: str | None) -> str:
    prompt = f"{PROMPT_PREFIX}{theme}{PROMPT_SUFFIX}"
    return prompt + (f"{DIFFER_PREFIX}{previous}" if previous else "")


def run_generation(plan: DataFrame, model: TextModel, journal_root: str) -> DataFrame:
    """The run log: one row per request with its prompt, kept text and status.

    ``status`` is 'ok', 'empty' (stripped reply is '') or 'failed' (the model
    raised); ``complaint`` is NULL unless 'ok'.
    """
    ship_by_value()
    journal = CallJournal(journal_root)

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sample_idx")
        theme_id = int(pdf["theme_id"].iloc[0])
        theme = pdf["theme"].iloc[0]
        group = f"theme={hashlib.sha256(f'{theme_id} {theme}'.encode()).hexdigest()}"
        done = journal.read(group)
        answers = {int(r.sample_idx): (r.complaint, r.status) for r in done.itertuples()} if len(done) else {}
        latest = None
        rows = []
        written = {}
        for idx in pdf["sample_idx"].astype(int):
            prompt = render_prompt(theme, latest)
            if idx in answers:
                text, status = answers[idx]
            else:
                try:
                    reply = model(prompt, {"theme_id": theme_id, "theme": theme, "sample_idx": idx})
                    text = (reply or "").strip()
                    status = "ok" if text else "empty"
                except Exception:
                    text, status = "", "failed"
                answer = pd.DataFrame({"sample_idx": [idx], "complaint": [text if status == "ok" else None], "status": [status]})
                written[journal.write(group, answer)] = answer
                if len(written) == MERGED_ANSWERS:
                    journal.merge(group, written)
                    written = {}
            if status == "ok":
                latest = text
            rows.append((theme_id, theme, idx, prompt, text if status == "ok" else None, status))
        if len(written) > 1:
            journal.merge(group, written)
        return pd.DataFrame(rows, columns=["theme_id", "theme", "sample_idx", "prompt", "complaint", "status"])

    return plan.groupBy("theme_id", "theme").applyInPandas(chain, LOG_SCHEMA)


def sized_chunks(
    log: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES, block_requests: int = BLOCK_REQUESTS
) -> DataFrame:
    """Kept replies with ``bytes`` and ``chunk = 1 + floor(S / chunk_bytes)``.

    ``S`` sums the bytes of kept rows before each row, ordered by theme id
    and then request index. It is a running sum within a block of
    ``block_requests`` requests plus the bytes of all earlier blocks, taken
    from a table of one row per block, so no task sees a whole theme.
    """
    kept = log.where(F.col("status") == "ok").withColumn(
        "bytes", (utf8_bytes(F.col("theme")) + utf8_bytes(F.col("complaint"))).cast("long")
    ).withColumn("_block", F.floor(F.col("sample_idx") / F.lit(block_requests)))
    block = ["theme_id", "_block"]
    w = Window.partitionBy(*block).orderBy("sample_idx").rowsBetween(Window.unboundedPreceding, -1)
    within = kept.withColumn("_before", F.coalesce(F.sum("bytes").over(w), F.lit(0)))
    totals = kept.groupBy(*block).agg(F.sum("bytes").alias("_t"))
    earlier = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).select(*block, "_off")
    out = within.join(offsets, block)
    s = F.col("_off") + F.col("_before")
    return out.select(
        "theme_id",
        "theme",
        F.col("sample_idx").cast("int").alias("sample_idx"),
        "complaint",
        "bytes",
        (F.floor(s / F.lit(chunk_bytes)) + 1).cast("int").alias("chunk"),
    )
