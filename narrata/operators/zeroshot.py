"""Zero-shot labelling with a caller-supplied entailment model (Yin et al., 2019).

The caller passes ``scorer(texts, labels) -> array`` that returns, for a
batch of texts and the candidate labels in order, one raw entailment score
per (text, label) pair, shape ``(len(texts), len(labels))``. The model owns
its own tokenisation and must cut inputs to its sequence limit (512 tokens
for BERT-style models). The library cuts texts to 512 characters, calls the
scorer on Arrow batches inside tasks, and normalises each text's scores with
a softmax over the labels, so scores sum to 1 and the winner scores at least
``1 / len(labels)``. Ties go to the earlier label.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.functions.text import truncate_chars
from narrata.operators.journal import CallJournal
from narrata.operators.tasks import ship_by_value

Scorer = Callable[[list, list], np.ndarray]

# Candidate label sets are small (a handful to a few hundred names).
MAX_LABELS = 1_000


def candidate_labels(
    labels: DataFrame, id_col: str = "label_id", label_col: str = "label"
) -> list[tuple[int, str]]:
    """``(label_id, label)`` pairs in offering order; the set must stay small."""
    rows = labels.select(id_col, label_col).orderBy(id_col).limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} candidate labels")
    return [(int(r[id_col]), r[label_col]) for r in rows]


def softmax_rows(raw: np.ndarray) -> np.ndarray:
    raw = np.asarray(raw, dtype="float64")
    shifted = raw - raw.max(axis=1, keepdims=True)
    e = np.exp(shifted)
    return e / e.sum(axis=1, keepdims=True)


def label_scores(
    df: DataFrame,
    key: str,
    text_col: str,
    labels: list[tuple[int, str]],
    scorer: Scorer,
    max_chars: int = 512,
    batch_size: int = 64,
) -> DataFrame:
    """``(key, scores ARRAY<DOUBLE>)``: normalised scores in label order."""
    ship_by_value()
    key_type = df.schema[key].dataType.simpleString()
    cut = df.select(key, truncate_chars(F.col(text_col), max_chars).alias("_text"))
    n_labels = len(labels)
    names = [name for _, name in labels]

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start : start + batch_size]
                texts = part["_text"].fillna("").tolist()
                raw = np.asarray(scorer(texts, list(names)), dtype="float64").reshape(len(texts), n_labels)
                probs = softmax_rows(raw)
                yield pd.DataFrame({key: part[key].values, "scores": list(probs)})

    return cut.mapInPandas(run, f"{key} {key_type}, scores array<double>")


def journaled_label_scores(
    df: DataFrame,
    key: str,
    text_col: str,
    labels: list[tuple[int, str]],
    scorer: Scorer,
    journal_root: str,
    max_chars: int = 512,
    batch_size: int = 64,
    group_rows: int = 1024,
) -> DataFrame:
    """Like ``label_scores``, with every answer journaled before use.

    Rows are dealt to groups of about ``group_rows`` by a hash of their key,
    so a retried task or a rerun over the same rows finds its group's answers
    under ``journal_root`` and calls the model only for texts without one.
    """
    ship_by_value()
    key_type = df.schema[key].dataType.simpleString()
    names = [name for _, name in labels]
    groups = df.count() // group_rows + 1
    journal = CallJournal(f"{journal_root}/{hashlib.sha256(json.dumps([names, groups]).encode()).hexdigest()[:24]}")

    def run(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        folder = f"group={group[0]}"
        known = journal.read(folder)
        answers = {} if known.empty else dict(zip(known["text"], known["scores"]))
        texts = pdf["_text"].fillna("")
        missing = [t for t in texts.unique() if t not in answers]
        for start in range(0, len(missing), batch_size):
            part = missing[start : start + batch_size]
            raw = np.asarray(scorer(part, list(names)), dtype="float64").reshape(len(part), len(names))
            scores = list(softmax_rows(raw))
            journal.write(folder, pd.DataFrame({"text": part, "scores": scores}))
            answers.update(zip(part, scores))
        return pd.DataFrame({key: pdf[key].values, "scores": [answers[t] for t in texts]})

    cut = df.select(
        key,
        truncate_chars(F.col(text_col), max_chars).alias("_text"),
        F.pmod(F.xxhash64(key), F.lit(groups)).alias("_group"),
    )
    return cut.groupBy("_group").applyInPandas(run, f"{key} {key_type}, scores array<double>")


def best_label(scores: DataFrame, key: str, labels: list[tuple[int, str]]) -> DataFrame:
    """``(key, label, score)``: the top label, the earlier one on ties."""
    best = F.array_position(F.col("scores"), F.array_max("scores")) - 1
    names = F.array(*[F.lit(x) for _, x in labels])
    return scores.select(key, F.get(names, best.cast("int")).alias("label"), F.array_max("scores").alias("score"))


def all_label_scores(scores: DataFrame, key: str, labels: list[tuple[int, str]]) -> DataFrame:
    """``(key, label_id, label, score)``: one row per text and candidate."""
    ids = F.array(*[F.lit(i) for i, _ in labels])
    names = F.array(*[F.lit(x) for _, x in labels])
    exploded = scores.select(key, F.posexplode("scores").alias("pos", "score"))
    return exploded.select(
        key,
        F.get(ids, F.col("pos")).cast("int").alias("label_id"),
        F.get(names, F.col("pos")).alias("label"),
        "score",
    )
