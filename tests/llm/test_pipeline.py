"""The corpus pipeline on the odd tables: every stage takes effect and keeps the columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_on_odd_tables(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = corpus_pipeline.saved(stage(spark, docs, folder))
        after = docs.count()
        assert 0.5 * before < after <= before
        before = after
    assert {"doc_id", "tokens", "text"} <= set(docs.columns)
