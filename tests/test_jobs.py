"""Whole jobs over the small and the odd tables, checked against their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from narrata.operators.profiling import field_profile
from narrata.plans import (
    annotation_jobs,
    corpus_jobs,
    records_jobs,
)
from narrata.sources.records import FLAT_COLUMNS, FLAT_SCHEMA


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_ingest_round_trip(spark, tables):
    flat = records_jobs.ingest_complaint_records(spark, tables)
    raw = spark.read.parquet(f"{tables}/complaint_records.parquet")
    assert flat.count() == raw.count()
    assert len(flat.columns) == 22
    distinct = records_jobs.distinct_complaint_records(spark, tables)
    assert distinct.agg(F.sum("copies")).first()[0] == raw.count()


def test_corpus_and_annotation_laws(spark, tables):
    corpus = corpus_jobs.build_complaint_corpus(spark, tables)
    n = corpus.count()
    assert corpus.select("complaint_id").distinct().count() == n
    ann = annotation_jobs.annotate_complaints(spark, tables)
    assert ann.count() == n
    counts = annotation_jobs.document_token_counts(spark, tables).collect()
    for r in counts:
        assert r["n_kept"] <= r["n_tokens"] and r["n_selected"] <= r["n_kept"]
        assert r["n_bigrams"] == max(r["n_kept"] - 1, 0) and r["n_known"] <= r["n_all"]
    split = corpus_jobs.key_hash_split(spark, tables)
    assert split.count() == n


def test_record_checks(spark, tables):
    checked = records_jobs.validate_complaint_records(spark, tables)
    raw = spark.read.parquet(f"{tables}/complaint_records.parquet")
    assert checked.count() == raw.count()
    assert set(r[0] for r in checked.select("reason").distinct().collect()) <= {
        None, "missing_source", "id_mismatch", "bad_date"
    }
    prof = records_jobs.record_field_profile(spark, tables).collect()
    assert len(prof) == 22 and all(r["nulls"] + r["empties"] <= r["rows"] for r in prof)
    companies = records_jobs.company_complaint_counts(spark, tables).collect()
    assert sum(r["share"] for r in companies) == pytest.approx(1.0)
    assert all(r["with_narrative"] <= r["complaints"] <= r["records"] for r in companies)


def test_json_records_read_like_parquet(spark, data_root, scratch):
    from narrata.sources.records import flatten_records, read_records

    src = f"{data_root}/sf0.001/complaint_records.parquet"
    parquet = flatten_records(read_records(spark, src))
    spark.read.parquet(src).write.json(f"{scratch}/json")
    from_json = flatten_records(read_records(spark, f"{scratch}/json", fmt="json"))
    assert sorted(map(tuple, parquet.collect()), key=repr) == sorted(map(tuple, from_json.collect()), key=repr)


def test_jobs_take_json_exports(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/complaint_records.parquet").write.json(f"{scratch}/complaint_records.json")
    expected = corpus_jobs.build_complaint_corpus(spark, f"{data_root}/sf0.001").collect()
    assert sorted(corpus_jobs.build_complaint_corpus(spark, f"{scratch}").collect()) == sorted(expected)


def test_profile_of_an_empty_export_has_all_fields(spark):
    profile = field_profile(spark.createDataFrame([], FLAT_SCHEMA)).collect()
    assert sorted(r["field"] for r in profile) == sorted(FLAT_COLUMNS)
    assert {tuple(r)[1:] for r in profile} == {(0, 0, 0, 0)}


def test_upsert_replaces_revisions_and_adds_new_ids(spark):
    from narrata.operators.profiling import upsert_records

    stored = spark.createDataFrame([("1", "old", 0), ("2", "keep", 0)], "_id string, v string, version long")
    incoming = spark.createDataFrame(
        [("1", "first", 5), ("1", "revised", 9), ("3", "new", 7)], "_id string, v string, version long"
    )
    got = {r["_id"]: r["v"] for r in upsert_records(stored, incoming).collect()}
    assert got == {"1": "revised", "2": "keep", "3": "new"}
