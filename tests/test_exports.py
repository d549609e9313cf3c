"""Exports as JSON text: what counts as a record, histories and the live store, against plain Python."""

from __future__ import annotations

import datetime
import json
import random

import pyarrow.parquet as pq
import pytest

from narrata.plans import export_jobs
from narrata.sources.exports import LINE_SCHEMA
from narrata.sources.records import FLAT_COLUMNS, SOURCE_FIELDS

START = datetime.datetime(2024, 1, 1)
JOBS = ["ingest_json_exports", "complaint_history", "stream_complaint_store", "company_response_report"]


def record(line: str) -> dict | None:
    try:
        found = json.loads(line.strip())
    except ValueError:
        return None
    good = isinstance(found, dict) and isinstance(found.get("_id"), str) and isinstance(found.get("_source"), dict)
    return found if good else None


def flat(found: dict) -> tuple:
    return tuple((found["_source"] if c in SOURCE_FIELDS else found).get(c) for c in FLAT_COLUMNS)


def history(lines: list[dict]) -> dict[str, list[tuple]]:
    """Versions of each complaint as ``(arrival, source fields)``."""
    last = {}
    for row in sorted(lines, key=lambda r: (r["export_id"], r["line_id"])):
        if found := record(row["line"]):
            last[row["export_id"], found["_id"]] = (row["arrived_at"], tuple(found["_source"].get(f) for f in SOURCE_FIELDS))
    versions: dict[str, list[tuple]] = {}
    for (_, key), (arrived, fields) in sorted(last.items()):
        own = versions.setdefault(key, [])
        if not own or own[-1][1] != fields:
            own.append((arrived, fields))
    return versions


def write(spark, folder: str, rows: list[dict], mode: str = "append") -> None:
    values = [tuple(r[c] for c in LINE_SCHEMA.names) for r in rows]
    spark.createDataFrame(values, LINE_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{folder}/complaint_exports.parquet")


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_only_whole_records_are_read(spark, scratch):
    """Lines made up for the test, most of them damaged on purpose."""
    whole = '{"_source": {"state": "TX", "new": [1]}, "_id": "a\\u00e9", "_score": 2}'
    lines = [whole, f" 　{whole}\t", f"{whole} x", f"{whole}]", f"{whole},{whole}", whole[:-1], "", " ", "[]", "null", '"a"']
    lines += ['{"_id": 7, "_source": {}}', '{"_id": "b", "_source": null}', '{"_id": "b", "_source": "{}"}', '{"_id": "b"}', '{"_id": "c", "_source": {}}']
    write(spark, scratch, [dict(line_id=i, export_id=1, arrived_at=START, file_name="f", line=t) for i, t in enumerate(lines)])
    found = {r.line_id: r for r in export_jobs.ingest_json_exports(spark, scratch).collect()}
    assert sorted(found) == [0, 1, 15]
    assert found[0]._id == found[1]._id == "aé" and found[0].state == "TX" and found[0]._score == 2.0 and found[15].state is None
    refused = {r.line_id: r.line for r in export_jobs.quarantined_lines(spark, scratch).collect()}
    assert refused == {i: t for i, t in enumerate(lines) if i not in found}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_jobs_match_plain_python(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    lines = pq.read_table(f"{folder}/complaint_exports.parquet").to_pylist()
    good = {r["line_id"]: record(r["line"]) for r in lines if record(r["line"])}
    ingested = {r.line_id: tuple(r)[2:] for r in export_jobs.ingest_json_exports(spark, folder).collect()}
    assert ingested == {i: flat(found) for i, found in good.items()}
    assert len(ingested) + export_jobs.quarantined_lines(spark, folder).count() == len(lines)

    expected = history(lines)
    versions: dict[str, list] = {}
    for r in sorted(export_jobs.complaint_history(spark, folder).collect(), key=lambda r: (r._id, r.version)):
        versions.setdefault(r._id, []).append(r)
    assert {k: [tuple(r)[4:] for r in v] for k, v in versions.items()} == {k: [f for _, f in v] for k, v in expected.items()}
    for own in versions.values():
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        assert [r.valid_to for r in own] == [*(r.valid_from for r in own[1:]), None]

    current = {r._id: tuple(r[f] for f in SOURCE_FIELDS) for r in export_jobs.stream_complaint_store(spark, folder).collect()}
    assert current == {k: v[-1][1] for k, v in expected.items()}
    report = export_jobs.company_response_report(spark, folder).collect()
    place = {f: i for i, f in enumerate(SOURCE_FIELDS)}
    for company in {fields[place["company"]] for fields in current.values()}:
        own = [f for f in current.values() if f[place["company"]] == company]
        rows = [r for r in report if r.company == company]
        assert sum(r.complaints for r in rows) == len(own)
        assert sum(r.untimely for r in rows) == sum(f[place["timely"]] == "No" for f in own)
        assert sum(r.in_progress for r in rows) == sum(f[place["company_response"]] == "In progress" for f in own)


def test_order_and_repeats_of_exports_change_nothing(spark, data_root, scratch):
    lines = pq.read_table(f"{data_root}/odd/complaint_exports.parquet").to_pylist()
    exports = sorted({r["export_id"] for r in lines})
    random.Random(3).shuffle(exports)
    for part in (exports[:2], exports[2:], exports[:1]):
        # The last part brings an export that came before once more.
        write(spark, scratch, [r for r in lines if r["export_id"] in part])
        streamed = export_jobs.stream_complaint_store(spark, scratch)
    assert rows_of(streamed) == rows_of(export_jobs.stream_complaint_store(spark, f"{data_root}/odd"))

    for part in (exports[:3], exports, exports):
        write(spark, scratch, [r for r in lines if r["export_id"] in part], mode="overwrite")
        merged = export_jobs.complaint_history(spark, scratch)
        if part == exports:
            assert rows_of(merged) == rows_of(export_jobs.complaint_history(spark, f"{data_root}/odd"))


def test_no_exports(spark, scratch):
    write(spark, scratch, [])
    for name in JOBS:
        assert getattr(export_jobs, name)(spark, scratch).count() == 0
