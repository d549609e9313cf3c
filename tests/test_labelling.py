"""Product and theme labels, backtests by year, and features kept up to date with exports."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from narrata.plans import labelling_jobs
from narrata.plans.project import KEY, ComplaintProject
from narrata.sources.records import RECORD_SCHEMA
from tests.test_exports import rows_of, write

LEXICONS = ["stop_words", "lemma_forms", "pos_lexicon"]
VISITS = ["branch", "phone", "letter"]


def link_tables(source: str, folder: str, names: list[str]) -> None:
    for name in names:
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")


def complaint(number: int, text: str, product: str | None, date: str) -> tuple:
    source = {"complaint_what_happened": text, "product": product, "date_received": date}
    fields = RECORD_SCHEMA["_source"].dataType.names
    values = {"_id": f"{number:04}", "_index": "i", "_type": "t", "_source": tuple(source.get(f) for f in fields)}
    return tuple(values.get(f) for f in RECORD_SCHEMA.names)


def made_up_complaints(products: dict[str, str], years: range, each: int) -> list[tuple]:
    """Complaints made up for the test; each product has words of its own."""
    rows = []
    for year in years:
        for product, words in products.items():
            rows += [complaint(len(rows) + i, f"{words} {VISITS[i % 3]}", product, f"{year}-05-01") for i in range(each)]
    return rows


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_products_are_predicted_from_other_folds(spark, data_root, size):
    folder = f"{data_root}/{size}"
    rows = labelling_jobs.predict_complaint_products(spark, folder).collect()
    p = ComplaintProject(spark, folder)
    assert sorted(r[KEY] for r in rows) == sorted(r[KEY] for r in p.corpus().select(KEY).collect())
    found = {}
    for r in pq.read_table(f"{folder}/complaint_records.parquet").to_pylist():
        found.setdefault(r["_id"], set()).add(r["_source"]["product"])
    products = {key: min((v for v in values if v is not None), default=None) for key, values in found.items()}
    assert all(r["product"] == products[r[KEY]] for r in rows)
    known = [r for r in rows if r["product"] is not None]
    right = sum(r["product"] == r["predicted_product"] for r in known)
    assert right > max(Counter(r["product"] for r in known).values())
    assert all(0 < r["confidence"] <= 1 for r in rows)


def test_a_product_has_no_say_in_its_own_prediction(spark, data_root, tmp_path):
    rows = made_up_complaints({"loan": "rate term loan", "card": "card fee limit"}, range(2020, 2022), 12)
    outcomes = []
    for turn, changed in enumerate([None, "something else"]):
        folder = tmp_path / str(turn)
        folder.mkdir()
        link_tables(f"{data_root}/odd", str(folder), LEXICONS)
        first = complaint(0, "rate term loan branch", changed, "2020-05-01")
        spark.createDataFrame([first, *rows[1:]], RECORD_SCHEMA).write.parquet(f"{folder}/complaint_records.parquet")
        outcomes.append({r[KEY]: r for r in labelling_jobs.predict_complaint_products(spark, str(folder)).collect()})
    before, after = (o["0000"] for o in outcomes)
    assert (before["product"], after["product"]) == (None, "something else")
    assert before["predicted_product"] == after["predicted_product"] == "loan"
    assert before["confidence"] == after["confidence"]


def test_models_age(spark, data_root, scratch):
    """A product that appears in 2022 is unknown to models of earlier years."""
    link_tables(f"{data_root}/odd", scratch, LEXICONS)
    old = made_up_complaints({"loan": "rate term loan", "card": "card fee limit"}, range(2020, 2023), 6)
    new = [complaint(1000 + i, f"wallet coin token {VISITS[i % 3]}", "wallet", "2022-07-01") for i in range(6)]
    undated = [complaint(2000, "rate term loan", "loan", "no date"), complaint(2001, "rate term loan", None, "2020-01-01")]
    spark.createDataFrame(old + new + undated, RECORD_SCHEMA).write.parquet(f"{scratch}/complaint_records.parquet")
    rows = {(r.trained_before, r.test_year): r for r in labelling_jobs.backtest_model_ageing(spark, scratch).collect()}
    assert sorted(rows) == [(2021, 2021), (2021, 2022), (2022, 2022)]
    assert [rows[k].documents for k in sorted(rows)] == [12, 18, 18]
    assert [rows[k].accuracy for k in sorted(rows)] == pytest.approx([1, 2 / 3, 2 / 3])
    assert [rows[k].baseline for k in sorted(rows)] == pytest.approx([1 / 2, 1 / 3, 1 / 3])


def test_one_product_is_the_prediction(spark, data_root, scratch):
    link_tables(f"{data_root}/odd", scratch, LEXICONS)
    rows = made_up_complaints({"loan": "rate term loan"}, range(2020, 2022), 5)
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch}/complaint_records.parquet")
    assert rows_of(labelling_jobs.backtest_model_ageing(spark, scratch)) == [(2021, 2021, 5, 1.0, 1.0)]
    told = labelling_jobs.predict_complaint_products(spark, scratch).collect()
    assert {(r.predicted_product, r.confidence) for r in told} == {("loan", 1.0)}
