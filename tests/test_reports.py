"""Reports over corpus, topics and requests, recounted in plain Python or held to their laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from narrata.plans import (
    annotation_jobs,
    corpus_jobs,
    topic_jobs,
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def annotated(spark, tables):
    return annotation_jobs.annotate_complaints(spark, tables).collect()


@pytest.fixture(scope="module")
def topics(spark, tables):
    return {r["complaint_id"]: r["topic"] for r in topic_jobs.fit_complaint_topics(spark, tables).collect()}


@pytest.fixture(scope="module")
def categories(spark, tables):
    return {r["complaint_id"]: r["category"] for r in corpus_jobs.build_complaint_corpus(spark, tables).collect()}


def test_lexicon_report_lists_repeated_entries(spark, tables):
    report = {(r["lexicon"], r["entry"]): r for r in annotation_jobs.validate_lexicons(spark, tables).collect()}
    for table, entry, value in [("lemma_forms", "form", "lemma"), ("pos_lexicon", "word", "tag")]:
        values = defaultdict(list)
        for r in spark.read.parquet(f"{tables}/{table}.parquet").collect():
            values[r[entry]].append(r[value])
        repeated = {e: v for e, v in values.items() if len(v) > 1}
        assert {e for lexicon, e in report if lexicon == table} == set(repeated)
        for e, v in repeated.items():
            row, known = report[table, e], sorted({x for x in v if x is not None})
            assert (row["entry_rows"], row["values"]) == (len(v), known)
            assert row["chosen"] == (known[0] if known else None)


def test_term_statistics_equal_a_recount(spark, tables, annotated):
    counts = Counter(t for r in annotated for t in r["all_tokens"])
    total = sum(counts.values())
    size = annotation_jobs.approx_vocabulary_size(spark, tables).first()
    assert (size["documents"], size["tokens"]) == (len(annotated), total)
    assert size["distinct_terms"] == pytest.approx(len(counts), rel=0.05)
    frequent = {r["term"]: r["estimated_count"] for r in annotation_jobs.frequent_terms_approx(spark, tables).collect()}
    assert frequent == {t: n for t, n in counts.items() if n >= 0.001 * total}


def test_topic_breakdowns_count_every_document(spark, tables, topics, categories):
    expected = Counter((categories[k], t) for k, t in topics.items())
    crosstab = topic_jobs.category_topic_crosstab(spark, tables).collect()
    assert {(r["category"], r["topic"]): r["documents"] for r in crosstab} == expected
    for job, group in [(topic_jobs.category_topic_crosstab, "category"), (topic_jobs.company_topic_share, "company")]:
        shares = defaultdict(float)
        for r in job(spark, tables).collect():
            shares[r[group]] += r["share"]
        assert all(s == pytest.approx(1) for s in shares.values())
    months = Counter()
    for r in topic_jobs.monthly_topic_counts(spark, tables).collect():
        months[r["month"]] += r["documents"]
    by_category = Counter()
    for r in corpus_jobs.monthly_category_counts(spark, tables).collect():
        by_category[r["month"]] += r["documents"]
    assert months == by_category
    assert sum(months.values()) == len(topics)
