"""Similar complaints, emerging terms, term sketches, carried names and label explanations, recounted in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from narrata.operators.topics import match_topics
from narrata.plans import annotation_jobs, topic_jobs
from narrata.plans.project import ComplaintProject


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def best(queries: dict, items: dict, n: int) -> dict:
    """For each query its ``n`` best items as ``[(similarity, item)]``, by comparing all pairs."""
    found = {}
    length = lambda v: np.sqrt(sum(w * w for w in v.values()))
    for query, asked in queries.items():
        scores = [(sum(w * held.get(t, 0) for t, w in asked.items()) / (length(asked) * length(held) or 1), i) for i, held in items.items() if asked and held]
        found[query] = sorted((s for s in scores if s[0] > 0), key=lambda s: (-round(s[0], 10), s[1]))[:n]
    return {q: s for q, s in found.items() if s}


def test_sketches_stay_within_their_error(spark, folder):
    exact: dict = {}
    for r in ComplaintProject(spark, folder).annotated().collect():
        for scope in (r.category, None):
            exact.setdefault(scope, Counter()).update(r.all_tokens)
    found: dict = {}
    for r in annotation_jobs.approx_term_frequencies_sketch(spark, folder).collect():
        found.setdefault(r.category, {})[r.term] = r.estimated_count
        assert r.total_tokens == exact[r.category].total() and r.sketch_bytes > 0
    for scope, counts in exact.items():
        total = counts.total()
        assert {t for t, n in counts.items() if n >= 0.001 * total} <= found[scope].keys()
        assert all(n >= counts[t] >= 0.0009 * total and n - counts[t] <= 0.0001 * total for t, n in found[scope].items())


def test_topics_match_one_to_one():
    rng = random.Random(2)
    for _ in range(30):
        shared = [[rng.randint(0, 3) for _ in range(4)] for _ in range(4)]
        total = lambda p: sum(shared[i][j] for i, j in enumerate(p))
        assert match_topics(shared) == list(min(permutations(range(4)), key=lambda p: (-total(p), p)))


def test_a_renumbered_fit_gets_its_names_back(spark, folder):
    project = ComplaintProject(spark, folder)
    old = project.topics()
    new = old.withColumn("topic", (old.topic + 2) % 5)
    carried = topic_jobs.carry_names(old, new, project.table("topic_names"), 5).collect()
    assert all(r.shared == r.documents for r in carried) and sorted(r.old_topic for r in carried) == list(range(5))
    assert all(r.old_topic == (r.topic - 2) % 5 for r in carried if r.documents)
    refit = topic_jobs.carry_topic_names_to_refit(spark, folder).collect()
    assert sum(r.documents for r in refit) == project.n_docs and len(refit) == 5
