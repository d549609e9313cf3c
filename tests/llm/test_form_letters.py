"""Large groups of near duplicates that share one template, against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import pytest

from narrata.llm import near_duplicates
from tests.llm.test_corpus_operators import DOCS, shingles, texts, words


def form_letters(pairs: int) -> list[tuple]:
    """Letters with a common text; each has one partner that shares its own part too, but for one word."""
    rng = random.Random(12)
    common, rows = words(rng, 138), []
    for pair in range(pairs):
        own = [f"own{pair}x{i}" for i in range(34)]
        for side in range(2):
            body = [*common[:70], *own, *common[70:]]
            for place in (20 + side, 120 + 9 * side, 140 - 11 * side):
                body[place] = f"edit{pair}x{side}x{place}"
            rows.append((pair * 2 + side, " ".join(body)))
    return rows


def check_all_pairs_found(spark, rows: list[tuple]) -> None:
    sets = {i: shingles(text, 3) for i, text in rows}
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    assert [p for p in itertools.combinations(sets, 2) if alike(*p)] == [(i, i + 1) for i in range(0, len(rows), 2)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts(rows), DOCS), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in sets}


@pytest.mark.parametrize("medium", [near_duplicates.MEDIUM_NODE, 130])
def test_every_partner_is_found(spark, monkeypatch, medium):
    """Also where nodes are too large for one comparison and are branched or cut into cells."""
    monkeypatch.setattr(near_duplicates, "MEDIUM_NODE", medium)
    check_all_pairs_found(spark, form_letters(300 if medium > 130 else 150))


def test_cells_alone_find_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEDIUM_NODE", 90)
    monkeypatch.setattr(near_duplicates, "DEPTH", 0)
    check_all_pairs_found(spark, form_letters(120))


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(1, "one two three four"), (1, "one two three four"), (2, "one two three four"), (3, None), (3, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts(rows), DOCS), width=3, percent=85).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(1, 1, False), (1, 1, True), (2, 1, False), (3, 3, True), (3, 3, True)]
