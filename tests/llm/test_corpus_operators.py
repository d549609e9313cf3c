"""Corpus operators against brute force, exact round trips and held-out labels, on small invented rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from narrata.llm import boilerplate, bpe, contamination, gated_model, licenses, near_duplicates, neighbours, quality, recurrent_lm, secrets, url_rules

# Invented words, so that the texts can't be mistaken for real ones.
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "tu", "vi", "ze"]
DOCS = "doc_id long, text string, source string, sketch string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def texts(rows: list[tuple]) -> list[tuple]:
    """Rows of documents, with a column whose name operators use inside."""
    return [(*row, f"s{row[0] or 0}"[:3], "own") if len(row) == 2 else (*row, "own") for row in rows]


def shingles(text: str | None, width: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + width]) for i in range(max(len(found) - width + 1, 1))} if found else set()


def expected_groups(rows: list[tuple], width: int, percent: int) -> dict:
    sets = {i: shingles(t, width) for i, t, *_ in rows if i is not None}
    alike = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and sets[b] and alike(sets[a], sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    rows: list[tuple] = [(900, None), (901, ""), (902, " \n"), (903, "ba"), (904, "BA"), (905, "ba ke")]
    for group in range(6):
        base = words(rng, 120)
        for copy in range(rng.randint(1, 12)):
            edited = list(base)
            for _ in range(copy % 5):
                edited[rng.randrange(len(edited))] = "x" + str(rng.randrange(999))
            rows.append((group * 20 + copy, " ".join(edited)))
    frame = spark.createDataFrame(texts([*rows, (None, "ba ke lo")]), DOCS)
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(frame, width=width, percent=percent).collect()}
    assert {i: r.component_id for i, r in found.items() if i is not None} == expected_groups(rows, width, percent)
    assert all(r.n_shingles == len(shingles(t, width)) for i, t in rows for r in [found[i]])
    assert found[None].component_id is None and found[None].kept


def test_large_group_around_one_document(spark):
    """Copies that are similar to the first document, but hardly to each other, and copies of a copy."""
    rng = random.Random(5)
    base = words(rng, 150)
    rows = [(0, " ".join(base))]
    for copy in range(1, 160):
        edited = list(base)
        for place in rng.sample(range(0, 150, 4), 3):
            edited[place] = f"x{copy}y{place}"
        rows.append((copy, " ".join(edited)))
    further = rows[7][1].split()
    for place in (2, 50, 98):
        further[place] = f"z{place}"
    rows.append((500, " ".join(further)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts(rows), DOCS), width=3, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == expected_groups(rows, 3, 85)


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    definition = bpe.read_definition()
    reference = Tokenizer.from_str(definition)
    rng = random.Random(1)
    odd = [None, "", " ", "  a", "a  b ", "\n\n x\t y", "aaaaaaa", "it's we'll", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
           "ça — naïve\u00a0½ x²", "日本語 テスト", "🙂🙂 ok", "\x1c\x85 a", "x" * 3000]
    mixed = ["".join(rng.choices("ab 's\n1é,.<|", k=rng.randint(1, 60))) for _ in range(300)]
    rows = list(enumerate([*odd, *mixed, " ".join(words(rng, 5000))]))
    frame = spark.createDataFrame(texts(rows), DOCS)
    decoded = bpe.decode_tokens(bpe.encode_texts(frame, definition), definition)
    found = {r.doc_id: r for r in decoded.collect()}
    for i, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(found[i].tokens), "<u4").tolist() == ids, text
        assert found[i].decoded == reference.decode(ids, skip_special_tokens=False)


def test_licence_phrases_and_expressions(spark):
    rows = [
        (1, "Released under the MIT License. again under the mit license"),
        (2, "SPDX-License-Identifier: (GPL-3.0-or-later WITH Classpath-exception-2.0 OR MIT) AND BSD-3-Clause"),
        (3, "Apache License, Version 2.0"), (4, None), (5, ""), (6, "thunder the mit license"),
    ]
    found = {r.doc_id: r for r in licenses.find_licences(spark.createDataFrame(texts(rows), DOCS)).collect()}
    assert found[1].places == [1, 6] and found[1].notice_labels == ["mit"] and found[1].n_words == 10
    assert found[2].labels == ["bsd-3-clause", "gpl-3", "mit"] and found[2].notice_labels == [] and found[2].restriction == 0.1
    assert found[3].notice_labels == ["apache-2"]
    assert all(found[i].labels == [] and found[i].restriction == 0 for i in (4, 5, 6))
    assert licenses.evaluate("MIT AND GPL-2.0 OR MIT") == ({"mit", "gpl-2"}, 0.1)
    assert licenses.evaluate("MIT AND (GPL-2.0 OR AGPL-3.0)") == ({"mit", "gpl-2", "agpl"}, 0.7)
    assert licenses.evaluate("MIT OR") is None and licenses.evaluate("(MIT") is None and licenses.evaluate("") is None


def plain_places(text: str, phrase: str) -> list[int]:
    found, wanted = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)), phrase.split()
    return [i for i in range(len(found)) if found[i : i + len(wanted)] == wanted]


def test_licence_places_equal_a_plain_search(spark):
    """Notices among words that begin or end them, other scripts and odd signs."""
    rng = random.Random(13)
    parts = [*licenses.NOTICES, "Under the", "MIT", "license", "CC-BY-NC", "version 2", "İ é ſ", "日本 cc", "\0by\n", "under the mit", "K"]
    rows = [(i, rng.choice([" ", ", "]).join(rng.choices(parts, k=i))) for i in range(60)]
    for r in licenses.find_licences(spark.createDataFrame(texts(rows), DOCS)).collect():
        expected = {label: plain_places(rows[r.doc_id][1], phrase) for phrase, label in licenses.NOTICES.items()}
        assert sorted(r.places) == sorted(place for places in expected.values() for place in places)
        assert r.notice_labels == sorted(label for label, places in expected.items() if places)


def test_longest_licence_phrase_gives_the_label(spark):
    cases = {
        "GNU Lesser General Public License version 3": (["lgpl"], 0.5),
        "GNU Affero General Public License, version 3": (["agpl"], 0.8),
        "GNU General Public License version 3": (["gpl-3"], 0.7),
        "Lesser General Public License version 2.1 or General Public License version 2": (["gpl-2", "lgpl"], 0.7),
    }
    found = {r.doc_id: r for r in licenses.find_licences(spark.createDataFrame(texts(list(enumerate(cases))), DOCS)).collect()}
    assert [(found[i].labels, found[i].restriction) for i in range(len(cases))] == list(cases.values())


def test_many_licence_notices_take_linear_time():
    """Sixteen times the notices would take over 200 times as long if each were counted from the beginning."""
    def seconds(notices: int) -> float:
        batch = pa.RecordBatch.from_pydict({"id": [1], "text": ["ba ke under the MIT license lo " * notices]})
        began = time.perf_counter()
        (found,) = licenses._scan(licenses.NOTICES, licenses.FURTHER_NOTICES)([batch])
        assert found.column("places").to_pylist() == [list(range(2, 7 * notices, 7))]
        return time.perf_counter() - began

    assert seconds(80_000) < 60 * min(seconds(5_000) for _ in range(3))


def test_benchmark_passages_are_found_with_edits(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, 40)), "x") for i in range(12)]
    rows = []
    for i, text, _ in items:
        near = list(text)
        for place in range(60, len(near), 60):
            near[place] = "q"
        rows += [
            (i * 10, " ".join(words(rng, 90)) + " É " + text + " " + " ".join(words(rng, 50))),
            (i * 10 + 1, " ".join(words(rng, 50)) + " " + "".join(near).upper().replace(" ", ",  ")),
            (i * 10 + 2, " ".join(words(rng, 300))),
        ]
    frame = spark.createDataFrame(texts([*rows, (997, None), (998, ""), (999, "ba")]), DOCS)
    benchmark = spark.createDataFrame([*items, (50, None, "x"), (51, "", "x"), (None, "ba ke lo", "x")], "item_id long, text string, id string")
    found = contamination.find_passages(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i * 10 + k, i) for i in range(12) for k in (0, 1)}
    whole = dict(rows)
    assert all(whole[r.doc_id][r.first_char : r.end_char] == items[r.item_id][1] for r in found if r.doc_id % 10 == 0)
    assert contamination.find_passages(frame, benchmark.limit(0)).count() == 0


def test_every_stretch_of_an_item_is_found():
    rng = random.Random(12)
    item = " ".join(words(rng, 60))
    passages = contamination.Passages([(7, item)])
    around = " ".join(words(rng, 40))
    for start in range(len(item) - 99):
        text = f"{around} {item[start : start + 100]} {around}"
        found = passages.search(contamination.plain(np.frombuffer(text.encode(), np.uint8))[0])
        assert {hit[0] for hit in found} == {7}, start
        # Passages that reach over the excerpt's ends by a few edits are found as well.
        assert all(abs(hit[1] - len(around) - 1) <= 15 for hit in found)
    short = f"{around} {item[30:110]} {around}"
    assert not passages.search(contamination.plain(np.frombuffer(short.encode(), np.uint8))[0])


def test_short_items_are_found_as_whole_words():
    passages = contamination.Passages([(1, "Who was Zeba Kelo?"), (2, "Ba?"), (3, "who was zeba"), (4, "?!"), (5, "x" * 39)])
    found = lambda text: sorted(passages.search(contamination.plain(np.frombuffer(text.encode(), np.uint8))[0]))
    assert found("Lo: who was  Zeba Kelo") == [(1, 3, 20, 0), (3, 3, 15, 0)]
    assert found("ba") == [(2, 0, 2, 0)] and found("who was zebas kelo") == found("bab") == found("") == []
    assert found("x" * 39) == [(5, 0, 39, 0)] and found("x" * 40) == []


def test_quality_is_learnt_from_labels(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        good = i % 4 > 0
        rows.append((i, " ".join(w if good else w + "###" for w in words(rng, rng.randint(5, 60)))))
        if i % 3:
            labels.append((i, int(good)))
    frame = spark.createDataFrame(texts([*rows, (500, None), (501, "")]), DOCS)
    marks = spark.createDataFrame([*labels, (None, 1), (4, None), (7, 0), (7, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(frame, quality.fit_quality(frame, marks)).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 4 > 0) for i in range(0, 400, 3)]) > 0.97
    assert 0 <= scores[500] == scores[501] <= 1
    alone = quality.score_quality(frame, quality.fit_quality(frame, marks.limit(0)))
    assert {r.score for r in alone.collect()} == {0.5}


def test_network_gradient_and_lanes():
    rng = np.random.default_rng(0)
    network = gated_model.Network({k: v.astype(float) for k, v in gated_model.initial(rng.integers(0, 9, gated_model.SYMBOLS)).items()})
    lengths = np.array([7, 3, 1])
    symbols = rng.integers(0, gated_model.SYMBOLS, 11)
    seen = {}
    network._update = lambda grads, *_: seen.update(grads)
    network.read(symbols, lengths, learn=True)
    for name, grad in seen.items():
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old, losses = network.weights[name][place], []
        for change in (0.01, -0.01):
            network.weights[name][place] = old + change
            losses.append(-network.read(symbols, lengths, learn=False).sum(dtype=float))
        network.weights[name][place] = old
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(grad[place], rel=0.01)
    # A document's probability doesn't depend on the others, or on where windows end.
    long = rng.integers(0, gated_model.SYMBOLS, 100)
    together = network.read(np.concatenate([long, symbols]), np.array([100, 7, 3, 1]), learn=False)
    assert together[:100] == pytest.approx(network.read(long, np.array([100]), learn=False), abs=1e-4)


def test_language_model_beats_word_counts_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        cycle = ["ba", "ke", "lo", "mi"] if i % 2 else ["nu", "ra", "so", "tu"]
        rows.append((i, " ".join(itertools.islice(itertools.cycle(cycle), rng.randint(20, 200)))))
    frame = spark.createDataFrame(texts([*rows, (900, None), (901, "unseen words")]), DOCS)
    found = {r.doc_id: r for r in recurrent_lm.score_documents(frame, F.col("doc_id") % 5 == 0).collect()}
    train = [w for i, t in rows if i % 5 for w in [*t.split(), None]] + ["unseen", "words", None]
    counts = {w: train.count(w) for w in set(train)}
    total = len(train) + len(counts) + 1
    assert found[0].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in [*rows[0][1].split(), None]))
    assert found[900].n_tokens == 1 and found[900].train_tokens == len(train)
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    nothing = recurrent_lm.score_documents(frame.limit(3), F.lit(True)).collect()
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in nothing)


def test_secrets_are_told_from_numbers(spark):
    # All keys and numbers are made up for the test.
    rows = []
    for i in range(60):
        key = hashlib.sha1(str(i).encode()).hexdigest()
        rows.append((i, f'ba ke token = "{key}" lo' if i % 2 else f"ba ke card {4000000000000000 + i * 7919} lo"))
    frame = spark.createDataFrame(texts([*rows, (98, None), (99, "")]), DOCS)
    candidates = secrets.find_candidates(frame)
    assert candidates.count() == 60
    known = candidates.where("doc_id < 40").withColumn("label", F.col("doc_id") % 2)
    judged = secrets.judge_candidates(candidates.where("doc_id >= 40"), known).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in judged)
    assert {r.score for r in secrets.judge_candidates(candidates, known.limit(0)).collect()} == {0.5}


def test_every_assigned_value_is_a_candidate(spark):
    # All passwords and keys are made up for the test.
    cases = {
        'ba ke password = "ba ke!" lo': ["ba ke!"],
        "x7 lo db_password: x7, user: ba": ["x7"],
        """{"secret": "a'b", 'token': ''}""": ["a'b"],
        "PWD=#%&;\nke": ["#%&"],
        "ba kelomiNURAsotuVIze ke": ["kelomiNURAsotuVIze"],
        "password = 'ba": ["ba"],
        "ba ke lo": [],
    }
    found = secrets.find_candidates(spark.createDataFrame(texts(list(enumerate(cases))), DOCS)).collect()
    for i, (text, expected) in enumerate(cases.items()):
        own = [r for r in found if r.doc_id == i]
        assert [r.candidate for r in own] == expected, text
        assert all(text[r.first_char :].startswith(r.candidate) for r in own)
        assert all(r.secret_word == r.assigned == 1 for r in own if len(r.candidate) < 16)


def test_long_strings_stand_where_a_plain_search_finds_them(spark):
    """Also in a text with thousands of them, beside signs of several bytes, and in rows that repeat."""
    rng = random.Random(14)
    parts = ["é😀", "ba", "\n", "ke,", "0123456789abcdef", "kelomiNURAsotuVIze", "a" * 70, "日本"]
    rows = [(i % 30, " ".join(rng.choices(parts, k=i % 30))) for i in range(60)]
    rows.append((100, "".join(f"made/up/{i:09d}😀" for i in range(20_000))))
    found = spark.createDataFrame(texts(rows), DOCS)
    expected = []
    for i, text in rows:
        places = {}
        for match in re.finditer(secrets.CANDIDATE, text):
            places.setdefault(match[0], match.start())
        expected += [(i, value, at, text[max(at - 1, 0) : at], text[at + len(value) :][:1]) for value, at in places.items()]
    own = secrets.find_candidates(found).select("doc_id", "candidate", "first_char", "before", "after").collect()
    assert sorted((r.doc_id, r.candidate, r.first_char, r.before[-1:], r.after[:1]) for r in own) == sorted(expected)


def test_url_rules(spark):
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    cases = {
        "https://A.Example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://notcom/de/": ("notcom", "/de/", None, "allow"),
        "x://b.com/de/://c.org/": ("b.com", "/de/://c.org/", "com/de/", "block"),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own", 1) for u in [*cases, None]], "url string, rule string, labels int")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in found)
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_nearest_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 24)) + rng.standard_normal((10, 24))[rng.integers(0, 10, 1500)]
    vectors[40:70] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, [1.0] * 24), (2004, [])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), nearest=10).collect()
    hits = 0
    for query in range(0, 1500, 20):
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1500), -np.round(score, 9))) if i != query][:10]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, 11))
        hits += len(set(best) & {i for _, i in own})
    assert hits / 750 >= 0.9 and len(found) == 750


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(8)
    notice = "please accept all our biscuits now"
    rows = [(i, "\n".join([notice, *(" ".join(words(rng, 8)) for _ in range(4))]), f"site{i % 15}") for i in range(60)]
    copied = "\n".join(" ".join(words(rng, 9)) for _ in range(5))
    rows += [(100 + i, copied, f"site{i % 15}") for i in range(60)] + [(200, None, "a"), (201, "", None), (None, notice, "b")]
    frame = spark.createDataFrame(texts(rows), DOCS)
    found = boilerplate.remove_boilerplate(frame).collect()
    assert len(found) == len(rows) and found[0].sketch == "own"
    cleaned = {r.doc_id: r for r in found}
    assert all(cleaned[i].text == t.split("\n", 1)[1] and cleaned[i].lines_removed == 1 for i, t, _ in rows[:60])
    assert all(cleaned[100 + i].text == copied for i in range(60))
    assert cleaned[200].text is None and cleaned[201].text == "" and cleaned[None].text == ""


def test_boilerplate_beside_copies_and_in_blocks(spark):
    """A notice goes however often one page with it is copied, and so do shared lines that stand together."""
    rng = random.Random(9)
    line = lambda: " ".join(words(rng, 9))
    notice, block, page, article = line(), [line() for _ in range(20)], [line() for _ in range(5)], [line() for _ in range(8)]
    rows = [(i, "\n".join([notice, line(), line()]), f"site{i % 15}") for i in range(40)]
    rows += [(100 + i, "\n".join([notice, *page]), f"site{i % 15}") for i in range(400)]
    rows += [(600 + i, "\n".join([*block, line()]), f"site{i % 12}") for i in range(24)]
    for i in range(200):
        edited = [text.split() for text in article]
        edited[i % 8][i % 9] = f"x{i}"
        rows.append((700 + i, "\n".join(map(" ".join, edited)), f"site{i % 15}"))
    cleaned = {r.doc_id: r for r in boilerplate.remove_boilerplate(spark.createDataFrame(texts(rows), DOCS)).collect()}
    expected = lambda i: 1 if i < 600 else 20 if i < 700 else 0
    assert {i: cleaned[i].lines_removed for i, *_ in rows} == {i: expected(i) for i, *_ in rows}


def test_short_boilerplate_goes(spark):
    """Menu words and lines without spaces count like any other line; blank lines stay."""
    rng = random.Random(10)
    rows = [(i, "\n".join(["Sign in", "", "著作権所有", " ".join(words(rng, 9))]), f"site{i % 12}") for i in range(36)]
    cleaned = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(spark.createDataFrame(texts(rows), DOCS)).collect()}
    assert cleaned == {i: "\n" + text.split("\n")[3] for i, text, _ in rows}


def test_notice_below_bylines_goes(spark):
    """Dated bylines begin like each other on all sites, and some are equal; that makes no document a copy of another."""
    rng = random.Random(11)
    notice = " ".join(words(rng, 12))
    rows = []
    for i in range(100):
        byline = "Published on 2024-01-05 by the editors" if i % 2 else f"Published on 2024-01-05 by {' '.join(words(rng, 5))}"
        rows.append((i, "\n".join([byline, f"Published on 2024-01-05 by us: {' '.join(words(rng, 20))}", notice]), f"site{i % 25}"))
    frame = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, source string, _id string")
    cleaned = boilerplate.remove_boilerplate(frame).collect()
    assert len(cleaned) == 100 and all(notice not in r.text and r._id == "own" and r.lines_removed == 1 + r.doc_id % 2 for r in cleaned)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert recurrent_lm.score_documents(docs, F.lit(False)).count() == 0
    assert licenses.find_licences(docs).count() == 0
    assert boilerplate.remove_boilerplate(docs).count() == 0
    assert secrets.find_candidates(docs).count() == 0
    definition = bpe.read_definition()
    assert bpe.decode_tokens(bpe.encode_texts(docs, definition), definition).count() == 0
