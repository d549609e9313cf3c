"""Ranked search, packing and token alignment against plain versions, on small invented rows."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from narrata.llm import alignment, packing, ranked_search
from narrata.llm.vocabularies import byte_level, read_vocabulary, word_pieces

# The extra columns have names that the operators use inside.
COLUMNS = "doc_id long, text string, row long, id string, terms string, tokens string"


def texts(rng: random.Random) -> list[tuple]:
    """Invented words with frequent and rare ones, odd signs, copies and empty texts."""
    words = [f"w{n}" for n in range(40)] + ["Ärger", "naïve", "你好", "DON'T", "a_b", "x\n\ny", " ", "<|endoftext|>", "<s>", "▁"]
    weights = [1 / (n + 1) for n in range(len(words))]
    rows = [(n, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300])))) for n in range(60)]
    return [*rows, *((100 + n, rows[0][1]) for n in range(15)), (200, None), (201, ""), (202, " \t"), (203, "--- ...")]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, 7, "x", "y", "z") for i, t in rows], COLUMNS)


def test_ranked_search_equals_sql(spark):
    rng = random.Random(1)
    rows = texts(rng)
    items = [(n, rng.choice([rows[n][1], "w1 W1 w7", "w39 ärger"])) for n in range(12)] + [(50, None), (51, ""), (52, "unknown"), (53, "w3")]
    found = ranked_search.search(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    with duckdb.connect() as db:
        db.register("documents", pd.DataFrame(rows, columns=["doc_id", "text"]))
        db.register("benchmark", pd.DataFrame(items, columns=["item_id", "text"]))
        expected = db.sql(ranked_search.RANKING_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_ranked_search_on_odd_tables_equals_sql(spark, data_root):
    folder = f"{data_root}/odd"
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = db.sql(ranked_search.RANKING_SQL).fetchall()
    assert sorted(map(tuple, ranked_search.ranked_documents(spark, folder).collect())) == sorted(expected)


def test_ranked_search_without_rows_or_with_repeated_ids(spark):
    items = spark.createDataFrame([(1, "w1 w2")], "item_id long, text string")
    assert ranked_search.search(frame(spark, []), items).count() == 0
    assert ranked_search.search(frame(spark, [(1, "w1")]), items.limit(0)).count() == 0
    twice = frame(spark, [(1, "w1"), (1, "w1"), (None, "w1 w2"), (3, "w5"), (4, "w6"), (5, "w7"), (6, "w8")])
    assert [r.doc_id for r in ranked_search.search(twice, items).orderBy("rank").collect()] == [None, 1, 1]


def check_sequences(pieces: list, sizes: dict, limits: packing.Limits) -> None:
    """Every token lies in one piece, sequences have no gaps and keep the limits."""
    places, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        places[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans, size in ((places, sizes), (sequences, None)):
        for key, own in spans.items():
            end = 0
            for start, length in sorted(own):
                assert start == end and length > 0
                end += length
            assert end == size[key] if size else end == limits.tokens or end & (end - 1) == 0
    assert all(len(own) <= limits.segments for own in sequences.values())
    assert set(places) == {key for key, size in sizes.items() if size}


def test_packed_texts_lose_no_token(spark):
    rows = [*texts(random.Random(2)), (300, "w1 " * 9000)]
    ranks = read_vocabulary("byte_bpe_50k.tiktoken")
    tokens = {i: [*byte_level(ranks).encode(t or "", special=True), 1] for i, t in rows}
    limits = packing.Limits(tokens=512, segments=5)
    found = packing.pack_examples(packing.tokenized(frame(spark, rows), ranks), limits).collect()
    check_sequences(found, {i: len(t) for i, t in tokens.items()}, limits)
    for p in found:
        assert np.frombuffer(p.tokens, "<u4").tolist() == tokens[p.doc_id][p.start : p.start + p.length]
        assert p.example_tokens == len(tokens[p.doc_id])


def test_packing_keeps_the_limit_of_loss_bearing_tokens(spark):
    rng = np.random.default_rng(3)
    rows = [(n, np.arange(size, dtype="<u4").tobytes(), (rng.random(size) < 0.6).astype(np.uint8).tobytes()) for n, size in enumerate(rng.integers(0, 300, 80).tolist())]
    limits = packing.Limits(tokens=128, segments=4, loss_tokens=64)
    examples = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, tokens binary, loss binary")
    found = packing.pack_examples(examples, limits, loss_col="loss").collect()
    check_sequences(found, {i: len(t) // 4 for i, t, _ in rows}, limits)
    bearing = Counter()
    for p in found:
        bearing[p.sequence_id] += sum(rows[p.doc_id][2][p.start : p.start + p.length])
    assert max(bearing.values()) <= 64
    assert packing.pack_examples(examples.limit(0), limits).count() == 0


def plain_alignment(text: str | None, left, right) -> tuple[list, str]:
    """Links and groups of one text, by walking along both sides."""
    if not text:
        return [], ""
    spaced, a, b = f" {text}".encode(), left.encode(f" {text}", special=False), right.encode(text)
    pieces = [right.id_to_piece(i) for i in b]
    sides = (
        [left.tokens.letters[left.tokens.starts[i] :][: left.tokens.lengths[i]].tobytes() for i in a],
        [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)],
    )
    if any(b"".join(side) != spaced for side in sides):
        return [], ""
    owner = [[k for k, part in enumerate(side) for _ in part] for side in sides]
    links = dict.fromkeys(zip(*owner, strict=True))
    groups, own = [], ([], [])
    for at, (i, j) in enumerate(zip(*owner, strict=True)):
        ends = [at + 1 == len(spaced) or owner[side][at + 1] != k for side, k in enumerate((i, j))]
        own[0].extend([str(a[i])] * ends[0])
        own[1].extend([str(b[j])] * ends[1])
        if all(ends):
            groups.append("|".join(map(",".join, own)))
            own = ([], [])
    return [(a[i], b[j]) for i, j in links], ";".join(groups)


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 20])
def test_alignment_equals_a_walk_along_both_sides(spark, broadcast_pairs):
    ranks, model = read_vocabulary("byte_bpe_50k.tiktoken"), read_vocabulary("piece_bpe_32k.model")
    rows = texts(random.Random(4))
    expected = {i: plain_alignment(t, byte_level(ranks), word_pieces(model)) for i, t in rows}
    aligned = alignment.align_tokens(frame(spark, rows), ranks, model).persist()
    found = {r.doc_id: r for r in aligned.collect()}
    for i, (links, groups) in expected.items():
        assert found[i].groups == groups and found[i].n_links == len(links)
        assert {(p.a, p.b): p.n for p in found[i].links} == Counter(links)
        assert found[i].n_groups == (groups.count(";") + 1 if groups else 0)
    assert not found[200].links and any("▁" in (t or "") and not found[i].n_a for i, t in rows)

    rows_with = Counter(pair for links, _ in expected.values() for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in rows_with.items():
        most[a] = max(most[a], n)
    rated = {r.doc_id: (r.n_best, r.count_sum) for r in alignment.rate_links(aligned, "doc_id", broadcast_pairs).collect()}
    aligned.unpersist()
    assert rated == {
        i: (sum(rows_with[p] == most[p[0]] for p in links), sum(rows_with[p] for p in links)) for i, (links, _) in expected.items() if links
    }


def test_pieces_of_a_merge_give_what_one_merge_gives():
    rng = np.random.default_rng(5)
    for size in (0, 1, 3, 50):
        a, b = (np.append(np.sort(rng.choice(99, min(size, 60), replace=False)), 100)[: size + 1] for _ in range(2))
        whole = alignment.merge_ends(a, b)
        for work in (1, 2, 7):
            assert all(np.array_equal(x, y) for x, y in zip(whole, alignment.merge_ends(a, b, work), strict=True))
        assert len(whole[0]) == len(np.union1d(a, b)) and whole[2].sum() == len(np.intersect1d(a, b))


def test_encoding_of_very_long_white_space():
    vocabulary = byte_level(read_vocabulary("byte_bpe_50k.tiktoken"))
    began = time.process_time()
    for text in (" " * 1_200_000, "a" + "\n" * 1_200_000 + "b", " " * 1_200_000 + "<|endoftext|>x"):
        assert vocabulary.tokens.join(np.array(vocabulary.encode(text, special=True))).tobytes().decode() == text
    short = "a" + " " * 120_000 + "b"
    assert vocabulary.encode(short, special=False) == vocabulary._words.encode_ordinary(short)
    assert time.process_time() - began < 60
