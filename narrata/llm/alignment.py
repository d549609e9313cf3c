"""Alignment of the tokens that two tokenizers cut from the same text.

Both tokenizations end their tokens at ascending byte offsets. Merging the two
lists of ends gives everything: each stretch between neighbouring ends belongs
to one token of either side, which links the two, and where both sides end a
token a group closes. Merge-path partitioning cuts the merge into pieces of
equal work: a binary search along a diagonal finds how far either list has
come there, so no piece waits for another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.scratch import saved
from narrata.llm.slices import text_slices
from narrata.llm.vocabularies import TokenBytes, byte_level, read_vocabulary, word_piece_tokens, word_pieces

# Ends of both sides that one piece of a merge handles.
PIECE = 1 << 16
# Pairs of token ids whose ratings every task may hold; rarer pairs are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How far ``a`` and ``b`` have come after every ``work`` steps of merging them.

    Both are strictly ascending. Where equal ends would part, the second moves
    to the first, so that no end lies in two pieces.
    """
    steps = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        other = np.where(open_, steps - 1 - middle, 0)
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[other]) if len(a) and len(b) else open_ & False
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, steps - low
    if len(a) and len(b):
        parted = (i > 0) & (j < len(b)) & (a[np.maximum(i - 1, 0)] == b[np.minimum(j, len(b) - 1)])
        j = j + parted
    return i, j


def merge_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of two cuts of the same bytes, given by the ends of their parts.

    Returns for each overlap, from left to right, the part of ``a``, the part
    of ``b`` and whether both end with it.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    i, j = merge_cuts(a, b, work)
    for i0, i1, j0, j1 in zip(i[:-1].tolist(), i[1:].tolist(), j[:-1].tolist(), j[1:].tolist(), strict=True):
        both = np.sort(np.concatenate([a[i0:i1], b[j0:j1]]))
        last = np.append(both[1:] != both[:-1], True)[: len(both)]
        ends = both[last]
        shared = np.diff(np.flatnonzero(last), prepend=-1) == 2
        # A part that reaches beyond the piece is the next one of its side.
        found.append((i0 + np.searchsorted(a[i0:i1], ends), j0 + np.searchsorted(b[j0:j1], ends), shared))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


class _Names:
    """Token ids in decimal, followed by a comma, a bar or a semicolon."""

    def __init__(self, size: int) -> None:
        self.names = [f"{i}{sign}" for i in range(size) for sign in ",|;"]

    def join(self, codes: np.ndarray) -> str:
        return "".join(map(self.names.__getitem__, codes.tolist()))[:-1]


def _spells(tokens: TokenBytes, ids: np.ndarray, text: np.ndarray) -> bool:
    return int(tokens.lengths[ids].sum()) == len(text) and np.array_equal(tokens.join(ids), text)


def _align(ranks: bytes, model: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, right_tokens = byte_level(ranks), word_pieces(model), word_piece_tokens(model)
        n_left, n_right = len(left.tokens.lengths), len(right_tokens.lengths)
        names = _Names(max(n_left, n_right))
        none = np.zeros(0, np.int64)
        for part in text_slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            a, b = [], []
            for text, ids in zip(texts, right.encode(texts, num_threads=1), strict=True):
                spaced = np.frombuffer(f" {text}".encode(), np.uint8)
                own = np.array(left.encode(f" {text}", special=False), np.int64)
                ids = np.array(ids, np.int64)
                same = text and _spells(left.tokens, own, spaced) and _spells(right_tokens, ids, spaced)
                a.append(own if same else none)
                b.append(ids if same else none)
            n_a, n_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
            a, b = np.concatenate([none, *a]), np.concatenate([none, *b])
            i, j, shared = merge_ends(np.cumsum(left.tokens.lengths[a]), np.cumsum(right_tokens.lengths[b]))

            row = np.repeat(np.arange(len(texts)), n_a)[i]
            keys, counts = np.unique((row * n_left + a[i]) * n_right + b[j], return_counts=True)
            row_ends = np.searchsorted(keys, np.arange(len(texts) + 1) * (n_left * n_right))
            links = pa.StructArray.from_arrays(
                [pa.array(keys // n_right % n_left, pa.int32()), pa.array(keys % n_right, pa.int32()), pa.array(counts, pa.int32())], ["a", "b", "n"]
            )

            # In a group the tokens of the left side stand before those of the right.
            last_a, last_b = i[shared], j[shared]
            a_sizes, b_sizes = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
            codes = np.zeros(len(a) + len(b), np.int64)
            a_signs, b_signs = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            a_signs[last_a], b_signs[last_b] = 1, 2
            codes[np.arange(len(a)) + np.repeat(last_b + 1 - b_sizes, a_sizes)] = a * 3 + a_signs
            codes[np.arange(len(b)) + np.repeat(last_a + 1, b_sizes)] = b * 3 + b_signs
            ends = np.cumsum(n_a + n_b)
            groups = [names.join(codes[end - size : end]) for end, size in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)]

            per_row = lambda rows: pa.array(np.bincount(rows, minlength=len(texts)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), pa.array(n_a), pa.array(n_b), per_row(row[shared]), per_row(row),
                    pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(row_ends, pa.int32()), links),
                ],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )

    return run


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align byte-level BPE tokens (side a) with word pieces (side b), one row for each row of ``docs``.

    ``ranks`` and ``model`` are the contents of a rank file and of a
    SentencePiece model. Both encode the text behind one space, and strings of
    special tokens are plain text. Returns the id column and

    - ``n_a``, ``n_b``: tokens of either side,
    - ``groups``: ids of the tokens between common ends, as ``a1,a2|b1;a3|b2``,
      and ``n_groups``,
    - ``links``: the different pairs of ids that overlap, with ``n``, how
      often, and ``n_links``, the sum of these.

    A text that is null or empty, or that either side doesn't spell byte by
    byte (word pieces may normalise it), has no tokens: zeros, an empty string
    and no links. Rows that repeat are aligned each. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups string, links array<struct<a:int,b:int,n:int>>"
    )
    return texts.mapInArrow(_align(ranks, model), schema).withColumnRenamed("id", id_col)


def rate_links(aligned: DataFrame, row_col: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How common the links of each row are in the whole table.

    A pair of ids counts once for each row that holds it in ``links``. Returns
    for each value of ``row_col``, which must be unique, that has links:
    ``n_best``, the links whose pair is the most common one of its a token
    (ties included), and ``count_sum``, the sum of the pairs' counts over all links.

    Up to ``broadcast_pairs`` of the most common pairs go to all tasks. The
    rest, which are rare, are joined by a shuffle.
    """
    links = aligned.select(F.col(row_col).alias("row"), F.inline("links").alias("a", "b", "n"))
    counts = saved(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows")))
    most = counts.groupBy("a").agg(F.max("rows").alias("most"))
    rated = saved(counts.join(most, "a").select("a", "b", "rows", (F.col("rows") == F.col("most")).cast("int").alias("best"), F.floor(F.log2("rows")).alias("level")))

    least, room = 0, broadcast_pairs
    for level, pairs in sorted(rated.groupBy("level").count().collect(), reverse=True):
        if pairs > room:
            least = level + 1
            break
        room -= pairs
    common, rare = rated.where(F.col("level") >= least), rated.where(F.col("level") < least)

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("rows")).alias("count_sum"))

    result = sums(links.join(F.broadcast(common.select("a", "b", "rows", "best")), ["a", "b"]))
    if least:
        others = links.join(F.broadcast(common.select("a", "b")), ["a", "b"], "left_anti")
        both = result.unionByName(sums(others.join(rare.select("a", "b", "rows", "best"), ["a", "b"])))
        result = both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return result.withColumnRenamed("row", row_col)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how the tokens of a byte-level BPE and of word pieces line up."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = align_tokens(docs, read_vocabulary("byte_bpe_50k.tiktoken"), read_vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = saved(
        found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links", F.monotonically_increasing_id().alias("row"))
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.drop("links").join(rate_links(aligned, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )
