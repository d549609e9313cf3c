"""Packing of tokenized examples into training sequences by vector bin packing.

A sequence has room for so many tokens, so many segments and so many tokens
that bear loss. Sequences are filled one after another, each time with the
example whose needs have the greatest dot product with the room that is left,
among those that fit. What fits nowhere is cut, so sequences end up full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.slices import text_slices
from narrata.llm.vocabularies import byte_level, read_vocabulary

# Examples and bytes of tokens that are packed together.
EXAMPLES = 2048
TOKEN_BYTES = 32 << 20
# Token that ends a document.
END = 1


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int | None = None  # all tokens

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.tokens if self.loss_tokens is None else self.loss_tokens], np.int64)


class Pool:
    """Examples that wait for a place, and what is left of each."""

    def __init__(self, limits: Limits) -> None:
        self.most = limits.room()
        self.examples: list[tuple[object, bytes]] = []
        self.loss: list[np.ndarray | None] = []  # loss-bearing tokens before each token
        self.start = np.zeros(0, np.int64)
        self.needs = np.zeros((3, 0), np.int64)

    def add(self, ids: list, tokens: list[bytes | None], masks: list[bytes | None]) -> None:
        tokens = [t or b"" for t in tokens]
        before = [None if m is None else np.append(0, np.cumsum(np.frombuffer(m, np.uint8) > 0)) for m in masks]
        sizes = [len(t) // 4 for t in tokens]
        self.examples += zip(ids, tokens, strict=True)
        self.loss += before
        self.start = np.append(self.start, np.zeros(len(ids), np.int64))
        bearing = [n if b is None else b[n] for n, b in zip(sizes, before, strict=True)]
        self.needs = np.hstack([self.needs, np.array([sizes, [n > 0 for n in sizes], bearing], np.int64)])

    def _take(self, k: int, room: np.ndarray) -> tuple[int, int, int]:
        """Take as much of example ``k`` as there is room for: example, start and length."""
        start, before = int(self.start[k]), self.loss[k]
        length = int(min(self.needs[0, k], room[0]))
        if before is not None:
            length = min(length, int(np.searchsorted(before, before[start] + room[2], side="right")) - 1 - start)
        elif self.most[2] < self.most[0]:
            length = min(length, int(room[2]))
        if length:
            used = length if before is None else int(before[start + length] - before[start])
            self.start[k] += length
            self.needs[:, k] -= length, length == self.needs[0, k], used
            room -= length, 1, used
        return k, start, length

    def sequences(self, last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """Fill sequences; unless it is the ``last`` call, what doesn't fill one keeps waiting."""
        while self.needs[0].any():
            room, pieces = self.most.copy(), []
            was = self.start.copy(), self.needs.copy()
            while room[0] and room[1] and self.needs[0].any():
                waiting = self.needs[0] > 0
                fits = waiting & (self.needs <= room[:, None]).all(axis=0)
                large = waiting & (self.needs > self.most[:, None]).any(axis=0) if not pieces else fits & False
                choice = large if large.any() else fits if fits.any() else waiting
                value = (room / self.most**2) @ self.needs
                piece = self._take(int(np.argmax(np.where(choice, value, -1))), room)
                if not piece[2]:
                    break
                pieces.append(piece)
            if room[0] and not last and not self.needs[0].any():
                self.start, self.needs = was
                break
            yield from [pieces] if not room[0] else powers_of_two(pieces)

    def forget(self) -> None:
        """Drop the examples that have no tokens left."""
        waiting = np.flatnonzero(self.needs[0])
        self.examples = [self.examples[k] for k in waiting]
        self.loss = [self.loss[k] for k in waiting]
        self.start, self.needs = self.start[waiting], self.needs[:, waiting]


def powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a sequence that isn't full into some whose lengths are powers of two and need no padding."""
    left = sum(length for *_, length in pieces)
    waiting = pieces[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        own = []
        while room:
            k, start, length = waiting.pop()
            if length > room:
                waiting.append((k, start + room, length - room))
                length = room
            own.append((k, start, length))
            room -= length
        yield own


def _pack(limits: Limits):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, number = Pool(limits), TaskContext.get().partitionId() << 32

        def filled(last: bool) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in range(7)]
            for pieces in pool.sequences(last):
                offset = 0
                for k, start, length in pieces:
                    example, tokens = pool.examples[k]
                    row = example, start, length, tokens[4 * start : 4 * (start + length)], len(tokens) // 4, number, offset
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                number += 1
            pool.forget()
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["id", "start", "length", "tokens", "example_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for part in text_slices([batch], "tokens", TOKEN_BYTES):
                for start in range(0, part.num_rows, EXAMPLES):
                    rows = part.slice(start, EXAMPLES)
                    pool.add(*(rows.column(name).to_pylist() for name in ("id", "tokens", "loss")))
                    yield filled(last=False)
        if id_type is not None:
            yield filled(last=True)

    return run


def pack_examples(
    examples: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", tokens_col: str = "tokens", loss_col: str | None = None
) -> DataFrame:
    """Pack tokenized examples into sequences, one row for each piece of an example.

    ``tokens_col`` holds token ids as little-endian unsigned 32-bit integers,
    ``loss_col``, if there is one, a byte for each token that isn't 0 where
    the token bears loss; without it, or where it is null, all tokens do.

    Returns the id column, ``start`` and ``length`` (the piece's place in its
    example), ``tokens`` (of the piece), ``example_tokens`` (of the whole
    example), ``sequence_id`` and ``offset`` (the piece's place in the sequence).
    Every token lies in exactly one piece. An example without tokens, or with
    null for them, has no piece. Rows that repeat are packed each.

    Each task packs the examples that it reads. Only the last sequence of a
    task, and those that reach another limit first, aren't full; they are cut
    into sequences whose lengths are powers of two. Other columns are ignored.
    """
    loss = F.col(loss_col) if loss_col else F.lit(None)
    rows = examples.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"), loss.cast("binary").alias("loss"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, start bigint, length bigint, tokens binary, "
        "example_tokens bigint, sequence_id bigint, offset bigint"
    )
    return rows.mapInArrow(_pack(limits), schema).withColumnRenamed("id", id_col)


def _tokenize(ranks: bytes, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_level(ranks)
        for part in text_slices(batches, "text"):
            tokens = [np.array([*vocabulary.encode(t or "", special=True), end], "<u4").tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(tokens, pa.binary())], ["id", "tokens"])

    return run


def tokenized(docs: DataFrame, ranks: bytes, end: int = END, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``tokens`` of each text, as ``pack_examples`` takes them, with ``end`` behind the last.

    A null text is like an empty one, and strings of the special token become that token.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, tokens binary"
    return texts.mapInArrow(_tokenize(ranks, end), schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_examples(tokenized(docs, read_vocabulary("byte_bpe_50k.tiktoken"))).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )
