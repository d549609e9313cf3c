"""Byte-level BPE encoding and decoding with a published vocabulary.

The distinct pieces of a stretch of rows are encoded together. An index maps
each mergeable pair to all positions where it occurs; pairs are merged in
ascending order of rank, at all their positions at once, and the lists of the
pairs that a merge creates are updated. Merging by ascending rank over many
pieces gives each piece what merging it alone would give.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.slices import text_slices

# How byte-level BPE cuts a text before merging: contractions, letters, digits, other signs, white space.
PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Memory for the pieces that a task keeps between slices, about; beyond it the task starts afresh.
KEPT_BYTES, PIECE_BYTES = 48 << 20, 300
# Text bytes whose new pieces are encoded together.
STRETCH_BYTES = 4 << 20


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, the rest from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks, token bytes and special tokens of a vocabulary file."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        letters = _byte_letters()
        ids = data["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        pairs = self.left << 32 | self.right
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        spelled = [b""] * size
        for token, i in ids.items():
            spelled[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.lengths = np.array([len(b) for b in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 where they don't merge."""
        if not len(self.pairs):
            return np.full(len(left), -1)
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.order[at], -1)

    def merge(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pretokens in a row, and how many each has."""
        sizes = np.array([len(p) for p in pretokens], np.int64)
        n = int(sizes.sum())
        ends = np.cumsum(sizes)
        # One more cell, -1, stands beyond the first and last token of every pretoken.
        token = np.append(self.byte_ids[np.frombuffer(b"".join(pretokens), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[ends - sizes] = n

        where: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            found = self.ranks(token[places], token[after[places]])
            places, found = places[found >= 0], found[found >= 0]
            if not len(found):
                return
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            bounds = [0, *cuts.tolist(), len(found)]
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                rank = int(found[start])
                if rank not in where:
                    heapq.heappush(active, rank)
                where[rank].append(places[start:stop])

        add(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            listed = where.pop(rank)
            places = np.unique(np.concatenate(listed)) if len(listed) > 1 else np.sort(listed[0])
            left, right = self.left[rank], self.right[rank]
            places = places[(token[places] == left) & (token[after[places]] == right)]
            if left == right:  # in a row of three equal tokens the first two merge
                taken, used = [], -1
                for place in places.tolist():
                    if place != used:
                        taken.append(place)
                        used = after[place]
                places = np.array(taken, np.int64)
            if not len(places):
                continue
            gone = after[places]
            token[places], token[gone] = self.merged[rank], -1
            after[places] = after[gone]
            before[after[places]] = places
            touched = np.concatenate([before[places], places])
            add(touched[touched != n])
        alive = token[:n] >= 0
        total = np.concatenate([[0], np.cumsum(alive)])
        return token[:n][alive], total[ends] - total[ends - sizes]


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all cells in runs that begin at ``starts`` and have ``lengths`` cells."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes texts, keeping the token ids of pieces that come again.

    A text is cut into pieces at single spaces between other signs, where
    pretokens always begin. Few pieces are new, so the costly cut into
    pretokens and the merging run on few.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.special = re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        self.clear()

    def clear(self) -> None:
        self.spaced: dict[str, int] = {}  # codes of pieces after a space
        self.singles: dict[str, int] = {}  # codes of pretokens elsewhere
        self.size = self.bytes = 0
        self.new: list[list[str]] = []
        self.ids = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _code(self, pretokens: list[str]) -> int:
        self.new.append(pretokens)
        self.size += 1
        self.bytes += PIECE_BYTES + 2 * sum(map(len, pretokens))
        return self.size - 1

    def pieces(self, text: str) -> list[int]:
        """Codes of the pieces of a text, negative for special tokens."""
        out: list[int] = []
        end = 0
        for match in self.special.finditer(text):
            out += self._plain(text[end : match.start()])
            out.append(-1 - self.vocabulary.special[match[0]])
            end = match.end()
        return out + self._plain(text[end:] if end else text)

    def _plain(self, text: str) -> list[int]:
        if not text:
            return []
        first, *parts = text.split(" ")
        out = list(map(self.spaced.get, parts))
        if None in out:
            for i, part in enumerate(parts):
                if out[i] is None and part in self.spaced:
                    out[i] = self.spaced[part]
                elif out[i] is None:
                    if not part or part[0].isspace() or part[-1].isspace():
                        return [self._single(p) for p in PRETOKENS.findall(text)]
                    out[i] = self.spaced[part] = self._code(PRETOKENS.findall(" " + part))
        if not first or first[-1].isspace():
            return [self._single(p) for p in PRETOKENS.findall(text)]
        return [*map(self._single, PRETOKENS.findall(first)), *out]

    def _single(self, pretoken: str) -> int:
        if pretoken not in self.singles:
            self.singles[pretoken] = self._code([pretoken])
        return self.singles[pretoken]

    def learn(self) -> None:
        """Encode the pieces that came since the last call."""
        if not self.new:
            return
        ids, sizes = self.vocabulary.merge([p.encode() for piece in self.new for p in piece])
        counts = np.array([len(piece) for piece in self.new])
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum(counts)
        lengths = total[ends] - total[ends - counts]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.new = []

    def tokens(self, codes: np.ndarray) -> np.ndarray:
        """Token ids of a text from the codes of its pieces."""
        special = codes < 0
        if not special.any():
            return self.ids[_gather(self.starts[codes], self.lengths[codes])]
        cuts = np.flatnonzero(special)
        parts, end = [], 0
        for cut in cuts:
            parts += [self.tokens(codes[end:cut]), -1 - codes[cut : cut + 1]]
            end = cut + 1
        return np.concatenate([*parts, self.tokens(codes[end:])])


def _decoded(vocabulary: Vocabulary, packed: list[bytes | None]) -> pa.Array:
    texts = []
    for tokens in packed:
        ids = np.frombuffer(tokens or b"", "<u4").astype(np.int64)
        ids = ids[ids < len(vocabulary.lengths)]
        spelled = vocabulary.letters[_gather(vocabulary.starts[ids], vocabulary.lengths[ids])]
        texts.append(spelled.tobytes().decode("utf-8", "replace"))
    return pa.array(texts, pa.string())


def _encode(definition: str, decode: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        encoder = Encoder(vocabulary)
        for part in text_slices(batches, "text", STRETCH_BYTES):
            codes = [np.array(encoder.pieces(t or ""), np.int64) for t in part.column("text").to_pylist()]
            encoder.learn()
            tokens = [encoder.tokens(c).astype("<u4").tobytes() for c in codes]
            columns = {"id": part.column("id"), "tokens": pa.array(tokens, pa.binary())}
            if decode:
                columns["decoded"] = _decoded(vocabulary, tokens)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
            if encoder.bytes > KEPT_BYTES:
                encoder.clear()

    return run


def _decode(definition: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decoded(_vocabulary(definition), batch.column("tokens").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return run


def encode_texts(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Encode whole texts; returns the id column and ``tokens``, one row for each row of ``docs``.

    ``definition`` is the content of a byte-level BPE vocabulary file (JSON).
    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. The
    strings of special tokens in a text become those tokens. A null text is
    encoded like an empty one. ``decode`` adds the column ``decoded``, as
    ``decode_tokens`` does, in the same pass. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, tokens binary" + ", decoded string" * decode
    return texts.mapInArrow(_encode(definition, decode), schema).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, definition: str, id_col: str = "doc_id") -> DataFrame:
    """Turn ``tokens`` back into texts; adds the column ``decoded``.

    Bytes that are no valid UTF-8 become replacement characters, ids beyond
    the vocabulary are left out, and null tokens give an empty text.
    """
    rows = encoded.select(F.col(id_col).alias("id"), "tokens")
    kind = rows.schema["id"].dataType.simpleString()
    decoded = rows.mapInArrow(_decode(definition), f"id {kind}, tokens binary, decoded string")
    return decoded.withColumnRenamed("id", id_col)


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its tokens and of the text they decode to."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_definition(), decode=True).select(
        "doc_id",
        F.expr("length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
