"""Benchmark passages in documents, found by q-gram lemma filtering.

A passage is any stretch of a benchmark item of a set length. A text that
holds a passage with k edits shares all but q * k of its q-grams with it, close
to one diagonal. So q-grams are counted in overlapping bands of diagonals, and
only passages that reach the count are verified by an alignment in the band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.slices import mix, raw_bytes, text_slices

# Letters in a q-gram; eight bytes are one 64-bit number.
Q = 8
# Letters in a passage. Shorter items are one passage.
PASSAGE = 100
# Items with fewer letters are too short to tell an edited copy from chance, and are searched as they are.
SHORTEST = 40
# Edits allowed for each letter of a passage.
EDIT_RATE = 0.05
# Benchmark bytes searched for in one pass over the documents.
BLOCK_BYTES = 1 << 20

# Passages aligned at once.
_TOGETHER = 2048
_TABLE_BITS = 22
# ASCII signs other than letters and digits become spaces; A to Z are lower-cased.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)], np.uint8)


def plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes without case and punctuation, runs of spaces as one, and where each was in ``data``."""
    letters = _PLAIN[data]
    space = letters == 32
    keep = np.ones(len(letters), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    at = np.flatnonzero(keep)
    return letters[at], at


def grams(letters: np.ndarray) -> np.ndarray:
    """The q-gram that begins at each letter, as one number."""
    if len(letters) < Q:
        return np.zeros(0, np.uint64)
    wide = letters.astype(np.uint64)
    two = wide[:-1] | wide[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return four[:-4] | four[4:] << np.uint64(32)


class ShortItems:
    """Items that are searched letter by letter, between spaces; each has a space at both ends."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        # For each size of a first q-gram: those q-grams in order, the last ones, and the items.
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray, list[tuple[int, bytes]]]] = {}
        for size in {min(len(text), Q) for _, text in items}:
            own = sorted((int.from_bytes(text[:size], "little"), int.from_bytes(text[-size:], "little"), item, text) for item, text in items if min(len(text), Q) == size)
            first, last = (np.array([row[i] for row in own], np.uint64) for i in (0, 1))
            self.sizes[size] = first, last, [row[2:] for row in own]

    def search(self, letters: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, first letter, letter after the last, 0) for the first place of each item."""
        if not self.sizes:
            return []
        padded = b" " + letters.tobytes() + b" "
        found = grams(np.frombuffer(padded + bytes(Q - 1), np.uint8))
        out = []
        for size, (first, last, items) in self.sizes.items():
            own = np.unique(found & np.uint64((1 << 8 * size) - 1))
            for i in np.flatnonzero(np.isin(first, own) & np.isin(last, own)).tolist():
                item, text = items[i]
                if (at := padded.find(text)) >= 0:
                    out.append((item, at, at + len(text) - 2, 0))
        return out


class Passages:
    """The passages of some benchmark items, and an index from q-grams to their places in the items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items: list[int] = []
        self.letters: list[np.ndarray] = []
        short: list[tuple[int, bytes]] = []
        for item, text in items:
            letters = plain(np.frombuffer(text.encode(), np.uint8))[0].tobytes().strip() if text else b""
            if len(letters) < SHORTEST:
                if letters:
                    short.append((item, b" " + letters + b" "))
                continue
            letters = np.frombuffer(letters, np.uint8)
            self.items.append(item)
            self.letters.append(letters)
        self.short = ShortItems(short)
        self.longest = max(map(len, self.letters), default=0)
        lengths = np.array([min(len(p), PASSAGE) for p in self.letters], np.int64)
        self.lengths = lengths
        self.edits = (lengths * EDIT_RATE).astype(np.int64)
        self.needed = lengths - Q + 1 - Q * self.edits
        found = [grams(p) for p in self.letters]
        values = np.concatenate(found) if found else np.zeros(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.grams = values[order]
        self.owner = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in found] or [np.zeros(0, np.int64)])[order]
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[mix(self.grams) >> np.uint64(64 - _TABLE_BITS)] = True
        # Any passage within its edits has a stretch of ``run`` letters with ``dense`` known q-grams.
        self.run = int(lengths.min()) - Q + 1 if len(lengths) else 0
        share = (self.needed / (lengths - Q + 1)).min() if len(lengths) else 0
        self.dense = int(share * self.run) - 1

    def regions(self, found: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of a text's q-grams where enough are known."""
        known = self.known[mix(found) >> np.uint64(64 - _TABLE_BITS)]
        total = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        run = min(self.run, len(found))
        dense = total[run:] - total[:-run] >= self.dense
        edges = np.flatnonzero(np.diff(np.concatenate([[0], dense.view(np.int8), [0]])))
        merged: list[tuple[int, int]] = []
        for start, stop in zip(edges[::2].tolist(), (edges[1::2] + run - 1).tolist(), strict=True):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], stop)
            else:
                merged.append((start, stop))
        return merged

    def search(self, letters: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, first letter, letter after the last, edits) for each passage found."""
        found = grams(letters)
        out = self.short.search(letters)
        for start, stop in self.regions(found) if len(found) and self.items else ():
            part = found[start:stop]
            low, high = np.searchsorted(self.grams, part), np.searchsorted(self.grams, part, side="right")
            counts = high - low
            hits = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            owner, place = self.owner[hits], self.place[hits]
            diagonal = np.repeat(np.arange(start, stop), counts) - place + self.longest
            # Bands are twice the edits wide and overlap by the edits, so every alignment lies in one.
            band = diagonal // np.maximum(self.edits[owner], 1)
            keys = np.concatenate([owner << 40 | band, owner << 40 | np.maximum(band - 1, 0)])
            order = np.argsort(keys, kind="stable")
            bands, begins, counted = np.unique(keys[order], return_index=True, return_counts=True)
            for i in np.flatnonzero(counted >= self.needed[bands >> 40]).tolist():
                which = int(bands[i]) >> 40
                places = place[order[begins[i] : begins[i] + counted[i]] % len(place)]
                first = (int(bands[i]) & (1 << 40) - 1) * max(int(self.edits[which]), 1) - self.longest
                if hit := self.verify(which, places, letters, first):
                    out.append((self.items[which], *hit))
        return out

    def verify(self, which: int, places: np.ndarray, letters: np.ndarray, first: int) -> tuple[int, int, int] | None:
        """Where ``letters`` hold passages of an item in the band from diagonal ``first``, and the most edits in one.

        ``places`` are those of the item's q-grams that the band has.
        """
        item, length, most = self.letters[which], int(self.lengths[which]), int(self.edits[which])
        present = np.zeros(len(item) + 1, np.int64)
        present[places + 1] = 1
        total = np.cumsum(present)
        starts = np.flatnonzero(total[length - Q + 1 : len(item) - Q + 2] - total[: len(item) - length + 1] >= self.needed[which])
        spans = []
        for part in range(0, len(starts), _TOGETHER):
            begin, end, edits = align(item, starts[part : part + _TOGETHER], length, letters, first, first + 2 * max(most, 1), most)
            if len(begin):
                spans.append((int(begin.min()), int(end.max()), int(edits.max())))
        if not spans:
            return None
        begins, ends, edits = zip(*spans, strict=True)
        return min(begins), max(ends), max(edits)


def align(
    item: np.ndarray, starts: np.ndarray, length: int, letters: np.ndarray, first: int, last: int, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and edits of the item's passages that ``letters`` hold with at most ``most`` edits.

    Passages have ``length`` letters from ``starts``; diagonals go from ``first`` to ``last``.
    """
    # Cell d of a row is the cheapest alignment of a passage so far that ends on diagonal first - most + d.
    width = last - first + 2 * most + 1
    shift = np.arange(width, dtype=np.int16)
    begin = starts + first - most
    source = begin[:, None] + np.arange(width + length)
    text = np.where((source >= 0) & (source < len(letters)), letters[np.clip(source, 0, len(letters) - 1)], 0)
    passages = item[starts[:, None] + np.arange(length)]
    row = np.zeros((len(starts), width), np.int16)
    for i in range(length):
        change = row + (text[:, i : i + width] != passages[:, i : i + 1])
        change[:, :-1] = np.minimum(change[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(change - shift, axis=1) + shift
    edits = row.min(axis=1)
    end = np.minimum(begin + row.argmin(axis=1) + length, len(letters))
    held = edits <= most
    return np.maximum(end - length, 0)[held], end[held], edits[held]


def _search(passages: Passages):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, bounds = raw_bytes(part.column("text"))
            rows, found = [], []
            for row, (start, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                letters, at = plain(data[start:stop])
                spans: dict[int, tuple[int, int, int]] = {}
                for item, first, end, edits in passages.search(letters):
                    old = spans.get(item, (first, end, 0))
                    spans[item] = min(old[0], first), max(old[1], end), max(old[2], edits)
                for item, (first, end, edits) in spans.items():
                    signs = np.cumsum((data[start:stop] & 0xC0) != 0x80)  # letters, not bytes
                    rows.append(row)
                    found.append((item, int(signs[at[first]]) - 1, int(signs[at[end - 1]]), edits))
            item, first, end, edits = zip(*found, strict=True) if found else ((),) * 4
            columns = [pa.array(c, pa.int64()) for c in (item, first, end, edits)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(rows, pa.int64())), *columns], ["id", "item", "first_char", "end_char", "edits"]
            )

    return run


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find benchmark items in whole texts; one row for each document row and item found in it.

    Returns the id column, the item column (a whole number), ``first_char``
    and ``end_char`` (where the found passages begin and end in the text, to
    a few letters if they have edits) and ``edits`` (most edits in one of them). Case, punctuation and white space
    don't count. A document is reported if it holds any passage of ``PASSAGE``
    letters, or a whole shorter item; one of fewer than ``SHORTEST`` letters must
    stand there without edits, as whole words. Null and empty texts and items
    match nothing, and so do items without an id. Repeated rows are
    reported each. Other columns are ignored.

    The benchmark may have any size: it is searched in blocks of about
    ``BLOCK_BYTES``, with one pass over the documents for each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(
        F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text")
    ).where("item IS NOT NULL AND text IS NOT NULL")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item bigint, first_char bigint, end_char bigint, edits bigint"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        passages = Passages([(row.item, row.text) for row in own])
        if passages.items or passages.short.sizes:
            found = found.unionByName(texts.mapInArrow(_search(passages), schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and places."""
    return find_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
