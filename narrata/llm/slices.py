"""Arrow batches of texts as bounded slices, and hashes of their words in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at once; only a single longer text exceeds it.
SLICE_BYTES = 1 << 20

_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Byte -> 0 for a separator (space, tab to carriage return), else lower-cased byte plus one.
_WORD_BYTES = np.arange(1, 257, dtype=np.uint64)
_WORD_BYTES[65:91] += np.uint64(32)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = 0
# The same for terms, which only ASCII letters and digits and all other non-ASCII signs belong to.
TERM_BYTES = _WORD_BYTES.copy()
TERM_BYTES[[b for b in range(0x80) if not chr(b).isalnum()]] = 0


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` and the bounds of each text in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array, letters: np.ndarray = _WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the bounds of each text in them.

    Words are runs of bytes other than white space, with A to Z lower-cased,
    or, with ``TERM_BYTES`` for ``letters``, terms.
    """
    hashes, _, bounds = words_and_endings(texts, letters)
    return hashes, bounds


def words_and_endings(texts: pa.Array, letters: np.ndarray = _WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, a number for each word's last two bytes, and the bounds of each text."""
    data, bounds = raw_bytes(texts)
    values = letters[data]
    inside = values > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opening = bounds[:-1][bounds[:-1] < len(data)]
    first[opening] = inside[opening]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    ends = np.flatnonzero(last)
    endings = values[ends] * np.uint64(257) + np.where(first[ends], np.uint64(0), values[ends - 1])
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    hashes = np.add.reduceat(values[starts[0] :] * _WEIGHTS[place & 0xFFFF], starts - starts[0])
    return mix(hashes), endings.astype(np.int64), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one run, of all its words; one without words has none.
    """
    words, bounds = word_hashes(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(words), np.uint64)
    for step in range(min(width, len(words))):
        runs[: len(words) - step] += words[step:] * factors[step]
    runs = mix(runs)
    sets = []
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        if stop - start >= width:
            sets.append(np.unique(runs[start : stop - width + 1]))
        elif stop > start:
            whole = (words[start:stop] * factors[: stop - start]).sum(dtype=np.uint64)
            sets.append(mix(np.array([whole + np.uint64(stop - start)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one list for each array."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))
