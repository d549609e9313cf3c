"""Cleaning of whole batches of lower-cased texts at once, in ASCII.

Does what ``clean_text`` and ``strip_masks`` of ``text`` do with regular
expressions, on the joined bytes of many texts. A text costs a few passes over
its bytes, however many marks, numbers and masks it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Texts cleaned at a time.
SLICE_ROWS = 1_000
# Ends each text; no UTF-8 text holds this byte.
END = 0xFF
X = ord("x")


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


SPACE = _table(" \t\n\x0b\f\r")
WORD = _table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")
DIGIT = _table("0123456789")
KEPT = WORD | SPACE
CLOSING = _table("]\n\r")
KEPT[END] = CLOSING[END] = True


def _without(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``data`` without the given ranges; they may overlap, but no two start or end at the same place."""
    if not len(starts):
        return data
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    return data[np.cumsum(change[:-1], dtype=np.int8) == 0]


def _line_ends(data: np.ndarray) -> np.ndarray:
    """Where U+0085, U+2028 and U+2029 end."""
    high = np.flatnonzero(data >= 0x80)
    last, before, first = data[high], data[high - 1], data[high - 2]
    return high[(last == 0x85) & (before == 0xC2) | ((last == 0xA8) | (last == 0xA9)) & (before == 0x80) & (first == 0xE2)]


def _without_notes(data: np.ndarray) -> np.ndarray:
    """Drops each ``[...]`` that holds no line end, from the first ``[`` that the ``]`` can close."""
    opening = np.flatnonzero(data == ord("["))
    if not len(opening):
        return data
    stops = np.sort(np.append(np.flatnonzero(CLOSING[data]), _line_ends(data)))
    # The end of a text is a stop too, so each bracket has one after it.
    stop, first = np.unique(np.searchsorted(stops, opening), return_index=True)
    closed = data[stops[stop]] == ord("]")
    return _without(data, opening[first[closed]], stops[stop[closed]] + 1)


def _without_digit_words(data: np.ndarray) -> np.ndarray:
    gaps = np.append(-1, np.flatnonzero(~WORD[data]))
    gap = np.unique(np.searchsorted(gaps, np.flatnonzero(DIGIT[data])))
    return _without(data, gaps[gap - 1] + 1, gaps[gap])


def _without_masks(data: np.ndarray) -> np.ndarray:
    """Drops runs of ``xxxx`` with the white space that touches them."""
    x = data == X
    four = np.flatnonzero(x[:-3] & x[1:-2] & x[2:-1] & x[3:])
    if not len(four):
        return data
    begins = np.flatnonzero(np.diff(four, prepend=-2) != 1)
    starts = four[begins]
    length = np.diff(np.append(begins, len(four))) + 3
    ends = starts + length // 4 * 4
    # Places where white space begins or ends; the first and last guard the edges.
    space = SPACE[data]
    edges = np.concatenate(([0], np.flatnonzero(space[1:] != space[:-1]) + 1, [len(data)]))
    after_space = (starts > 0) & space[starts - 1]
    left = np.where(after_space, edges[np.searchsorted(edges, starts) - 1], starts)
    right = np.where(space[ends], edges[np.minimum(np.searchsorted(edges, ends, "right"), len(edges) - 1)], ends)
    return _without(data, left, right)


def _clean_slice(texts: pa.Array) -> pa.Array:
    filled = texts.drop_null()
    if not len(filled):
        return texts.cast(pa.string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].copy()
    data[offsets[1:] - offsets[0] - 1] = END
    data = _without_notes(data)
    data = _without_masks(_without_digit_words(data[KEPT[data]]))
    ends = np.flatnonzero(data == END)
    ends = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
    cleaned = pa.StringArray.from_buffers(len(filled), pa.py_buffer(ends), pa.py_buffer(data[data != END]))
    if not texts.null_count:
        return cleaned
    missing = texts.is_null().to_numpy(zero_copy_only=False)
    return cleaned.take(pa.array(np.cumsum(~missing) - 1, mask=missing))


def clean_lines(texts: pa.Array) -> pa.Array:
    """Lower-cased texts, each with one more line feed at its end, without notes, marks, numbers and masks.

    Outer spaces stay.
    """
    texts = texts.cast(pa.large_string())
    starts = range(0, max(len(texts), 1), SLICE_ROWS)
    return pa.concat_arrays([_clean_slice(texts.slice(start, SLICE_ROWS)) for start in starts])
