"""Licence terms in texts: identifier tags and notice phrases.

An Aho-Corasick automaton finds all phrases in one pass over a text's words.
Where it finds an identifier tag, a shunting-yard parser evaluates the licence
expression behind the tag.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.slices import text_slices

# Phrases whose places are counted, with the labels that they give.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Phrases that only add a label, unless they lie within a longer one.
FURTHER_NOTICES = {
    "general public license version 2": "gpl-2",
    "general public license version 3": "gpl-3",
    "lesser general public license": "lgpl",
    "lesser general public license version 2": "lgpl",
    "lesser general public license version 3": "lgpl",
    "library general public license version 2": "lgpl",
    "affero general public license": "agpl",
    "affero general public license version 3": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# How far a licence restricts reuse, from 0 (free) to 1 (no reuse); others count as UNKNOWN.
RESTRICTION = {
    "mit": 0.1, "apache-2": 0.1, "bsd-2-clause": 0.1, "bsd-3-clause": 0.1, "mpl": 0.4, "lgpl": 0.5,
    "gpl-2": 0.7, "gpl-3": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "all-rights-reserved": 1.0,
}
UNKNOWN = 0.6
PRIORITY = {"or": 1, "and": 2, "with": 3}

_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_PART = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
# Bytes that are no part of a word become spaces; letters A to Z are lower-cased.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def licence_label(name: str) -> str:
    """Short label of an identifier: ``Apache-2.0`` is ``apache-2``, ``GPL-3.0-or-later`` is ``gpl-3``."""
    name = re.sub(r"(-only|-or-later|\+)$", "", name.lower())
    name = re.sub(r"^(apache|gpl)-(\d+)(\.\d+)*$", r"\1-\2", name)
    return re.sub(r"^(lgpl|agpl|mpl|cc-by-nc)-\d+(\.\d+)*$", r"\1", name)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The labels in a licence expression and how far its terms restrict reuse.

    With ``or`` the reader may choose the freer side, with ``and`` the
    stricter one binds, and an exception after ``with`` eases its licence.
    ``with`` binds more tightly than ``and``, and ``and`` more than ``or``.
    Returns None for what is no complete expression.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> bool:
        word = waiting.pop()
        if word == "(" or len(values) < 2:
            return False
        (right, b), (left, a) = values.pop(), values.pop()
        if word == "with":
            values.append((left, a * 0.8))
        else:
            values.append((left | right, min(a, b) if word == "or" else max(a, b)))
        return True

    operand = True
    for part in _PART.findall(expression):
        word = part.lower()
        if word == "(" and operand:
            waiting.append(word)
        elif word == ")" and not operand:
            while waiting and waiting[-1] != "(":
                if not apply():
                    return None
            if not waiting:
                return None
            waiting.pop()
        elif word in PRIORITY and not operand:
            while waiting and waiting[-1] != "(" and PRIORITY[waiting[-1]] >= PRIORITY[word]:
                if not apply():
                    return None
            waiting.append(word)
            operand = True
        elif operand and word not in PRIORITY and word != ")":
            label = licence_label(word)
            values.append(({label}, RESTRICTION.get(label, UNKNOWN)))
            operand = False
        else:
            break  # the expression has ended, a comment may follow
    if operand:
        return None
    while waiting:
        if not apply():
            return None
    return values[0] if len(values) == 1 else None


def _scan(notices: dict[str, str], further: dict[str, str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for phrase, label in further.items():
            finder.add_word(f" {phrase} ", (phrase, label, False))
        for phrase, label in notices.items():
            finder.add_word(f" {phrase} ", (phrase, label, True))
        finder.add_word(f" {TAG} ", (TAG, "", False))
        finder.make_automaton()
        for part in text_slices(batches, "text"):
            rows = []
            for text in pc.fill_null(part.column("text").cast(pa.binary()), b"").to_pylist():
                words = text.translate(_WORD_BYTES).split()
                # One letter for each byte, so that other scripts need no decoding.
                line = f" {b' '.join(words).decode('latin-1')} "
                places, base, outer, tagged = [], set(), [], False
                spaces = upto = 0
                for end, (phrase, label, counted) in finder.iter(line):
                    if counted:
                        # Matches come by their ends, so spaces are counted on from the last one.
                        spaces, upto = spaces + line.count(" ", upto, end + 1), end + 1
                        places.append(spaces - phrase.count(" ") - 2)
                        base.add(label)
                    if not label:
                        tagged = True
                        continue
                    start = end - len(phrase)
                    while outer and outer[-1][0] >= start:
                        outer.pop()
                    if not outer or outer[-1][1] < end:
                        outer.append((start, end, label))
                labels = base | {label for *_, label in outer}
                strictest = max((RESTRICTION.get(label, UNKNOWN) for label in labels), default=0.0)
                for match in _TAG_LINE.finditer(text.decode("utf-8", "replace")) if tagged else ():
                    if terms := evaluate(match[1]):
                        labels |= terms[0]
                        strictest = max(strictest, terms[1])
                rows.append((len(words), places, sorted(base), sorted(labels), strictest))
            n_words, places, base, labels, score = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), pa.array(n_words, pa.int64()), pa.array(places, pa.list_(pa.int64())),
                    pa.array(base, pa.list_(pa.string())), pa.array(labels, pa.list_(pa.string())), pa.array(score, pa.float64()),
                ],
                ["id", "n_words", "places", "notice_labels", "labels", "restriction"],
            )

    return run


def find_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, str] = NOTICES,
    further: dict[str, str] = FURTHER_NOTICES,
) -> DataFrame:
    """Find licence notices and identifier tags in whole texts, one row for each row of ``docs``.

    Returns the id column and ``n_words``, ``places`` (first word of every
    place of a phrase in ``notices``, from 0), ``notice_labels`` (of those),
    ``labels`` (with those of ``further`` and of identifier tags) and
    ``restriction`` (0 without licence terms, else how far the strictest
    forbids reuse, up to 1). Words are runs of ASCII letters and digits and of
    all other non-ASCII signs, with A to Z lower-cased. Null and empty texts
    have no words and no labels. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words bigint, places array<bigint>, notice_labels array<string>, labels array<string>, restriction double"
    return texts.mapInArrow(_scan(notices, further), schema).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence terms of every document; the score says how far they restrict reuse."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.concat_ws(",", "notice_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        F.col("restriction").alias("score"),
    )
