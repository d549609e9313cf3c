"""Token annotation: split, drop stop words, lemmatise, tag, pair and merge.

Lexicons are tables: stop words, lemma forms and part-of-speech tags, normalised
to one value per key. Up to a size that every task can hold they are broadcast,
and whole documents are looked up in Arrow batches, so no document is ever
taken apart into rows. Larger ones are joined to the exploded tokens, which are
then regrouped per document in their original order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from narrata.functions.text import ASCII_SPACE
from narrata.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from narrata.operators.tasks import ship_by_value

# Part-of-speech tags whose lemmas are kept as features; matched exactly.
SELECTED_TAGS = ["NN", "JJ", "VB", "RB"]
# Tag for lemmas the lexicon does not know.
DEFAULT_TAG = "NN"
# Documents that a task looks up at a time.
SLICE_ROWS = 1_000


@dataclass
class Lexicons:
    """Normalised lexicons, one value per key.

    ``stop_words``: ``(stop_word)``, trimmed and lower-cased, distinct.
    ``lemmas``: ``(form, lemma)``, the smallest lemma per form by code point.
    ``tags``: ``(word, tag)``, the smallest tag per word by code point.
    """

    stop_words: DataFrame
    lemmas: DataFrame
    tags: DataFrame

    @classmethod
    def from_tables(cls, stop_words: DataFrame, lemma_forms: DataFrame, pos_lexicon: DataFrame) -> Lexicons:
        stops = (
            stop_words.select(F.lower(F.regexp_replace("word", r"(?U)^\s+|\s+$", "")).alias("stop_word"))
            .where(F.col("stop_word").isNotNull())
            .distinct()
        )
        lemmas = lemma_forms.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()).groupBy("form").agg(
            F.min("lemma").alias("lemma")
        )
        tags = pos_lexicon.where(F.col("word").isNotNull() & F.col("tag").isNotNull()).groupBy("word").agg(
            F.min("tag").alias("tag")
        )
        return cls(stops, lemmas, tags)

    def join_sides(self, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The three lexicons, each hinted for broadcast only if within ``max_rows``.

        Sizes are measured once per lexicon set, so a stream that annotates
        every micro-batch does not recount them.
        """
        cached = getattr(self, "_sides", None)
        if cached is None or cached[0] != max_rows:
            sides = tuple(broadcast_if_small(d, max_rows) for d in (self.stop_words, self.lemmas, self.tags))
            self._sides = (max_rows, sides)
        return self._sides[1]

    def dictionaries(self, max_rows: int = DEFAULT_BROADCAST_ROWS) -> Broadcast | None:
        """The lexicons' columns, broadcast to Python tasks once per lexicon set; None if one exceeds ``max_rows``."""
        cached = getattr(self, "_dictionaries", None)
        if cached is None or cached[0] != max_rows:
            # One row more than allowed tells that a lexicon is too large.
            tables = [d.limit(max_rows + 1).toArrow() for d in (self.stop_words, self.lemmas, self.tags)]
            shared = None
            if all(t.num_rows <= max_rows for t in tables):
                columns = {name: t.column(name).cast(pa.string()).combine_chunks() for t in tables for name in t.column_names}
                shared = self.stop_words.sparkSession.sparkContext.broadcast(columns)
            self._dictionaries = cached = (max_rows, shared)
        return cached[1]

    def save(self, path: str, overwrite: bool = False) -> None:
        mode = "overwrite" if overwrite else "errorifexists"
        self.stop_words.write.mode(mode).parquet(f"{path}/stop_words")
        self.lemmas.write.mode(mode).parquet(f"{path}/lemmas")
        self.tags.write.mode(mode).parquet(f"{path}/tags")

    @classmethod
    def load(cls, spark, path: str) -> Lexicons:
        return cls(
            spark.read.parquet(f"{path}/stop_words"),
            spark.read.parquet(f"{path}/lemmas"),
            spark.read.parquet(f"{path}/tags"),
        )


def split_tokens(text: Column) -> Column:
    """Tokens at runs of ASCII white space; never an empty token."""
    return F.filter(F.split(text, f"{ASCII_SPACE}+"), lambda t: t != F.lit(""))


def neighbour_pairs(lemmas: Column) -> Column:
    n = F.size(lemmas)
    pairs = F.zip_with(
        F.slice(lemmas, 1, n - 1), F.slice(lemmas, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def merged_tokens(selected: Column, bigrams: Column) -> Column:
    """Selected lemmas plus the space-joined bigrams as one last element, split on spaces.

    Bigrams therefore come back as single words: inner lemmas count twice.
    A document with no selected lemma and no bigram gives ``[""]``.
    """
    joined = F.array_join(F.concat(selected, F.array(F.array_join(bigrams, " "))), " ")
    return F.split(joined, " ", -1)


def _merged(lemma: pa.Array, codes: np.ndarray, ends: np.ndarray, selected: np.ndarray) -> pa.Array:
    """What ``merged_tokens`` gives, for documents whose lemmas are ``codes`` of ``lemma`` up to ``ends``."""
    sizes = np.diff(ends)
    chosen = np.append(0, np.cumsum(selected))[ends]
    # In pairs, every lemma but a document's first and last stands twice. Without a pair, one empty word stands there.
    times = np.full(len(codes), 2)
    times[ends[:-1][sizes > 0]] -= 1
    times[ends[1:][sizes > 0] - 1] -= 1
    paired = np.where(sizes > 1, 2 * (sizes - 1), 1)
    starts = np.append(0, np.cumsum(np.diff(chosen) + paired))
    pairs = starts[:-1] + np.diff(chosen)
    merged = np.full(starts[-1], len(lemma))
    merged[np.arange(chosen[-1]) + np.repeat(starts[:-1] - chosen[:-1], np.diff(chosen))] = codes[selected]
    in_pairs = np.where(sizes > 1, paired, 0)
    before = np.append(0, np.cumsum(in_pairs))
    merged[np.arange(before[-1]) + np.repeat(pairs - before[:-1], in_pairs)] = np.repeat(codes, times)
    # Lemmas of several words come apart.
    words = pc.split_pattern(pa.concat_arrays([lemma, pa.array([""])]), " ")
    lengths = pc.list_value_length(words).to_numpy()
    starts = np.append(0, np.cumsum(lengths[merged]))[starts]
    tokens = words.flatten().take(pa.array(merged)) if lengths.max() == 1 else words.take(pa.array(merged)).flatten()
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), tokens)


def _looked_up(lexicons: Broadcast):
    """Turns batches with a last column ``text`` into the same rows with their tokens looked up instead."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = lexicons.value
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                text = part.column("text").cast(pa.string())
                split = pc.ascii_split_whitespace(pc.fill_null(text, ""))
                flat = split.flatten()
                ends = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))).astype(np.int64)

                def kept_ends(kept: np.ndarray, ends: np.ndarray) -> np.ndarray:
                    return np.append(0, np.cumsum(kept))[ends]

                filled = pc.not_equal(flat, "")
                flat, ends = flat.filter(filled), kept_ends(filled.to_numpy(zero_copy_only=False), ends)
                n_tokens = pa.array(np.diff(ends).astype(np.int32), mask=text.is_null().to_numpy(zero_copy_only=False))

                # Each different word is looked up once.
                coded = flat.dictionary_encode()
                words, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
                lowered = pa.array([word.lower() for word in words.to_pylist()], pa.string())
                stop = pc.is_in(lowered, value_set=lexicon["stop_word"]).to_numpy(zero_copy_only=False)
                lemma = pc.coalesce(lexicon["lemma"].take(pc.index_in(words, value_set=lexicon["form"])), words)
                tag = pc.fill_null(lexicon["tag"].take(pc.index_in(lemma, value_set=lexicon["word"])), DEFAULT_TAG)
                chosen = pc.is_in(tag, value_set=pa.array(SELECTED_TAGS)).to_numpy(zero_copy_only=False)

                def lists(values: pa.Array, codes: np.ndarray, ends: np.ndarray) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values.take(pa.array(codes)))

                kept = ~stop[codes]
                codes, ends = codes[kept], kept_ends(kept, ends)
                selected = chosen[codes]
                columns = {name: part.column(name) for name in part.schema.names[:-1]} | {
                    "n_tokens": n_tokens,
                    "lemmas": lists(lemma, codes, ends),
                    "tags": lists(tag, codes, ends),
                    "selected": lists(lemma, codes[selected], kept_ends(selected, ends)),
                    "all_tokens": _merged(lemma, codes, ends, selected),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _joined(docs: DataFrame, lexicons: Lexicons, key: str, text_col: str, max_broadcast_rows: int, keep: list[str]) -> DataFrame:
    """What ``_looked_up`` gives, by joins of single tokens with lexicons of any size."""
    stops, lemmas, tags = lexicons.join_sides(max_broadcast_rows)

    # The token count is taken before exploding, so it is computed once per
    # document rather than once per token.
    split = docs.select(key, *keep, split_tokens(F.col(text_col)).alias("_tokens"))
    counted = split.select(key, *keep, F.size("_tokens").alias("n_tokens"), "_tokens")
    tokens = counted.select(key, *keep, "n_tokens", F.posexplode_outer("_tokens").alias("pos", "token"))
    # Stop words are flagged by a left join, not removed by an anti join, so a
    # document made only of stop words keeps its row (with empty arrays).
    flagged = tokens.join(stops, F.lower(tokens["token"]) == stops["stop_word"], "left").select(
        key, *keep, "n_tokens", "pos", "token", F.col("stop_word").isNotNull().alias("is_stop")
    )
    lemmatised = flagged.join(lemmas, flagged["token"] == lemmas["form"], "left").select(
        key, *keep, "n_tokens", "pos", "is_stop", F.coalesce("lemma", "token").alias("lemma")
    )
    tagged = lemmatised.join(tags, lemmatised["lemma"] == tags["word"], "left").select(
        key, *keep, "n_tokens", "pos", "is_stop", "lemma", F.coalesce("tag", F.lit(DEFAULT_TAG)).alias("tag")
    )
    item = F.when(F.col("pos").isNotNull() & ~F.col("is_stop"), F.struct("pos", "lemma", "tag"))
    grouped = tagged.groupBy(key).agg(
        *[F.first(c).alias(c) for c in keep],
        F.first("n_tokens").alias("n_tokens"),
        F.sort_array(F.collect_list(item)).alias("_items"),
    )
    lemmas_col = F.transform("_items", lambda x: x["lemma"])
    selected = F.transform(
        F.filter("_items", lambda x: x["tag"].isin(SELECTED_TAGS)), lambda x: x["lemma"]
    )
    return grouped.select(
        key,
        *keep,
        F.col("n_tokens").cast("int").alias("n_tokens"),
        lemmas_col.alias("lemmas"),
        F.transform("_items", lambda x: x["tag"]).alias("tags"),
        selected.alias("selected"),
    ).withColumn("all_tokens", merged_tokens(F.col("selected"), neighbour_pairs(F.col("lemmas"))))


def annotate(
    docs: DataFrame,
    lexicons: Lexicons,
    key: str = "complaint_id",
    text_col: str = "text",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Annotate ``docs`` into ``(key, n_tokens, lemmas, bigrams, tags, selected, all_tokens)``.

    ``keep`` lists further columns of ``docs`` carried through unchanged.
    Documents with no token keep their row, with empty arrays.
    """
    keep = keep or []
    shared = lexicons.dictionaries(max_broadcast_rows)
    if shared is None:
        found = _joined(docs, lexicons, key, text_col, max_broadcast_rows, keep)
    else:
        ship_by_value()
        texts = docs.select(key, *keep, F.col(text_col).alias("text"))
        schema = StructType(texts.schema.fields[:-1]).add("n_tokens", IntegerType())
        for name in ("lemmas", "tags", "selected", "all_tokens"):
            schema = schema.add(name, ArrayType(StringType()))
        found = texts.mapInArrow(_looked_up(shared), schema)
    return found.withColumn("bigrams", neighbour_pairs(F.col("lemmas"))).select(
        key, *keep, "n_tokens", "lemmas", "bigrams", "tags", "selected", "all_tokens"
    )


def tokens_with_bigrams(selected: Column, bigrams: Column) -> Column:
    """Selected lemmas followed by whole two-word bigrams; ``[]`` when both are empty."""
    return F.concat(selected, bigrams)
