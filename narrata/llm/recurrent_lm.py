"""Log probabilities of whole documents under a gated recurrent language model.

Documents are gathered in blocks with a word list each, so that counts over
the whole corpus travel once for each block and word. The network predicts
symbols: frequent words have one each, all others share symbols by their
endings and are told apart by their counts in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.gated_model import SYMBOLS, Network, initial, pack, unpack
from narrata.llm.scratch import saved
from narrata.llm.slices import lists, text_slices, words_and_endings

# Stands for the end of a document among the hashes of words.
END = 0
# Symbols that words share by their endings; the other symbols are the most frequent words.
SHARED = 73
OWN = SYMBOLS - SHARED
# Text bytes in a block.
BLOCK_BYTES = 16 << 20
# Eighths of the blocks that each turn of training ends with. Tasks train apart within a turn and
# go on from their mean, so a short first turn brings them onto common ground.
TURNS = (1, 3, 8)


def _gather_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number = TaskContext.get().partitionId(), 0
    parts: list[tuple] = []
    size = 0

    def block() -> pa.RecordBatch:
        ids, held, lengths, words, endings = zip(*parts, strict=True)
        lengths = np.concatenate(lengths)
        held = pa.concat_arrays(held)
        different, first, codes = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        learnt = np.repeat(~held.to_numpy(zero_copy_only=False).astype(bool), lengths)
        seen = np.bincount(codes[learnt], minlength=len(different))
        one = lambda array: pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), array)
        columns = {
            "block": pa.array([task << 24 | number]),
            "ids": one(pa.concat_arrays(ids)),
            "held": one(held),
            "lengths": lists([lengths.astype(np.int32)], pa.int32()),
            "codes": pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
            "words": lists([different.view(np.int64)], pa.int64()),
            "endings": lists([np.concatenate(endings)[first].astype(np.int32)], pa.int32()),
            "seen": lists([seen.astype(np.int32)], pa.int32()),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    for part in text_slices(batches, "text"):
        words, endings, bounds = words_and_endings(part.column("text"))
        words, endings = np.insert(words, bounds[1:], END), np.insert(endings, bounds[1:], END)
        parts.append((part.column("id"), part.column("held"), np.diff(bounds) + 1, words, endings))
        size += part.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield block()
            parts, size, number = [], 0, number + 1
    if parts:
        yield block()


class Symbols:
    """Which symbol each word has, and how likely each word is among those that share its symbol."""

    def __init__(self, own: list[tuple[int, int]], shared: list[tuple[int, int, int]]) -> None:
        words = np.array([word for word, _ in own], np.int64)
        self.order = np.argsort(words)
        self.words = words[self.order]
        self.counts = np.zeros(SYMBOLS)
        self.counts[: len(own)] = [count for _, count in own]
        # One more than all counts and words: what is left for words that were never seen.
        self.mass = np.ones(SHARED)
        for symbol, count, words_with_it in shared:
            self.counts[OWN + symbol] = count
            self.mass[symbol] += count + words_with_it

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.order[at], OWN + endings % SHARED)

    def within(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each word given its symbol."""
        share = np.log10((counts + 1) / self.mass[np.maximum(symbols - OWN, 0)])
        return np.where(symbols < OWN, 0.0, share)


def _train(symbols: Symbols, weights: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, count = Network(unpack(weights)), 0
        for batch in batches:
            for row in range(batch.num_rows):
                words, endings, held, lengths = (
                    batch.column(n)[row].values.to_numpy(zero_copy_only=False) for n in ("words", "endings", "held", "lengths")
                )
                learnt = ~held.astype(bool)
                codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.int32)[np.repeat(learnt, lengths)]
                network.read(symbols.of(words, endings)[codes], lengths[learnt].astype(np.int64), learn=True)
                count += len(codes)
        if count:
            flat = pack(network.weights).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([count]), lists([flat], pa.float64())], ["count", "weights"])

    return run


def train_network(blocks: DataFrame, symbols: Symbols) -> np.ndarray:
    """Weights after one pass over all documents that may be learnt from.

    Tasks train on their own blocks and return one set of weights each, which
    Spark averages by the number of words behind them.
    """
    weights = pack(initial(symbols.counts))
    before = 0
    for until in TURNS:
        part = F.pmod(F.xxhash64("block"), F.lit(TURNS[-1]))
        chosen = blocks.where((part >= before) & (part < until)).select("codes", "words", "endings", "held", "lengths")
        trained = chosen.mapInArrow(_train(symbols, weights), "count bigint, weights array<double>")
        mean = (
            trained.select("count", F.posexplode("weights").alias("place", "weight"))
            .groupBy("place")
            .agg((F.sum(F.col("weight") * F.col("count")) / F.sum("count")).alias("weight"))
            .collect()  # as many rows as the network has weights
        )
        for row in mean:
            weights[row.place] = row.weight
        before = until
    return weights


def _score(symbols: Symbols, weights: np.ndarray, total: int, different: int):
    def run(block: pa.Table, counted: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({})
        row = {name: block.column(name)[0] for name in block.column_names}
        words, endings, lengths = (row[n].values.to_numpy().astype(np.int64) for n in ("words", "endings", "lengths"))
        counts = np.zeros(len(words), np.int64)
        counts[counted.column("place").to_numpy()] = counted.column("count").to_numpy()
        codes = np.frombuffer(row["codes"].as_buffer(), np.int32)
        symbol = symbols.of(words, endings)
        model = Network(unpack(weights)).read(symbol[codes], lengths, learn=False) / np.log(10)
        starts = np.cumsum(lengths) - lengths
        add = lambda values: np.add.reduceat(values, starts)
        return pa.table(
            {
                "id": row["ids"].values,
                "held_out": row["held"].values,
                "n_tokens": pa.array(lengths),
                "n_known": pa.array(add((counts > 0).astype(np.int64)[codes])),
                "base_score": pa.array(add(np.log10((counts + 1) / (total + different + 1))[codes])),
                "score": pa.array(add(model.astype(np.float64) + symbols.within(symbol, counts)[codes])),
            }
        )

    return run


def score_documents(docs: DataFrame, held: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a model learnt from those for which ``held`` isn't true.

    Returns one row for each row of ``docs``: the id column, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (those among the learnt
    words), ``train_tokens``, ``base_score`` (log10 probability by word counts
    alone, with one added to each) and ``score`` (log10 probability by the
    network). Words are split at white space with A to Z lower-cased. Null and
    empty texts consist of their end. If nothing may be learnt, all words are
    unknown. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.coalesce(held, F.lit(False)).alias("held"),
    )
    kind = texts.schema["id"].dataType.simpleString()
    blocks = saved(
        texts.mapInArrow(
            _gather_blocks,
            f"block bigint, ids array<{kind}>, held array<boolean>, lengths array<int>, codes binary, "
            "words array<bigint>, endings array<int>, seen array<int>",
        )
    )
    entries = blocks.select(F.inline(F.arrays_zip("words", "endings", "seen")))
    counts = saved(
        entries.where("seen > 0").groupBy(F.col("words").alias("word"), F.col("endings").alias("ending")).agg(F.sum("seen").alias("count"))
    )
    total, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(OWN - 1)
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    own = [(END, ends), *((row.word, row["count"]) for row in top.collect())]
    shared = (
        counts.where(~F.col("word").isin([word for word, _ in own]))
        .groupBy((F.col("ending") % SHARED).alias("symbol"))
        .agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("words"))
        .collect()
    )
    symbols = Symbols(own, [tuple(row) for row in shared])
    weights = train_network(blocks, symbols)

    places = blocks.select(F.col("block").alias("of_block"), F.posexplode("words").alias("place", "word"))
    counted = places.join(counts, "word").select("of_block", "place", "count")
    scored = (
        blocks.drop("seen")
        .groupBy("block")
        .cogroup(counted.groupBy("of_block"))
        .applyInArrow(
            _score(symbols, weights, total, different),
            f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double",
        )
    )
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, by id, is held out from learning."""
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), held)
