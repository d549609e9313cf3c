"""Vocabulary, inverse document frequency and TF-IDF weights.

Terms are counted from whole token lists, grouped by term alone, so no pair of
document and term is ever shuffled. The vocabulary keeps terms in at least ``min_df`` documents and at most ``max_df_fraction`` of
them, ranked by total occurrences (ties by term, so the ranking never
depends on partitioning) and capped at ``max_terms``. The cap also bounds
everything that is shipped to tasks or held by model fits.

For MLlib, the same weights are produced as sparse vectors by a
``PipelineModel`` of ``CountVectorizerModel`` (built from the ranked
vocabulary, not refitted) and ``ElementwiseProduct`` with the IDF vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.operators.sizing import ordered_index
from narrata.operators.tasks import ship_by_value

MAX_TERMS = 262_144
# Documents whose terms a task counts at a time.
SLICE_ROWS = 1_000
# How a vector column is stored in Parquet; read with this type, its entries are plain arrays.
STORED_VECTOR = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def doc_term_counts(annotated: DataFrame, key: str = "complaint_id", tokens: str = "all_tokens") -> DataFrame:
    """``(key, term, tf)``: occurrences of each term in each document."""
    return (
        annotated.select(key, F.explode(tokens).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the terms of some documents at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            tokens = batch.column(0).slice(start, SLICE_ROWS)
            sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
            coded = tokens.flatten().dictionary_encode("encode")
            codes, n_terms = coded.indices.to_numpy(), len(coded.dictionary)
            # Each term once for each document that holds it.
            held = np.unique(np.repeat(np.arange(len(sizes)), sizes) * n_terms + codes)
            counts = [np.bincount(c, minlength=n_terms) for c in (codes, held % max(n_terms, 1))]
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary.cast(pa.string()), *map(pa.array, counts)], ["term", "term_count", "doc_freq"]
            )


def term_statistics(docs: DataFrame, tokens: str = "all_tokens") -> DataFrame:
    """``(term, term_count, doc_freq)`` over rows that each hold a document's tokens."""
    ship_by_value()
    counted = docs.select(tokens).mapInArrow(_count_terms, "term string, term_count long, doc_freq long")
    return counted.groupBy("term").agg(F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq"))


def fit_vocabulary(
    docs: DataFrame,
    n_docs: int,
    min_df: int = 3,
    max_df_fraction: float = 0.95,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """``(term_id, term, term_count, doc_freq, idf)`` for the kept terms.

    ``idf = ln((N + 1) / (doc_freq + 1))`` with N the number of documents,
    those without any term included.
    """
    candidates = term_statistics(docs).where(
        (F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= F.lit(max_df_fraction * n_docs))
    )
    ranked = ordered_index(candidates, [F.desc("term_count"), F.asc("term")], "term_id")
    return ranked.where(F.col("term_id") < max_terms).select(
        F.col("term_id").cast("int").alias("term_id"),
        "term",
        F.col("term_count").cast("long").alias("term_count"),
        F.col("doc_freq").cast("long").alias("doc_freq"),
        F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"),
    )


def tfidf_long(doc_terms: DataFrame, vocabulary: DataFrame, key: str = "complaint_id") -> DataFrame:
    """``(key, term_id, term, tf, tfidf)`` for vocabulary terms; others are ignored.

    The vocabulary is at most ``MAX_TERMS`` rows, so it is broadcast.
    """
    vocab = F.broadcast(vocabulary.select("term_id", "term", "idf"))
    return doc_terms.join(vocab, "term").select(
        key,
        "term_id",
        "term",
        F.col("tf").cast("long").alias("tf"),
        (F.col("tf") * F.col("idf")).alias("tfidf"),
    )


def vector_terms(vectors: DataFrame, vocabulary: DataFrame, keep: list[str]) -> DataFrame:
    """``(*keep, term_id, term, tf, tfidf)``: the entries of ``tf`` and ``tfidf``, both read as ``STORED_VECTOR``."""
    entries = F.inline(F.arrays_zip("tf.indices", "tf.values", "tfidf.values")).alias("term_id", "tf", "tfidf")
    vocab = F.broadcast(vocabulary.select("term_id", "term"))
    return vectors.select(*keep, entries).join(vocab, "term_id").select(
        *keep, "term_id", "term", F.col("tf").cast("long").alias("tf"), "tfidf"
    )


def total_weight(vectors: DataFrame, column: str) -> float:
    """The sum of all entries of ``column``, read as ``STORED_VECTOR``; 0 without any."""
    weights = F.aggregate(F.col(f"{column}.values"), F.lit(0.0), lambda total, weight: total + weight)
    return float(vectors.agg(F.sum(weights)).first()[0] or 0.0)


def vectorizer(vocabulary: DataFrame, tokens: str = "all_tokens") -> PipelineModel:
    """A fitted ``PipelineModel`` that maps token arrays to ``tf`` and ``tfidf`` vectors.

    Collects the vocabulary, which ``fit_vocabulary`` caps at ``MAX_TERMS``
    terms, because MLlib keeps it in the model.
    """
    rows = vocabulary.select("term_id", "term", "idf").orderBy("term_id").collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"vocabulary of {len(rows)} terms exceeds the cap of {MAX_TERMS}")
    terms = [r["term"] for r in rows]
    idf = Vectors.dense([r["idf"] for r in rows])
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol="tf")
    weigh = ElementwiseProduct(scalingVec=idf, inputCol="tf", outputCol="tfidf")
    return PipelineModel(stages=[cv, weigh])
