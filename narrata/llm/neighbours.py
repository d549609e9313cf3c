"""Nearest vectors by collision-counting hashing.

Vectors are projected on random lines, and each line keeps them sorted. A
query opens a window around its own place on every line. The windows are
widened step by step, and vectors that lie in enough of them are candidates,
whose inner products are then computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Lines that vectors are projected on.
LINES = 96
# Share of the windows that a candidate lies in.
COLLISIONS = 0.5
# Share of a block's vectors that become candidates before the windows stop widening. In 64 dimensions most
# vectors are about equally far, so high recall takes many.
CANDIDATES = 0.3
WIDEN = 1.25
# Rows of the index and queries that one task handles.
INDEX_ROWS, QUERY_ROWS = 60_000, 300


class SortedLines:
    """Vectors sorted along random lines."""

    def __init__(self, vectors: np.ndarray) -> None:
        count, width = vectors.shape
        squares = (vectors**2).sum(axis=1)
        self.radius = float(np.sqrt(squares.max()))
        # One more dimension gives all vectors equal length: the largest inner product is then the least distance.
        level = np.sqrt(np.maximum(self.radius**2 - squares, 0))
        lines = np.random.default_rng(11).standard_normal((width + 1, LINES))
        self.lines = lines[:-1] * self.radius
        places = (vectors @ lines[:-1] + level[:, None] * lines[-1]).T
        self.order = np.argsort(places, axis=1).astype(np.int32)
        places = np.take_along_axis(places, self.order, axis=1)
        # The lines stand end to end, so that one search finds a place on each.
        self.span = 4 * float(np.abs(places).max() + np.abs(self.lines).sum()) + 1
        self.base = np.arange(LINES) * self.span
        self.places = (places + self.base[:, None]).ravel()
        self.order = self.order.ravel()
        self.count = count

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Vectors that lie in enough windows around a query of unit length; ``least`` of them or more."""
        centre = query @ self.lines + self.base
        half = self.radius * 0.6
        low = high = np.searchsorted(self.places, centre)
        first, last = np.arange(LINES) * self.count, np.arange(1, LINES + 1) * self.count
        hits = np.zeros(self.count, np.int64)
        while True:
            left = np.maximum(np.searchsorted(self.places, centre - half), first)
            right = np.minimum(np.searchsorted(self.places, centre + half), last)
            fresh = [self.order[a:b] for a, b in zip(np.append(left, high).tolist(), np.append(low, right).tolist(), strict=True)]
            hits += np.bincount(np.concatenate(fresh), minlength=self.count)
            low, high = left, right
            found = np.flatnonzero(hits >= COLLISIONS * LINES)
            if len(found) >= min(least, self.count):
                return found
            half *= WIDEN


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _search(nearest: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if index.num_rows and queries.num_rows:
            ids, vectors = index.column("id").to_numpy(), _matrix(index.column("vector"))
            lines = SortedLines(vectors)
            least = int(CANDIDATES * len(ids)) + 2 * nearest
            for own, query in zip(queries.column("id").to_numpy(), _matrix(queries.column("vector")), strict=True):
                found = lines.candidates(query / np.sqrt(query @ query), least)
                found = found[ids[found] != own]
                rough = vectors[found] @ query
                if len(found) > nearest:
                    cut = np.partition(rough, -nearest)[-nearest]
                    found = found[rough >= cut - 1e-9 * (1 + abs(cut))]
                score = (vectors[found] * query).sum(axis=1)  # equal vectors get equal sums
                best = np.lexsort((ids[found], -score))[:nearest]
                out.append((np.full(len(best), own), ids[found][best], score[best]))
        query_id, vec_id, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0),) * 3
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, nearest: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, best first and ties to
    the smaller id. A row is no neighbour of a query with its own id. Rows
    take no part if their id or vector is null, or the vector is empty, zero
    or holds a null or a value that isn't finite. Of rows that repeat an id,
    the one with the smallest vector counts. Vectors that have another length than a query are not compared with it.
    Other columns are ignored.

    Every vector is indexed, in blocks of about ``INDEX_ROWS``, and every
    block of queries visits all of them.
    """

    def usable(df: DataFrame) -> DataFrame:
        fit = "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where("id IS NOT NULL").where(fit).groupBy("id").agg(F.min("vector").alias("vector"))

    def blocks(df: DataFrame, rows: int) -> int:
        return df.count() // rows + 1

    index, asked = usable(vectors), usable(queries)
    index_blocks, query_blocks = blocks(vectors, INDEX_ROWS), blocks(queries, QUERY_ROWS)

    def spread(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.select(
            "id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    task = ["width", "index_block", "query_block"]
    left = spread(index, "index_block", index_blocks, "query_block", query_blocks).groupBy(*task)
    right = spread(asked, "query_block", query_blocks, "index_block", index_blocks).groupBy(*task)
    found = left.cogroup(right).applyInArrow(_search(nearest), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
