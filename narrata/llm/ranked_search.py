"""Ranked lexical search by pipelined term partitioning.

The terms of all items belong to a row of owners, the rarest to the first.
Bundles of items travel from owner to owner. Each owner adds what its terms
contribute to the documents' scores; the bundle carries the sums along. After
each owner, documents that the remaining terms can't lift among the best are
dropped. All arithmetic is on integers, so the order of adding doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from narrata.llm.scratch import saved
from narrata.llm.slices import TERM_BYTES, lists, text_slices, word_hashes

# A term belongs to the first owner whose share of the documents it doesn't exceed.
OWNERS = (1 / 64, 1 / 8, 1.0)
# Documents, and bytes of text, that are scored together; items in a bundle.
BLOCK_ROWS, BLOCK_BYTES = 4096, 8 << 20
BUNDLE_ITEMS = 256
# Parts in which copies of the bundles are dealt to the blocks.
DEALS = 64
# Most that a term of weight 1 can add to a score.
LARGEST_FACTOR = 1_000_000
# Bits of the filter that tells which terms any item has; it may let others pass.
FILTER_BITS = 23

RANKING_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS all_terms FROM lengths),
postings AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, docs
),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
scores AS (
    SELECT item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // all_terms))))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER best)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""


def _count_terms(wanted: bytes | None):
    """Terms of each text with their numbers; with ``wanted`` only those whose bit is set.

    Blocks start at multiples of ``BLOCK_ROWS`` and number their rows by ascending id.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        first = TaskContext.get().partitionId() << 33
        for part in text_slices(batches, "text", BLOCK_BYTES):
            for start in range(0, part.num_rows, BLOCK_ROWS):
                block = part.slice(start, BLOCK_ROWS)
                row = first
                for rows in text_slices([block.take(pc.sort_indices(block.column("id")))], "text"):
                    yield row, rows
                    row += rows.num_rows
                first += BLOCK_ROWS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.frombuffer(wanted, np.uint8)
        for row, part in blocks(batches):
            hashes, bounds = word_hashes(part.column("text"), TERM_BYTES)
            terms, counts = [], []
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                own = hashes[start:stop]
                if bits is not None:
                    place = own >> np.uint64(64 - FILTER_BITS)
                    own = own[bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
                found, often = np.unique(own, return_counts=True)
                terms.append(found.view(np.int64))
                counts.append(often)
            rows = pa.array(np.arange(row, row + part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [rows, part.column("id"), pa.array(np.diff(bounds)), lists(terms, pa.int64()), lists(counts, pa.int64())],
                ["row", "id", "n", "terms", "counts"],
            )

    return run


def _terms(table: DataFrame, id_col: str, text_col: str, wanted: bytes | None = None) -> DataFrame:
    texts = table.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return saved(texts.mapInArrow(_count_terms(wanted), f"row bigint, id {kind}, n bigint, terms array<bigint>, counts array<bigint>"))


def _term_filter(items: DataFrame) -> bytes:
    """A bit for every value of the first ``FILTER_BITS`` bits of a term's hash, set where an item has such a term."""
    # Spark's bitmaps have 4096 bytes and count positions from 1.
    place = F.shiftrightunsigned("term", 64 - FILTER_BITS) + 1
    maps = items.select(F.explode("terms").alias("term")).groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = bytearray(1 << (FILTER_BITS - 3))
    for row in maps.collect():
        start = (row.bucket - 1) * 4096
        out[start : start + 4096] = row.bits
    return bytes(out)


def _visit(owner: int, nearest: int):
    """One owner adds its terms' contributions to the sums that the bundles of a block carry."""

    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundles.num_rows:
            return bundles
        term, doc, factor = (postings.column(c).to_numpy() for c in ("term", "doc", "factor"))
        order = np.argsort(term, kind="stable")
        term, doc, factor = term[order], doc[order], factor[order]
        docs, scores = [], []
        sums = np.zeros(BLOCK_ROWS, np.int64)
        columns = (bundles.column(c).to_pylist() for c in ("terms", "weights", "owners", "docs", "scores"))
        for terms, weights, owners, old_docs, old_scores in zip(*columns, strict=True):
            terms, weights, owners = np.array(terms, np.int64), np.array(weights, np.int64), np.array(owners)
            sums[:] = 0
            sums[np.array(old_docs, np.int64)] = old_scores
            own = owners == owner
            starts, ends = np.searchsorted(term, terms[own]), np.searchsorted(term, terms[own], side="right")
            for start, end, weight in zip(starts.tolist(), ends.tolist(), weights[own].tolist(), strict=True):
                sums[doc[start:end]] += weight * factor[start:end]  # a document occurs once for each term
            found = np.flatnonzero(sums)
            score = sums[found]
            if len(found) > nearest:
                more = LARGEST_FACTOR * int(weights[owners > owner].sum())
                if more:
                    kept = score + more >= np.partition(score, -nearest)[-nearest]
                else:  # nothing can change any more, and ties go to the smaller id
                    kept = np.argsort(-score, kind="stable")[:nearest]
                found, score = found[kept], score[kept]
            docs.append(found)
            scores.append(score)
        left = bundles.select([c for c in bundles.column_names if c not in ("docs", "scores")])
        return left.append_column("docs", lists(docs, pa.int64())).append_column("scores", lists(scores, pa.int64()))

    return run


def search(
    docs: DataFrame, items: DataFrame, nearest: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``nearest`` documents with the highest scores above 0 for each item.

    Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``; ties go
    to the smaller id. Terms are runs of ASCII letters and digits and of
    non-ASCII signs, with A to Z lower-cased. A term's weight grows as fewer
    documents have it; its occurrences count less the more there are and the longer
    the document is. Repeated terms of an item count each time.

    Items and documents without text are neither ranked nor found. Rows that
    repeat an id are ranked or found each. Other columns are ignored.
    """
    asked = _terms(items, item_col, text_col)
    texts = _terms(docs, id_col, text_col, _term_filter(asked))
    size = texts.where("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = size.docs, size.terms or 1

    postings = texts.select("row", "n", F.inline(F.arrays_zip("terms", "counts")).alias("term", "tf"))
    spread = saved(postings.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    owner = F.lit(len(OWNERS) - 1)
    for k in reversed(range(len(OWNERS) - 1)):
        owner = F.when(F.col("df") <= OWNERS[k] * n_docs, k).otherwise(owner)
    bundles = asked.count() // BUNDLE_ITEMS + 1
    item_terms = saved(
        asked.select("row", "id", F.pmod(F.xxhash64("row"), F.lit(bundles)).cast("int").alias("bundle"), F.inline(F.arrays_zip("terms", "counts")).alias("term", "often"))
        .join(spread, "term")
        .select("row", "id", "bundle", "term", (F.col("often") * weight).alias("weight"), owner.alias("owner"))
        .where("weight > 0")
    )
    owned = saved(item_terms.select("bundle", "term", "owner").distinct())
    block, doc = F.expr(f"row div {BLOCK_ROWS}"), F.col("row") % BLOCK_ROWS
    m = F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms}L")
    scored = postings.join(owned, "term").select(
        block.alias("block"), "bundle", "owner", "term", doc.cast("int").alias("doc"), m.alias("m"), "tf"
    ).withColumn("factor", F.expr("(1000000000 * tf) div (1000 * tf + 8 * m)")).drop("m", "tf")

    none = F.array().cast("array<bigint>")
    deal = F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))).alias("deal")
    bundled = item_terms.groupBy("bundle", F.col("row").alias("item"), "id").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("t"))
    places = texts.select(block.alias("block")).distinct()
    travelling = (
        places.select("block", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1).cast("int"))).alias("bundle"))
        .withColumn("deal", (F.col("block") % DEALS).cast("int"))
        .join(bundled.select("*", deal).hint("merge"), ["bundle", "deal"])
        .select("block", "bundle", "item", "id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.owner").alias("owners"), none.alias("docs"), none.alias("scores"))
    )
    schema = travelling.schema
    for k in range(len(OWNERS)):
        at_owner = scored.where(F.col("owner") == k).drop("owner").groupBy("block", "bundle")
        travelling = travelling.groupBy("block", "bundle").cogroup(at_owner).applyInArrow(_visit(k, nearest), schema)

    # Of the best of each block the best of all remain, first with all ties, then by id.
    found = travelling.select("item", "id", "block", F.inline(F.arrays_zip("docs", "scores")).alias("doc", "score"))
    highest = Window.partitionBy("item").orderBy(F.desc("score"))
    leading = saved(found.withColumn("rank", F.rank().over(highest)).where(F.col("rank") <= nearest))
    named = leading.withColumn("row", F.col("block") * BLOCK_ROWS + F.col("doc")).join(texts.select("row", F.col("id").alias("doc_id")), "row")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        F.col("id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
