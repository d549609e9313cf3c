"""Removal of lines that many sites share, by HyperLogLog sketches.

Menus, notices and slogans stand on many sites, in documents that have nothing
else in common. For each line, a mergeable sketch counts the sites that have
it; lines near the threshold are counted exactly. Copies of one document share
all their lines, so documents that have no text of their own besides another's
count as one with it, and are left for near-duplicate removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.scratch import discard, saved

# Sites, and unlike documents, from which a line is boilerplate.
MIN_SITES = 10
# Standard error of the sketch, and how many of it around a threshold call for exact counts.
ERROR, NEAR = 0.1, 3
# Hashed word pairs that stand for a line. An edited word changes two of them, so an edited line keeps half or more.
MARKS = 8
# The lowest marks of a document in so many classes lead to its copies.
LEADS = 8
# Words of a line that no copy has on its own, and the share of lines that a copy has in common at least.
OWN_WORDS, COPIED = 4, 0.75
# Parts that the rows of one frequent key are dealt to.
PARTS = 8


def _different_lines(text: Column) -> Column:
    """A text's different lines, but for blank ones."""
    return F.array_distinct(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")))


def _document(lines: Column) -> Column:
    """One hash for all lines of a text."""
    return F.xxhash64(lines)


def _in_parts(many: DataFrame, few: DataFrame, key: str, part: Column, how: str = "inner") -> DataFrame:
    """Join on ``key``, with the rows of each key dealt to ``PARTS`` parts."""
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    return many.withColumn("part", F.pmod(part, F.lit(PARTS)).cast("int")).join(few.select("*", every), [key, "part"], how).drop("part")


def _copies(lines: DataFrame) -> DataFrame:
    """``document`` and ``kind``, the document that it is a copy of, for each that is one.

    The lowest marks lead a document to the one with most of them in common,
    the same for all copies in a group. It is a copy if each of its lines also
    stands there, perhaps edited; only short lines may differ, and few of them.
    """
    marks = lines.select("document", F.explode(F.slice("marks", 1, 2)).alias("mark"))
    lowest = [F.min(F.when(F.pmod("mark", F.lit(LEADS)) == i, F.col("mark"))) for i in range(LEADS)]
    leads = saved(marks.groupBy("document").agg(F.array_compact(F.array(*lowest)).alias("leads")).select("document", F.explode("leads").alias("lead")))
    first = leads.groupBy("lead").agg(F.min("document").alias("kind"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    led = _in_parts(leads, first, "lead", F.col("document")).groupBy("document", "kind").agg(F.count(F.lit(1)).alias("n"))
    best = led.groupBy("document").agg(F.max_by("kind", F.struct("n", F.bitwise_not("kind"))).alias("kind"))
    pairs = saved(best.where("document <> kind"))

    known = (
        lines.join(pairs.select(F.col("kind").alias("document")).distinct(), "document")
        .select("document", F.explode("marks").alias("mark"))
        .select(F.xxhash64("document", "mark").alias("place")).distinct().withColumn("known", F.lit(1))
    )
    looked_up = lines.join(pairs, "document").select("document", "kind", "line", "n_words", F.explode("marks").alias("mark"))
    asked = looked_up.select("document", "kind", "line", "n_words", F.xxhash64("kind", "mark").alias("place"))
    by_line = _in_parts(asked, known, "place", F.col("document"), "left").groupBy("document", "kind", "line").agg(
        F.max("n_words").alias("n_words"), (2 * F.count("known") >= F.count(F.lit(1))).alias("known")
    )
    found = saved(
        by_line.groupBy("document", "kind")
        .agg(F.avg(F.col("known").cast("int")).alias("share"), F.max(~F.col("known") & (F.col("n_words") >= OWN_WORDS)).alias("own"))
        .where((F.col("share") >= COPIED) & ~F.col("own"))
        .select("document", "kind")
    )
    discard(leads, pairs)
    return found


def _lines(docs: DataFrame, text_col: str, site_col: str) -> DataFrame:
    """One row for each different line of a document: hashes of the document and the line, the site, words and marks."""
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    return (
        docs.select(F.col(site_col).alias("site"), _different_lines(F.col(text_col).cast("string")).alias("lines"))
        .select("site", _document(F.col("lines")).alias("document"), F.explode("lines").alias("text"))
        .select("site", "document", F.xxhash64("text").alias("line"), F.split(F.trim("text"), " ").alias("words"))
        .select("site", "document", "line", F.size("words").alias("n_words"), F.slice(F.sort_array(pairs), 1, MARKS).alias("marks"))
    )


def boilerplate_lines(
    docs: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """Hashes of boilerplate lines: ``line``, ``documents``, ``sites`` and ``unlike``, the documents without copies.

    A line is boilerplate if it stands on ``min_sites`` sites or more, and
    still in as many documents when near copies count as one. ``sites`` is an
    estimate where it is far from the threshold. Null sites, null texts and
    blank lines don't count; a document's repeats of a line count once.
    """
    lines = saved(_lines(docs, text_col, site_col))
    sketched = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.approx_count_distinct("site", ERROR).alias("sites"))
    possible = saved(sketched.where((F.col("documents") >= min_sites) & (F.col("sites") >= min_sites * (1 - NEAR * ERROR))))
    exact = (
        lines.join(possible.where(F.col("sites") < min_sites * (1 + NEAR * ERROR)).select("line"), "line")
        .where("site IS NOT NULL")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    wide = saved(
        possible.join(exact, "line", "left").withColumn("sites", F.coalesce("exact", "sites")).drop("exact").where(F.col("sites") >= min_sites)
    )
    holders = saved(lines.where("site IS NOT NULL").join(wide.select("line"), "line").select("document", "line").distinct())
    copies = _copies(lines.where("site IS NOT NULL"))
    unlike = (
        holders.join(copies, "document", "left")
        .select("line", F.coalesce("kind", "document").alias("kind"))
        .distinct()
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("unlike"))
    )
    found = saved(wide.join(unlike.where(F.col("unlike") >= min_sites), "line").select("line", "documents", "sites", "unlike"))
    discard(lines, possible, wide, holders, copies)
    return found


def remove_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    removed_col: str = "lines_removed",
) -> DataFrame:
    """Take boilerplate lines out of all texts; adds ``removed_col``, the number of lines taken out.

    Returns every row of ``docs`` with all its columns; one that has the name
    of ``removed_col`` is replaced. Null texts stay null, empty ones empty, and a text of nothing
    but boilerplate becomes empty. Rows that repeat an id, or have none, are
    each cleaned by their own text.
    """
    found = boilerplate_lines(docs, text_col, site_col, min_sites).select("line")
    # All columns of the caller are in one struct, so that no name can clash.
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"))
    own = F.col("row").getField
    keyed = rows.select("row", own(id_col).alias("id"), own(text_col).cast("string").alias("text")).withColumn("document", _document(_different_lines(F.col("text"))))
    hits = (
        keyed.select("id", "document", F.explode(_different_lines(F.col("text"))).alias("line"))
        .withColumn("line", F.xxhash64("line"))
        .join(found, "line")
        .groupBy(F.col("id").alias("hit_id"), F.col("document").alias("hit_document"))
        .agg(F.collect_set("line").alias("hits"))
    )
    split = F.split("text", "\n")
    kept = F.filter(split, lambda line: ~F.array_contains("hits", F.xxhash64(line)))
    cleaned = keyed.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("document") == F.col("hit_document")), "left").withColumn(
        "kept", F.when(F.col("hits").isNotNull(), kept)
    )
    return cleaned.select(
        *(
            (F.coalesce(F.array_join("kept", "\n"), "text") if name == text_col else own(name)).alias(name)
            for name in docs.columns
            if name != removed_col
        ),
        F.coalesce(F.size(split) - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).alias(removed_col),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    return remove_boilerplate(spark.read.parquet(f"{data_dir}/documents.parquet"))
