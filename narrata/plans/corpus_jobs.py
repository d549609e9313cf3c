"""Jobs that build and describe the cleaned training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.functions import text as tx
from narrata.functions.dates import month_start
from narrata.functions.hashing import key_bucket
from narrata.operators import profiling as pf
from narrata.operators.corpus import build_corpus, build_premask_corpus
from narrata.plans.project import KEY, ComplaintProject
from narrata.sources.records import source_field


def build_complaint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, unmasked narrative and a product category per complaint."""
    return ComplaintProject(spark, data_dir).corpus().select(KEY, "category", "text")


def strip_redaction_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masks removed two ways: neighbours glued together, or kept apart by a space."""
    pre = build_premask_corpus(ComplaintProject(spark, data_dir).spread_records())
    return pre.select(
        KEY,
        tx.strip_masks(F.col("text"), "").alias("glued"),
        tx.strip_masks(F.col("text"), " ").alias("spaced"),
    )


def clean_narratives_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus cleaning that keeps letters and digits of every script."""
    return build_corpus(ComplaintProject(spark, data_dir).spread_records(), unicode=True).select(KEY, "text")


def preview_clean_corpus(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` corpus rows with the smallest complaint ids, a fixed visual sample."""
    return ComplaintProject(spark, data_dir).corpus().orderBy(KEY).limit(n).select(KEY, "category", "text")


def category_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus documents and texts that cleaned to '' per product category."""
    corpus = ComplaintProject(spark, data_dir).corpus()
    return corpus.groupBy("category").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.when(F.col("text") == "", 1).otherwise(0)).cast("long").alias("empty_texts"),
    )


def dated_corpus(p: ComplaintProject) -> DataFrame:
    """Corpus rows with the month of their earliest valid received date."""
    dates = pf.complaint_dates(p.records())
    return p.corpus().join(dates, KEY, "left").withColumn("month", month_start(F.col("received")))


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus documents per receiving month and product category."""
    dated = dated_corpus(ComplaintProject(spark, data_dir))
    return dated.groupBy("month", "category").agg(F.count(F.lit(1)).alias("documents"))


def key_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 train/test sides from a hash of each complaint id alone."""
    corpus = ComplaintProject(spark, data_dir).corpus()
    bucket = key_bucket(F.col(KEY))
    return corpus.select(
        KEY, bucket.alias("bucket"), F.when(bucket < 70, "train").otherwise("test").alias("side")
    )


def corpus_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records feeding the corpus and how many are lost or emptied at each step."""
    p = ComplaintProject(spark, data_dir)
    records = p.records()
    narrative = source_field("complaint_what_happened")
    raw = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("_id").alias("distinct_ids"),
        F.sum(F.when(narrative.isNull(), 1).otherwise(0)).cast("long").alias("null_narratives"),
        F.sum(F.when(narrative.isNotNull() & (F.trim(narrative) == ""), 1).otherwise(0))
        .cast("long")
        .alias("space_only_narratives"),
    )
    distinct_rows = p.ws.table("distinct_records", lambda: pf.distinct_rows(p.flat_records())).agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    corpus = p.corpus().agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.when(F.col("text") == "", 1).otherwise(0)).cast("long").alias("empty_after_cleaning"),
    )
    with_terms = p.tfidf().select(KEY).distinct().agg(F.count(F.lit(1)).alias("with_terms"))
    vocab = p.vocabulary().agg(F.count(F.lit(1)).alias("vocabulary_size"))
    # Each part is a one-row aggregate; their scalars make the report row.
    v = {}
    for part in (raw, distinct_rows, corpus, with_terms, vocab):
        v.update(part.first().asDict())
    row = {
        "records": v["records"],
        "distinct_ids": v["distinct_ids"],
        "repeated_rows": v["records"] - v["distinct_rows"],
        "null_narratives": v["null_narratives"] or 0,
        "space_only_narratives": v["space_only_narratives"] or 0,
        "documents": v["documents"],
        "empty_after_cleaning": v["empty_after_cleaning"] or 0,
        "no_known_terms": v["documents"] - v["with_terms"],
        "vocabulary_size": v["vocabulary_size"],
    }
    schema = ", ".join(f"{k} bigint" for k in row)
    return spark.createDataFrame([tuple(int(x) for x in row.values())], schema)
