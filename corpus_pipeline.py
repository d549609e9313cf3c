"""From raw documents to tokens: a corpus pipeline in five stages.

Each stage takes what the one before it kept. All but the last return the
columns of the documents table; the last adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.boilerplate import remove_boilerplate
from narrata.llm.bpe import encode_texts, read_definition
from narrata.llm.contamination import find_passages
from narrata.llm.near_duplicates import near_duplicates
from narrata.llm.quality import ACCEPTED, fit_quality, score_quality
from narrata.llm.scratch import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labels table, accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = score_quality(docs, model).where(F.col("score") < ACCEPTED).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; ``n_chars`` follows the text."""
    cleaned = remove_boilerplate(docs, removed_col="_removed")
    shorter = F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", shorter).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's id, tokens, their number, and the text that they decode to."""
    return encode_texts(docs, read_definition(), decode=True).select(
        "doc_id", F.expr("length(tokens) div 4").alias("n_tokens"), "tokens", F.col("decoded").alias("text")
    )


STAGES = [
    ("quality", keep_good),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("contamination", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
