"""Jobs over annotated tokens: token lists, counts, lexicon checks, frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.operators.annotate import tokens_with_bigrams
from narrata.operators.sizing import top_n_per_group
from narrata.plans.project import KEY, ComplaintProject


def annotate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas, bigrams, tags, selected lemmas and the merged token list per complaint."""
    a = ComplaintProject(spark, data_dir).annotated()
    return a.select(KEY, "lemmas", "bigrams", "tags", "selected", "all_tokens")


def annotate_with_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists with whole two-word bigrams instead of re-split ones."""
    a = ComplaintProject(spark, data_dir).annotated()
    return a.select(KEY, tokens_with_bigrams(F.col("selected"), F.col("bigrams")).alias("all_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens surviving each preparation stage, per complaint."""
    p = ComplaintProject(spark, data_dir)
    known = p.tfidf().groupBy(KEY).agg(F.sum("tf").alias("n_known"))
    a = p.annotated().join(known, KEY, "left")
    return a.select(
        KEY,
        F.col("n_tokens").cast("int").alias("n_tokens"),
        F.size("lemmas").cast("int").alias("n_kept"),
        F.size("selected").cast("int").alias("n_selected"),
        F.size("bigrams").cast("int").alias("n_bigrams"),
        F.size("all_tokens").cast("int").alias("n_all"),
        F.coalesce("n_known", F.lit(0)).cast("int").alias("n_known"),
    )


def validate_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon entries with two or more rows, their values and the one preparation uses."""
    p = ComplaintProject(spark, data_dir)

    def dupes(df: DataFrame, name: str, entry, value, chosen) -> DataFrame:
        g = df.select(entry.alias("entry"), value.alias("value")).groupBy("entry").agg(
            F.count(F.lit(1)).alias("entry_rows"),
            F.sort_array(F.collect_set("value")).alias("values"),
            F.min("value").alias("_min"),
        )
        g = g.where(F.col("entry_rows") >= 2)
        return g.select(
            F.lit(name).alias("lexicon"),
            "entry",
            F.col("entry_rows").cast("long").alias("entry_rows"),
            "values",
            (chosen if chosen is not None else F.col("_min")).alias("chosen"),
        )

    lem = dupes(p.table("lemma_forms"), "lemma_forms", F.col("form"), F.col("lemma"), None)
    pos = dupes(p.table("pos_lexicon"), "pos_lexicon", F.col("word"), F.col("tag"), None)
    norm = F.lower(F.regexp_replace("word", r"(?U)^\s+|\s+$", ""))
    stops = dupes(p.table("stop_words"), "stop_words", norm, F.col("word"), F.col("entry"))
    return lem.unionByName(pos).unionByName(stops)


def top_bigrams_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most frequent lemma pairs of each product category."""
    p = ComplaintProject(spark, data_dir)
    pairs = p.annotated().select("category", F.explode("bigrams").alias("bigram"))
    counts = pairs.groupBy("category", "bigram").agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_n_per_group(counts, ["category"], [F.desc("occurrences"), F.asc("bigram")], n)
    return top.select("category", F.col("rank").cast("int").alias("rank"), "bigram", "occurrences")


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Documents, tokens and an estimate of distinct terms before fitting a vocabulary."""
    a = ComplaintProject(spark, data_dir).annotated()
    docs = a.agg(F.count(F.lit(1)).alias("documents"), F.sum(F.size("all_tokens")).alias("tokens"))
    distinct = a.select(F.explode("all_tokens").alias("t")).agg(
        F.approx_count_distinct("t", rsd).alias("distinct_terms")
    )
    d, e = docs.first(), distinct.first()
    return spark.createDataFrame(
        [(int(d["documents"]), int(d["tokens"] or 0), int(e["distinct_terms"]))],
        "documents bigint, tokens bigint, distinct_terms bigint",
    )


def frequent_terms_approx(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Terms making up at least ``min_share`` of all prepared tokens.

    Counting is a partial (map-side) aggregation whose memory per task is
    bounded by spilling, and the result is exact, which meets any error
    allowance.
    """
    a = ComplaintProject(spark, data_dir).annotated()
    terms = a.select(F.explode("all_tokens").alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = int(a.agg(F.sum(F.size("all_tokens"))).first()[0] or 0)
    return counts.where(F.col("estimated_count") >= F.lit(min_share * total)).select(
        "term", "estimated_count", F.lit(total).cast("long").alias("total_tokens")
    )


# Terms that one sketch tracks. Its error is at most 3.5 / SKETCH_TERMS, about 0.00005, of all tokens.
SKETCH_TERMS = 65_536


def approx_term_frequencies_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that make up at least a thousandth of the tokens, per category and overall, from count sketches.

    One sketch of bounded size is saved per category; the whole corpus's is
    merged from these. ``category`` is null for the whole corpus. Estimates
    never lie below the exact count.
    """
    p = ComplaintProject(spark, data_dir)

    def build() -> DataFrame:
        tokens = p.annotated().select("category", F.explode("all_tokens").alias("term"))
        sketch = F.expr(f"approx_top_k_accumulate(term, {SKETCH_TERMS})")
        return tokens.groupBy("category").agg(sketch.alias("sketch"), F.count(F.lit(1)).alias("total_tokens"))

    saved = p.ws.table("term_sketches", build)
    whole = saved.agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_TERMS})").alias("sketch"), F.sum("total_tokens").alias("total_tokens"))
    scopes = saved.unionByName(whole.where("total_tokens > 0").withColumn("category", F.lit(None).cast("string")))
    # At most 1,000 terms can each hold a thousandth of the tokens.
    terms = scopes.select("category", "total_tokens", F.octet_length("sketch.sketch").cast("long").alias("sketch_bytes"), F.inline(F.expr("approx_top_k_estimate(sketch, 2000)")))
    return terms.where(F.col("count") * 1000 >= F.col("total_tokens")).select(
        "category", F.col("item").alias("term"), F.col("count").alias("estimated_count"), "total_tokens", "sketch_bytes"
    )
