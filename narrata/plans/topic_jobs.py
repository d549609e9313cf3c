"""Jobs around the topic model: fits, quality, descriptions and topic breakdowns."""

from __future__ import annotations

from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.functions.hashing import split_side
from narrata.operators import features as fx
from narrata.operators import profiling as pf
from narrata.operators import topics as tp
from narrata.operators.scoring import UNDEFINED_LABEL
from narrata.plans.corpus_jobs import dated_corpus
from narrata.plans.project import KEY, ComplaintProject
from narrata.sources.tables import table_path
from narrata.workspace import Workspace


def fit_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five topics over the TF-IDF corpus; each complaint's mixture and dominant topic."""
    p = ComplaintProject(spark, data_dir)
    p.lda_record()  # k, seed, iterations, log-likelihood and log-perplexity
    p.ws.table("features_with_topics", lambda: p.features().join(p.topics(), KEY))
    return p.topics().select(KEY, "topic_weights", "topic")


def topic_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per dominant topic, ordered by topic."""
    topics = ComplaintProject(spark, data_dir).topics()
    return topics.groupBy("topic").agg(F.count(F.lit(1)).alias("documents")).orderBy("topic")


def lda_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood bound, total weight and log-perplexity on the training corpus."""
    r = ComplaintProject(spark, data_dir).lda_record()
    return spark.createDataFrame(
        [(r["log_likelihood"], r["total_weight"], r["log_perplexity"])],
        "log_likelihood double, total_weight double, log_perplexity double",
    )


def topic_top_terms(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` heaviest vocabulary terms of every topic."""
    p = ComplaintProject(spark, data_dir)
    return tp.topic_terms(p.lda_model(), p.vocabulary(), n)


def lda_iteration_sweep(spark: SparkSession, data_dir: str, iterations: tuple = (5, 10, 25)) -> DataFrame:
    """One fresh fit per iteration count on the same persisted features, with its quality."""
    p = ComplaintProject(spark, data_dir)
    rows = []
    for it in iterations:
        r = p.lda_record(max_iter=it)
        rows.append((r["k"], r["max_iter"], r["seed"], r["log_likelihood"], r["log_perplexity"]))
    return spark.createDataFrame(rows, "k int, max_iter int, seed bigint, log_likelihood double, log_perplexity double")


def lda_on_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-topic model fitted on raw term counts instead of TF-IDF weights."""
    p = ComplaintProject(spark, data_dir)
    model = p.lda_model(features_col="tf")
    mixtures = p.ws.table("topics_on_counts", lambda: tp.topic_mixtures(model, p.features(), KEY, "tf"))
    return mixtures.select(KEY, "topic_weights", "topic")


def train_split_model(p: ComplaintProject) -> LocalLDAModel:
    """The topic model fitted on the training split alone."""
    train = p.features().where(split_side(F.col(KEY)) == "train")
    return p.ws.artefact(
        "models/lda_tfidf_train_split",
        lambda path: tp.fit_lda(train, p.lda_settings, "tfidf", KEY, p.fit_partitions).write().save(path),
        LocalLDAModel.load,
    )


def held_out_lda_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A topic model fitted on the training split, evaluated on the held-out split."""
    p = ComplaintProject(spark, data_dir)
    feats = p.features().withColumn("side", split_side(F.col(KEY)))
    model = train_split_model(p)

    def build() -> dict:
        sides = {r["side"]: r["n"] for r in feats.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
        test_weight = fx.total_weight(p.stored_vectors().where(split_side(F.col(KEY)) == "test"), "tfidf")
        q = tp.lda_quality(model, feats.where("side = 'test'"), "tfidf", test_weight)
        return {"train_docs": sides.get("train", 0), "test_docs": sides.get("test", 0), **q}

    r = p.ws.json("runs/lda_held_out", build)
    return spark.createDataFrame(
        [(r["train_docs"], r["test_docs"], r["log_likelihood"], r["log_perplexity"])],
        "train_docs bigint, test_docs bigint, log_likelihood double, log_perplexity double",
    )


def carry_names(old: DataFrame, new: DataFrame, topic_names: DataFrame, k: int) -> DataFrame:
    """``(topic, old_topic, name, documents, shared)``: the old topic that each new one continues.

    ``old`` and ``new`` hold the dominant ``topic`` of the same documents under
    two fits of ``k`` topics; ``topic_names`` names the old ones.
    """
    pairs = new.select(KEY, "topic").join(old.select(KEY, F.col("topic").alias("old_topic")), KEY)
    counts = {(r.topic, r.old_topic): r["count"] for r in pairs.groupBy("topic", "old_topic").count().collect()}
    shared = [[counts.get((i, j), 0) for j in range(k)] for i in range(k)]
    rows = [(i, j, sum(shared[i]), shared[i][j]) for i, j in enumerate(tp.match_topics(shared))]
    matched = new.sparkSession.createDataFrame(rows, "topic int, old_topic int, documents bigint, shared bigint")
    names = topic_names.select(F.col("topic_id").alias("old_topic"), "name")
    return matched.join(names, "old_topic", "left").select(
        "topic", "old_topic", F.coalesce("name", F.lit(UNDEFINED_LABEL)).alias("name"), "documents", "shared"
    )


def carry_topic_names_to_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names written for an earlier fit, the one on the training split, carried over to the current topics.

    The names are also written as a table that scoring can use in place of ``topic_names``.
    """
    p = ComplaintProject(spark, data_dir)
    ws = Workspace.for_inputs(spark, [table_path(data_dir, "topic_names")], {"model": p.ws.root})

    def build() -> DataFrame:
        old = tp.topic_mixtures(train_split_model(p), p.features(), KEY, "tfidf")
        return carry_names(old, p.topics(), p.table("topic_names"), p.lda_settings.k)

    carried = ws.table("carried_names", build)
    ws.table("topic_names", lambda: carried.select(F.col("topic").alias("topic_id"), "name"))
    return carried.select("topic", "old_topic", "name", "documents", "shared")


def monthly_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per receiving month and dominant topic."""
    p = ComplaintProject(spark, data_dir)
    dated = dated_corpus(p).select(KEY, "month").join(p.topics().select(KEY, "topic"), KEY)
    return dated.groupBy("month", "topic").agg(F.count(F.lit(1)).alias("documents"))


def category_topic_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per product category and dominant topic, with the share within the category."""
    p = ComplaintProject(spark, data_dir)
    rows = p.corpus().select(KEY, "category").join(p.topics().select(KEY, "topic"), KEY)
    counts = rows.groupBy("category", "topic").agg(F.count(F.lit(1)).alias("documents"))
    return share_within(counts, "category")


def company_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each company's complaints spread over the dominant topics."""
    p = ComplaintProject(spark, data_dir)
    companies = pf.complaint_companies(p.records())
    rows = p.topics().select(KEY, "topic").join(companies, KEY, "left")
    counts = rows.groupBy("company", "topic").agg(F.count(F.lit(1)).alias("documents"))
    return share_within(counts, "company")


def share_within(counts: DataFrame, group: str) -> DataFrame:
    """Add ``share``: documents over the group's documents (NULL is a group)."""
    totals = counts.groupBy(group).agg(F.sum("documents").alias("_total"))
    joined = counts.join(totals, counts[group].eqNullSafe(totals[group])).drop(totals[group])
    return joined.select(group, "topic", "documents", (F.col("documents") / F.col("_total")).alias("share"))



def topic_overview(spark: SparkSession, data_dir: str, n_terms: int = 10) -> DataFrame:
    """What the complaints are about: documents and top terms of every dominant topic."""
    p = ComplaintProject(spark, data_dir)
    counts = p.topics().groupBy("topic").agg(F.count(F.lit(1)).alias("documents"))
    terms = (
        tp.topic_terms(p.lda_model(), p.vocabulary(), n_terms)
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_t"))
        .select("topic", F.transform("_t", lambda x: x["term"]).alias("top_terms"))
    )
    return counts.join(terms, "topic", "left").select("topic", "documents", "top_terms").orderBy("topic")
