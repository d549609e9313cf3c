"""The complaint project: every derived table and fitted model, built once.

``ComplaintProject`` ties the operators together over one folder of input
tables. Each artefact (corpus, annotations, term counts, vocabulary, TF-IDF
features, topic model, classifiers) is written to a workspace keyed by the
inputs, so the jobs that need it share one fit and every later job starts
from a written table rather than a long lineage.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.operators import classify as clf
from narrata.operators import features as fx
from narrata.operators import topics as tp
from narrata.operators.annotate import Lexicons, annotate, neighbour_pairs
from narrata.operators.bundle import Bundle
from narrata.operators.corpus import build_corpus
from narrata.operators.sizing import spread_small_input
from narrata.operators.trees import save_decision_tree
from narrata.sources.records import flatten_records
from narrata.sources.tables import find_table, read_table
from narrata.workspace import Workspace

TRAINING_INPUTS = ["complaint_records", "stop_words", "lemma_forms", "pos_lexicon"]
KEY = "complaint_id"
DOCS_PER_FIT_PARTITION = 20_000

MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
}


class ComplaintProject:
    """Training artefacts derived from the tables under ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lda: tp.LdaSettings | None = None,
        fit_partitions: int | None = None,
        workspace_root: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.lda_settings = lda or tp.LdaSettings()
        self._fit_partitions = fit_partitions
        params = {"fit_partitions": fit_partitions, "version": 1}
        self.ws = Workspace.for_inputs(
            spark, [find_table(spark, self.data_dir, t) for t in TRAINING_INPUTS], params, workspace_root
        )

    @property
    def fit_partitions(self) -> int:
        """Partitions that models are fitted on, by the number of documents alone.

        Fits depend on how rows are laid out, so the cluster's size has no say in it.
        """
        return self._fit_partitions or max(8, self.n_docs // DOCS_PER_FIT_PARTITION)

    # Inputs -----------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def records(self) -> DataFrame:
        return self.table("complaint_records")

    def flat_records(self) -> DataFrame:
        return flatten_records(self.records())

    @cached_property
    def lexicons(self) -> Lexicons:
        raw = Lexicons.from_tables(self.table("stop_words"), self.table("lemma_forms"), self.table("pos_lexicon"))
        return Lexicons(
            self.ws.table("lexicons/stop_words", lambda: raw.stop_words),
            self.ws.table("lexicons/lemmas", lambda: raw.lemmas),
            self.ws.table("lexicons/tags", lambda: raw.tags),
        )

    # Corpus and annotation -------------------------------------------------

    def spread_records(self) -> DataFrame:
        """Records spread over at least one task per core, for text cleaning."""
        return spread_small_input(self.records(), self.spark.sparkContext.defaultParallelism)

    def corpus(self) -> DataFrame:
        return self.ws.table("corpus", lambda: build_corpus(self.spread_records()))

    @cached_property
    def n_docs(self) -> int:
        return int(self.ws.json("corpus_size", lambda: {"n": self.corpus().count()})["n"])

    def annotated(self) -> DataFrame:
        # The written texts are partitioned by complaint id before they are split,
        # so regrouping the far larger table of tokens adds no shuffle.
        def build() -> DataFrame:
            return annotate(self.corpus().repartition(KEY), self.lexicons, key=KEY, keep=["category"]).drop("bigrams")

        # Bigrams repeat the lemmas, so they are made where they are read.
        written = self.ws.table("annotated", build).withColumn("bigrams", neighbour_pairs(F.col("lemmas")))
        return written.select(KEY, "category", "n_tokens", "lemmas", "bigrams", "tags", "selected", "all_tokens")

    # Features --------------------------------------------------------------

    def vocabulary(self) -> DataFrame:
        return self.ws.table("vocabulary", lambda: fx.fit_vocabulary(self.annotated(), self.n_docs))

    def tfidf(self) -> DataFrame:
        """``(complaint_id, category, term_id, term, tf, tfidf)``, taken from the written vectors."""

        def build() -> DataFrame:
            return fx.vector_terms(self.stored_vectors(), self.vocabulary(), [KEY, "category"])

        return self.ws.table("tfidf", build)

    @cached_property
    def vectorizer(self) -> PipelineModel:
        return self.ws.artefact(
            "models/vectorizer",
            lambda path: fx.vectorizer(self.vocabulary()).write().save(path),
            PipelineModel.load,
        )

    def features(self) -> DataFrame:
        """``(complaint_id, category, tf, tfidf)`` with sparse vectors for every corpus document."""
        return self.ws.table(
            "features",
            lambda: self.vectorizer.transform(self.annotated().select(KEY, "category", "all_tokens")).drop("all_tokens"),
        )

    def stored_vectors(self) -> DataFrame:
        """The rows of ``features``, with the entries of each vector as plain arrays."""
        self.features()
        stored = f"{KEY} string, category string, tf {fx.STORED_VECTOR}, tfidf {fx.STORED_VECTOR}"
        return self.spark.read.schema(stored).parquet(self.ws.path("features"))

    @cached_property
    def total_tfidf(self) -> float:
        return self.ws.json("tfidf_total", lambda: {"w": fx.total_weight(self.stored_vectors(), "tfidf")})["w"]

    # Topics ----------------------------------------------------------------

    def lda_model(self, features_col: str = "tfidf", max_iter: int | None = None) -> LocalLDAModel:
        settings = self.lda_settings
        if max_iter is not None and max_iter != settings.max_iter:
            settings = tp.LdaSettings(**{**settings.__dict__, "max_iter": max_iter})
        name = f"models/lda_{features_col}_k{settings.k}_it{settings.max_iter}_s{settings.seed}"
        return self.ws.artefact(
            name,
            lambda path: tp.fit_lda(self.features(), settings, features_col, KEY, self.fit_partitions)
            .write()
            .save(path),
            LocalLDAModel.load,
        )

    def lda_record(self, features_col: str = "tfidf", max_iter: int | None = None) -> dict:
        """Parameters and training-corpus quality of one topic-model fit."""
        it = max_iter or self.lda_settings.max_iter
        s = self.lda_settings

        def build() -> dict:
            model = self.lda_model(features_col, it)
            total = self.total_tfidf if features_col == "tfidf" else fx.total_weight(self.stored_vectors(), features_col)
            q = tp.lda_quality(model, self.features(), features_col, total)
            return {"k": s.k, "max_iter": it, "seed": s.seed, "features": features_col, **q}

        return self.ws.json(f"runs/lda_{features_col}_k{s.k}_it{it}_s{s.seed}", build)

    def topics(self) -> DataFrame:
        """``(complaint_id, topic_weights, topic)`` under the main topic model."""
        return self.ws.table(
            "topics", lambda: tp.topic_mixtures(self.lda_model(), self.features(), KEY, "tfidf")
        )

    # Classifiers -----------------------------------------------------------

    def labelled(self) -> DataFrame:
        """Features with the dominant topic as label and the key-hash split side."""
        feats = self.features().select(KEY, "tfidf")
        labels = self.topics().select(KEY, F.col("topic").cast("double").alias("label"))
        return self.ws.table("labelled", lambda: clf.with_split(feats.join(labels, KEY), KEY))

    def fit_classifiers(self, names: Iterable[str] = clf.MODEL_NAMES) -> None:
        """Fit those of the named classifiers that the workspace lacks, all on one layout of the training side."""
        missing = [name for name in names if not self.ws.has(f"models/{name}")]
        if not missing:
            return
        train = self.labelled().where(F.col("side") == "train").select(KEY, "tfidf", "label")
        laid_out = tp.fit_layout(train, KEY, self.fit_partitions)
        try:
            for name in missing:
                estimator = clf.estimators()[name]

                def build(path: str) -> None:
                    if name == "decision_tree":
                        save_decision_tree(estimator, laid_out, path, self.fit_partitions)
                    else:
                        estimator.fit(laid_out).write().save(path)

                self.ws.artefact(f"models/{name}", build, MODEL_CLASSES[name].load)
        finally:
            laid_out.unpersist()

    def classifier(self, name: str):
        self.fit_classifiers([name])
        return MODEL_CLASSES[name].load(self.ws.path(f"models/{name}"))

    def test_predictions(self) -> DataFrame:
        """``(model, complaint_id, label, prediction)`` for every model and test document."""

        def build() -> DataFrame:
            self.fit_classifiers()
            # All models predict in one pass over the test side, each into columns of its own.
            test = self.labelled().where(F.col("side") == "test").select(KEY, "tfidf", "label")
            votes = []
            for name in clf.MODEL_NAMES:
                model = self.classifier(name)
                own = {model.predictionCol: name, model.probabilityCol: f"{name}_p", model.rawPredictionCol: f"{name}_raw"}
                test = model.copy(own).transform(test)
                votes.append(F.struct(F.lit(name).alias("model"), F.col(name).cast("int").alias("prediction")))
            return test.select(KEY, F.col("label").cast("int").alias("label"), F.inline(F.array(*votes))).select(
                "model", KEY, "label", "prediction"
            )

        return self.ws.table("test_predictions", build)


def saved_models(project: ComplaintProject, *names: str) -> Bundle:
    """The saved text preparation with the named models alone, each fitted only if it wasn't yet.

    Jobs that use one model, or none, needn't wait for the others to be fitted.
    """
    models = {name: project.lda_model() if name == "topic_model" else project.classifier(name) for name in names}
    return Bundle(project.lexicons, project.vectorizer, models)


def project_bundle(project: ComplaintProject) -> Bundle:
    """The saved bundle of preparation, classifiers and topic model, fitted once."""

    def build(path: str) -> None:
        project.fit_classifiers()
        models = {name: project.classifier(name) for name in clf.MODEL_NAMES}
        models["topic_model"] = project.lda_model()
        Bundle(project.lexicons, project.vectorizer, models).save(path)

    return project.ws.artefact("models/bundle", build, lambda path: Bundle.load(project.spark, path))
