"""Jobs that label complaints by product or theme, and measure how such a model ages."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.functions.hashing import key_bucket
from narrata.operators import features as fx
from narrata.operators.bundle import Bundle
from narrata.operators.labels import LabelModel, fit_labels
from narrata.operators.profiling import complaint_dates
from narrata.operators.scoring import prepare
from narrata.plans.project import KEY, ComplaintProject
from narrata.sources.records import source_field
from narrata.sources.tables import table_path
from narrata.workspace import Workspace, read_text, write_text

FOLDS = 5


def complaint_products(records: DataFrame) -> DataFrame:
    """``(complaint_id, product)``: the smallest product by code point among a complaint's rows."""
    return records.groupBy(F.col("_id").alias(KEY)).agg(F.min(source_field("product")).alias("product"))


def predict_complaint_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complaint's product as its narrative suggests it, by a model that hasn't seen the complaint.

    A prediction that differs from the product points to a misfiled complaint;
    where the product is missing, it fills the gap.
    """
    p = ComplaintProject(spark, data_dir)

    def folded() -> DataFrame:
        docs = p.features().select(KEY, "tfidf").join(complaint_products(p.records()), KEY, "left")
        return docs.withColumn("fold", key_bucket(F.col(KEY)) % FOLDS)

    def build() -> DataFrame:
        docs = p.ws.table("product_folds", folded, partition_by=["fold"])
        parts = []
        for fold in range(FOLDS):
            model = fit_labels(docs.where(F.col("fold") != fold), "product", KEY, p.fit_partitions)
            own = docs.where(F.col("fold") == fold).select(KEY, "product", "tfidf")
            nothing = [F.lit(None).cast("string").alias("predicted_product"), F.lit(None).cast("double").alias("confidence")]
            parts.append(model.predict(own, "predicted_product") if model else own.select(KEY, "product", *nothing))
        return reduce(DataFrame.unionByName, parts)

    return p.ws.table("predicted_products", build)


def save_theme_model(model: LabelModel, p: ComplaintProject, path: str) -> None:
    """Save the model, its text preparation and its themes at ``path``."""
    Bundle(p.lexicons, p.vectorizer, {"logistic_regression": model.model}).save(path)
    write_text(p.spark, f"{path}/labels.json", json.dumps(model.labels))


def load_theme_model(spark: SparkSession, path: str) -> tuple[Bundle, LabelModel]:
    """The text preparation and the model that ``save_theme_model`` wrote."""
    bundle = Bundle.load(spark, path)
    return bundle, LabelModel(json.loads(read_text(spark, f"{path}/labels.json")), bundle.models["logistic_regression"])


def theme_model(p: ComplaintProject) -> tuple[Bundle, LabelModel]:
    """A model of the generated complaints' themes with its text preparation, fitted and saved once."""
    ws = theme_workspace(p)

    def build(path: str) -> None:
        generated = p.table("generated_complaints").where("theme IS NOT NULL").withColumn("text_key", F.sha2("complaint", 256))
        texts = generated.select("text_key", "complaint").dropDuplicates(["text_key"])
        prepared = prepare(texts, Bundle(p.lexicons, p.vectorizer), "text_key", "complaint").select("text_key", "tfidf")
        # Each distinct text is prepared once and joined back to all rows that repeat it.
        rows = generated.select("text_key", "theme").join(prepared, "text_key")
        model = fit_labels(rows, "theme", "text_key", p.fit_partitions)
        if model is None:
            raise ValueError("generated_complaints holds no complaint to learn themes from")
        save_theme_model(model, p, path)

    return ws.artefact("models/themes", build, lambda path: load_theme_model(p.spark, path))


def theme_workspace(p: ComplaintProject) -> Workspace:
    return Workspace.for_inputs(p.spark, [table_path(p.data_dir, "generated_complaints")], {"features": p.ws.root})


def label_complaints_by_generated_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each complaint the theme of the generated complaints that it resembles, without hand labelling."""
    p = ComplaintProject(spark, data_dir)
    label = lambda: theme_model(p)[1].predict(p.features().select(KEY, "tfidf"), "theme")
    return theme_workspace(p).table("complaint_themes", label)


def backtest_year(docs: DataFrame, year: int, partitions: int) -> DataFrame:
    """How a model of the complaints before ``year`` does in each year from then on.

    ``docs`` holds ``(complaint_id, year, product, all_tokens)``, some of them
    from before. Vocabulary and weights come from those alone. Where they have
    no term that counts or only one product, the commonest is the prediction.
    """
    earlier, later = docs.where(F.col("year") < year), docs.where(F.col("year") >= year)
    products = earlier.groupBy("product").count().orderBy(F.desc("count"), "product")
    commonest = products.first()
    vocabulary = fx.fit_vocabulary(earlier, earlier.count()).persist()
    try:
        if products.count() > 1 and vocabulary.count():
            vectorizer = fx.vectorizer(vocabulary)
            model = fit_labels(vectorizer.transform(earlier), "product", KEY, partitions)
            guessed = model.predict(vectorizer.transform(later).select("year", "product", "tfidf"), "guess")
        else:
            guessed = later.select("year", "product", F.lit(commonest["product"]).alias("guess"))
    finally:
        vocabulary.unpersist()
    share = lambda hit: F.avg(hit.cast("double"))
    return guessed.groupBy(F.lit(year).alias("trained_before"), F.col("year").alias("test_year")).agg(
        F.count(F.lit(1)).alias("documents"),
        share(F.col("product") == F.col("guess")).alias("accuracy"),
        share(F.col("product") == commonest["product"]).alias("baseline"),
    )


def backtest_model_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a product classifier does in the years after its training, to tell when to retrain it."""
    p = ComplaintProject(spark, data_dir)

    def dated() -> DataFrame:
        facts = complaint_products(p.records()).join(complaint_dates(p.records()), KEY)
        known = facts.select(KEY, "product", F.year("received").alias("year")).where("product IS NOT NULL AND year IS NOT NULL")
        return p.annotated().select(KEY, "all_tokens").join(known, KEY)

    docs = p.ws.table("tokens_by_year", dated, partition_by=["year"])
    years = sorted(r.year for r in docs.select("year").distinct().collect())
    empty = spark.createDataFrame([], "trained_before int, test_year int, documents bigint, accuracy double, baseline double")
    tests = [p.ws.table(f"backtests/{y}", lambda y=y: backtest_year(docs, y, p.fit_partitions)) for y in years[1:]]
    return reduce(DataFrame.unionByName, tests, empty)
