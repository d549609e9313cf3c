"""Secrets in texts: candidate strings, judged by a random forest.

Long strings are candidates, and so is whatever is assigned to a credential
word. Most are harmless: numbers, hashes, identifiers. A random forest learns from labelled findings to tell them from
secrets, by their own make-up, the path of the document and the words around.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strings of 16 letters or more from the alphabets of keys, at their full length.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
# Letters before and after a candidate that are looked at.
AROUND = 40
# Words that make up placeholders and identifiers rather than secrets.
DICTIONARY = (
    "access account address admin api app auth backup build cache change client code config count data date default demo "
    "dummy example file group hash home image index info insert item key lock login main name node null number page "
    "password path placeholder private public release sample secret server session source start string system table "
    "test text time token type update user value version your"
).split()
SECRET_WORDS = "token|secret|password|passwd|pwd|api|key|auth|credential|bearer|private"
# What stands before a value (1) and the value (3): up to the closing quote (2), or else to white space.
ASSIGNED = (
    rf"(?i)((?:{SECRET_WORDS})[\"'`]?\s{{0,9}}(?:=>|:=|=|:)\s{{0,9}}([\"'`]?))"
    r"((?<=[\"'`])(?!\2)(?:[^\n]+?(?=\2)|\S+)|(?<![\"'`])[^\s\"'`]\S*?(?=[,;.]*(?:\s|$)))"
)
HARMLESS_WORDS = "sha|md5|hash|commit|checksum|digest|uuid|card|phone|order|isbn|id"
TEST_PATHS = "test|example|sample|demo|doc|fixture|mock"

FEATURES = [
    "length", "transitions", "digits", "capitals", "variety", "dictionary",
    "test_path", "secret_word", "harmless_word", "assigned", "quoted",
]
# Labelled findings that the forest is fitted on, at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 30, 6


def _share(text: Column, kind: str) -> Column:
    """Share of a text's letters that match ``kind``."""
    return F.length(F.regexp_replace(text, f"[^{kind}]", "")) / F.length(text)


def _matches(texts: DataFrame, pattern: str, assigned: bool) -> DataFrame:
    """Every match of ``pattern`` in each ``row``: ``candidate``, its place ``at`` from 0, and the text ``before`` and ``after``.

    What lies between matches is cut out once, and places are sums of the
    lengths before them, so no text is searched again for each match.
    """
    lead = F.regexp_extract_all("text", F.lit(pattern), F.lit(1)) if assigned else F.array().cast("array<string>")
    cut = texts.select(
        "row", F.split("text", pattern).alias("gaps"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("matches"), lead.alias("leads")
    ).where(F.size("matches") > 0)
    left, right = (lambda text: F.substring(text, 1, AROUND)), (lambda text: F.right(text, F.lit(AROUND)))
    nothing = F.lit("")
    parts = F.transform(
        "matches",
        lambda match, i: F.struct(
            match.alias("match"),
            F.coalesce(F.get("leads", i), nothing).alias("lead"),
            F.length(F.get("gaps", i)).cast("long").alias("gap"),
            F.concat(right(F.coalesce(F.get("matches", i - 1), nothing)), right(F.get("gaps", i))).alias("before"),
            F.concat(left(F.get("gaps", i + 1)), left(F.coalesce(F.get("matches", i + 1), nothing))).alias("after"),
        ),
    )
    so_far = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cut.select("row", F.posexplode(parts).alias("place", "part"))
        .select("row", "place", "part.*")
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
        .withColumn("candidate", F.expr("substring(match, length(lead) + 1)"))
        .select(
            "row", "candidate", F.lit(not assigned).alias("bare"), (F.col("end") - F.length("candidate")).alias("at"),
            right(F.concat("before", "lead")).alias("before"), left("after").alias("after"),
        )
    )


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """All different candidate strings of whole texts, with their features.

    Returns the id column, ``candidate``, ``first_char`` (where it first
    stands, or is first assigned to a credential word, from 0), ``before`` and ``after`` (up to ``AROUND`` letters,
    no further than the neighbouring candidates) and a column for each of ``FEATURES``. Null and empty texts have none; a null path counts as empty.
    Rows that repeat are reported each. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path")
    ).select(F.struct(F.monotonically_increasing_id().alias("number"), "id", "path").alias("row"), "text")
    first = F.min(F.struct("bare", "at", "before", "after")).alias("first")
    found = (
        _matches(texts, ASSIGNED, True).unionByName(_matches(texts, CANDIDATE, False))
        .groupBy("row", "candidate").agg(first)
        .select("row.id", "row.path", "candidate", "first.at", "first.before", "first.after")
    )
    word, near = F.col("candidate"), F.lower("before")
    changes = "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"
    features = {
        "length": F.length(word),
        "transitions": F.regexp_count(word, F.lit(changes)) / F.length(word),
        "digits": _share(word, "0-9"),
        "capitals": _share(word, "A-Z"),
        "variety": F.size(F.array_distinct(F.split(word, ""))) / F.least(F.length(word), F.lit(64)),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(word), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / F.length(word),
        "test_path": F.lower("path").rlike(TEST_PATHS),
        "secret_word": near.rlike(rf"({SECRET_WORDS})\W{{0,6}}$"),
        "harmless_word": near.rlike(rf"\b({HARMLESS_WORDS})\W{{0,6}}$"),
        "assigned": near.rlike(r"[=:]\s*[\"'`]?$"),
        "quoted": near.rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]"),
    }
    return found.select(
        F.col("id").alias(id_col), "candidate", F.col("at").cast("int").alias("first_char"), "before", "after",
        *(value.cast("double").alias(name) for name, value in features.items()),
    )


def judge_candidates(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """Add ``score``, the forest's share of votes for a secret, to candidates.

    ``findings`` are candidates with a ``label``, 1 for a secret and 0 for a
    false positive; at most ``SAMPLE_ROWS`` of them are learnt from, chosen by
    hash. Without findings of both kinds there is nothing to learn: every
    candidate then gets the share of secrets among the findings, or 0.5.
    """
    known = findings.where("label IN (0, 1)").select("candidate", *FEATURES, F.col("label").cast("double"))
    sample = known.orderBy(F.xxhash64("candidate", *FEATURES), "label").limit(SAMPLE_ROWS)
    kinds = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return candidates.withColumn("score", F.lit(float(next(iter(kinds), 0.5))))
    forest = RandomForestClassifier(labelCol="label", featuresCol="_features", numTrees=TREES, maxDepth=DEPTH, seed=5)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_features"), forest]).fit(sample)
    judged = model.transform(candidates).withColumn("score", vector_to_array("probability")[1])
    return judged.drop("_features", "rawPrediction", "probability", "prediction")
