"""Jobs over successive complaint exports: ingest, history, the live store, features, response report.

The export store holds every line of every export, parsed once. A later run
parses only exports that are new or have changed.
"""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.functions.dates import month_start, parse_record_date
from narrata.functions.text import is_blank, prepare_text
from narrata.operators.annotate import Lexicons, annotate
from narrata.operators.features import doc_term_counts, fit_vocabulary, tfidf_long
from narrata.operators.history import current_records, record_versions
from narrata.plans.project import KEY
from narrata.sources.exports import LINE_SCHEMA, parse_lines
from narrata.sources.records import FLAT_COLUMNS
from narrata.sources.tables import read_table, table_path
from narrata.streaming.requests import run_to_sink, stream_path
from narrata.streaming.sinks import batch_ids, publish_batch
from narrata.workspace import Workspace

EXPORTS = "complaint_exports"


def merges(store: Workspace) -> int:
    """How many merges the export store has seen."""
    done = 0
    while store.has(f"merges/{done + 1}"):
        done += 1
    return done


def merge_exports(lines: DataFrame, store: Workspace) -> DataFrame:
    """Add the exports among ``lines`` to the store and return all its parsed lines.

    An export whose lines are all in the store is skipped; one that comes
    again with other lines replaces its earlier state. The lines of one merge
    lie in one table, partitioned by ``readable``, so the unreadable ones form
    a quarantine table that scans of the records never touch.
    """
    number = merges(store) + 1
    stored = store.json(f"merges/{number - 1}", dict) if number > 1 else {}
    # One small row per export; only two narrow columns are read for it.
    sizes = lines.groupBy("export_id").agg(F.count(F.lit(1)).alias("n"), F.max("line_id").alias("last")).collect()
    found = {str(r.export_id): [r.n, r.last] for r in sizes}
    new = {export: size for export, size in found.items() if stored.get(export, {}).get("size") != size}
    if new:
        batch = hashlib.sha256(json.dumps([number, new], sort_keys=True).encode()).hexdigest()[:24]
        arriving = lines.where(F.col("export_id").cast("string").isin(list(new)))
        store.table(f"lines/{batch}", lambda: parse_lines(arriving), partition_by=["readable"])
        stored = store.json(f"merges/{number}", lambda: stored | {export: {"size": size, "batch": batch} for export, size in new.items()})
    if not stored:
        return parse_lines(lines.limit(0))
    exports: dict[str, list[str]] = {}
    for export, state in stored.items():
        exports.setdefault(state["batch"], []).append(export)
    schema = parse_lines(lines.limit(0)).schema
    read = lambda batch: store.spark.read.schema(schema).parquet(store.path(f"lines/{batch}"))
    return reduce(DataFrame.unionByName, [read(b).where(F.col("export_id").cast("string").isin(ids)) for b, ids in exports.items()])


def export_store(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_stream(spark, "exports", table_path(data_dir, EXPORTS))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the exports that have arrived so far, parsed."""
    return merge_exports(read_table(spark, data_dir, EXPORTS), export_store(spark, data_dir))


def ingest_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat complaint record of every readable export line."""
    return export_lines(spark, data_dir).where("readable").select("line_id", "export_id", *FLAT_COLUMNS)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that hold no record, with their text and the file they came in."""
    return export_lines(spark, data_dir).where("NOT readable").select("line_id", "export_id", "file_name", "line")


def complaint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every complaint with its period of validity."""
    return record_versions(export_lines(spark, data_dir).where("readable"))


def company_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and receiving month, how the complaints' current versions were answered."""
    current = current_records(
        export_lines(spark, data_dir).where("readable").select("_id", "export_id", "line_id", "company", "date_received", "timely", "company_response")
    )
    count = lambda condition: F.count(F.when(condition, 1))
    answered = lambda response: count(F.col("company_response") == response)
    return current.groupBy("company", month_start(parse_record_date(F.col("date_received"))).alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"),
        count(F.col("timely") == "No").alias("untimely"),
        answered("Closed with monetary relief").alias("monetary_relief"),
        answered("Closed with non-monetary relief").alias("other_relief"),
        answered("In progress").alias("in_progress"),
    )


def run_complaint_store(stream: DataFrame, store: Workspace) -> DataFrame:
    """Bring the table of current complaints up to date with the export lines that ``stream`` brings.

    Each batch adds its newest record per complaint to a log, exactly once.
    After the run, the log since the last snapshot is folded into a new one,
    in which revised records replace earlier ones. Which record is newest is
    decided by export and line, so late and repeated files change nothing.
    """
    spark, log = store.spark, store.path("log")
    columns = ["export_id", "line_id", *FLAT_COLUMNS]

    def keep(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            refused = parsed.where("NOT readable").select("line_id", "export_id", "file_name", "line")
            publish_batch(refused, store.path("quarantine"), batch_id)
            publish_batch(current_records(parsed.where("readable").select(*columns)), log, batch_id)
        finally:
            parsed.unpersist()

    run_to_sink(stream, store.path("checkpoint"), handle=keep)
    batches = batch_ids(spark, log)
    if not batches:
        return parse_lines(spark.createDataFrame([], LINE_SCHEMA)).select(*columns)
    through = max(batches)
    folded = max((n for n in batches if store.has(f"current/through={n}")), default=None)

    def fold() -> DataFrame:
        added = spark.read.parquet(log).where(F.col("batch_id") > (-1 if folded is None else folded)).select(*columns)
        earlier = [] if folded is None else [spark.read.parquet(store.path(f"current/through={folded}")).select(*columns)]
        return current_records(reduce(DataFrame.unionByName, [added, *earlier]))

    return store.table(f"current/through={through}", fold)


def stream_complaint_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every complaint, kept up to date as export files arrive."""
    source = table_path(data_dir, EXPORTS)
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 100).parquet(stream_path(spark, source))
    store = Workspace.for_stream(spark, "current_complaints", source)
    return run_complaint_store(lines, store).select("export_id", *FLAT_COLUMNS)


def prepare_narratives(records: DataFrame, lexicons: Lexicons, ws: Workspace, through: int) -> DataFrame:
    """``(complaint_id, digest, all_tokens)`` of all ``records`` that carry a narrative.

    ``through`` numbers the state of the records. Texts and tokens of the latest
    earlier state are taken over wherever the narrative is the same, so only new
    and changed ones are cleaned and annotated. Documents whose narrative is
    gone don't come along.
    """
    before = next((n for n in range(through - 1, 0, -1) if ws.has(f"tokens/through={n}")), None)
    same = [KEY, "digest"]

    def corpus() -> DataFrame:
        raw = F.col("complaint_what_happened")
        narratives = records.where(~is_blank(raw)).select(F.col("_id").alias(KEY), F.sha2(raw, 256).alias("digest"), raw.alias("raw"))
        if before is None:
            return narratives.select(*same, prepare_text(F.col("raw")).alias("text"))
        earlier = ws.spark.read.parquet(ws.path(f"corpus/through={before}"))
        # Texts that are already there pass through the cleaning as nulls.
        text = F.coalesce("text", prepare_text(F.when(F.col("text").isNull(), F.col("raw"))))
        return narratives.join(earlier, same, "left").select(*same, text.alias("text"))

    def tokens() -> DataFrame:
        documents = ws.table(f"corpus/through={through}", corpus)
        if before is None:
            return annotate(documents, lexicons, keep=["digest"]).select(*same, "all_tokens")
        earlier = ws.spark.read.parquet(ws.path(f"tokens/through={before}"))
        changed = documents.join(earlier, same, "left_anti")
        fresh = annotate(changed, lexicons, keep=["digest"]).select(*same, "all_tokens")
        return earlier.join(documents.select(*same), same, "left_semi").unionByName(fresh)

    return ws.table(f"tokens/through={through}", tokens)


def update_features_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF features of the complaints as the latest export left them.

    Each run prepares only the narratives that changed since the one before.
    New lexicons or a new version of this library prepare all of them again.
    """
    lines = export_lines(spark, data_dir).where("readable")
    through = merges(export_store(spark, data_dir))
    tables = ["stop_words", "lemma_forms", "pos_lexicon"]
    ws = Workspace.for_inputs(spark, [table_path(data_dir, t) for t in tables], {"features_of": table_path(data_dir, EXPORTS)})
    lexicons = Lexicons.from_tables(*[read_table(spark, data_dir, t) for t in tables])
    records = current_records(lines.select("_id", "export_id", "line_id", "complaint_what_happened"))
    docs = prepare_narratives(records, lexicons, ws, through)
    vocabulary = ws.table(f"vocabulary/through={through}", lambda: fit_vocabulary(docs, docs.count()))
    return ws.table(f"features/through={through}", lambda: tfidf_long(doc_term_counts(docs), vocabulary))
