"""Structured Streaming over scoring requests and complaint exports.

Requests are read as a file stream. Each micro-batch drops the requests that
earlier batches held, by a ledger of published request ids. Copies of a
request carry the same arrival time, so only the ledger's days that occur in
the batch are read, and the stream keeps no state of its own. No request is
dropped for being late, in whatever order files arrive.

Per-batch results are published exactly once (see ``sinks``). Windowed counts
are kept as per-batch partial counts whose sum is the live view, so requests
late by any amount still land in their own window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from narrata.sources.records import FLAT_COLUMNS, RECORD_SCHEMA, flatten_records, row_fingerprint
from narrata.streaming.sinks import any_batch, publish_batch
from narrata.workspace import path_exists

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("complaint_what_happened", T.StringType(), True),
    ]
)

LEDGER_SCHEMA = "request_id bigint, batch_id int, received_day date"

# Files that wait together go into one batch, up to this many bytes.
BATCH_BYTES = 1 << 30
# Request ids of one day that one task writes into the ledger, about.
LEDGER_FILE_ROWS = 5_000_000


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single file is watched through a glob that
    matches exactly that file name (its last character as a one-letter class).
    """
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def request_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Scoring requests as a stream of arriving Parquet files, oldest first."""
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", False)
        .parquet(stream_path(spark, path))
    )


def first_deliveries(batch: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """The requests of a batch that no earlier batch held, each once.

    ``ledger`` holds the ids of earlier batches by day of arrival, and only the
    days that occur in the batch are read; requests without a time of arrival
    share a day of their own. A replayed batch ignores its own entries, so it
    gives the same requests again.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["request_id", "received_at"])
    if not path_exists(spark, ledger) or not any_batch(spark, ledger):
        return fresh
    day = F.col("received_day")
    # One row per calendar day; as literals, they prune the ledger's folders.
    days = [r[0] for r in batch.select(F.to_date("received_at")).distinct().collect()]
    occurs = day.isin([d for d in days if d is not None])
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("batch_id") < batch_id)
    seen = seen.where(occurs | day.isNull() if None in days else occurs)
    same = F.col("b.received_day").eqNullSafe(F.to_date("f.received_at")) & F.col("b.request_id").eqNullSafe(F.col("f.request_id"))
    return fresh.alias("f").join(seen.alias("b"), same, "left_anti")


def ledger_entries(requests: DataFrame) -> DataFrame:
    """``(request_id, received_day)``, laid out so that each day is written by few tasks.

    Every task writes a file for each day it holds, so without this a batch
    would leave as many small files as it has tasks times days.
    """
    parts = F.lit(max(-(-requests.count() // LEDGER_FILE_ROWS), 1))
    days = requests.select("request_id", F.to_date("received_at").alias("received_day"))
    return days.repartition("received_day", F.pmod(F.xxhash64("request_id"), parts))


def run_requests(
    stream: DataFrame, folder: str, handle: Callable[[DataFrame, int], DataFrame], available_now: bool = True
) -> str:
    """Publish ``handle(requests, batch_id)`` for every batch of new requests; returns the sink's path.

    ``folder`` holds the stream's checkpoint, ledger and sink. Results are
    published before the ledger, so a stop between the two loses nothing.
    """
    ledger, sink = f"{folder}/ledger", f"{folder}/sink"

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, ledger, batch_id).persist()
        try:
            publish_batch(handle(fresh, batch_id), sink, batch_id)
            publish_batch(ledger_entries(fresh), ledger, batch_id, partition_by=["received_day"])
        finally:
            fresh.unpersist()

    run_to_sink(stream, f"{folder}/checkpoint", handle=each, available_now=available_now)
    return sink


def record_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """Raw complaint records as a stream of arriving files, with the declared schema."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger)
    src = stream_path(spark, path)
    return reader.json(src) if fmt == "json" else reader.parquet(src)


def distinct_flat_records(stream: DataFrame) -> DataFrame:
    """Flattened records, exact repeats dropped across all batches.

    State holds one 256-bit digest per distinct row rather than the row.
    """
    flat = flatten_records(stream).withColumn("_row_key", row_fingerprint(FLAT_COLUMNS))
    return flat.dropDuplicates(["_row_key"]).drop("_row_key")


def run_to_sink(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None] | None = None,
    sink: str | None = None,
    available_now: bool = True,
):
    """Run ``stream`` over the data available now (or continuously) and wait for it.

    With ``handle`` each micro-batch goes to ``handle(batch, batch_id)``;
    otherwise rows are appended to the Parquet table ``sink`` by the
    exactly-once file sink.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if handle is not None:
        writer = writer.foreachBatch(handle)
    else:
        writer = writer.format("parquet").option("path", sink).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def hour_window(ts_col: str) -> F.Column:
    """Start of the UTC clock hour holding ``ts_col``."""
    return F.window(ts_col, "1 hour").start


def partial_counts(df: DataFrame, keys: list, key_names: list[str], count_col: str = "requests") -> DataFrame:
    return df.groupBy(*[k.alias(n) for k, n in zip(keys, key_names)]).agg(F.count(F.lit(1)).alias(count_col))


def sum_partials(partials: DataFrame, key_names: list[str], count_col: str = "requests") -> DataFrame:
    return partials.groupBy(*key_names).agg(F.sum(count_col).cast("long").alias(count_col))
