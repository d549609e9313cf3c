"""Exactly-once micro-batch output for ``foreachBatch`` streams.

Each micro-batch is written to a unique staging folder and then renamed to
``<sink>/batch_id=<n>``. A batch replayed after a restart finds its folder
already published and writes nothing, so stops, restarts and task retries
never lose or duplicate rows. Readers see only published batches, because
Spark's file listing skips names starting with '_'.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from narrata.workspace import path_exists, rename, write_text


def publish_batch(df: DataFrame, sink: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``sink`` unless it is already there."""
    spark = df.sparkSession
    target = f"{sink}/batch_id={batch_id}"
    if path_exists(spark, target):
        return False
    staged = f"{sink}/_staging/{batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staged, partitionBy=partition_by)
    write_text(spark, f"{staged}/_PUBLISHED", "ok")
    if path_exists(spark, target):
        return False
    rename(spark, staged, target)
    return True


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All published batches of ``sink``; empty with ``schema`` before the first one."""
    if not path_exists(spark, sink) or not any_batch(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink).drop("batch_id")


def batch_ids(spark: SparkSession, sink: str) -> list[int]:
    """The numbers of the batches that ``sink`` holds."""
    if not path_exists(spark, sink):
        return []
    p = spark._jvm.org.apache.hadoop.fs.Path(sink)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))


def any_batch(spark: SparkSession, sink: str) -> bool:
    return bool(batch_ids(spark, sink))
