"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from narrata.workspace import checkpoint_root, delete

# Where each table that was written here lies.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as a new table below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so a lost executor costs a reread and no recomputation,
    and gives the planner the table's true size for its choice of joins. The
    tables live as long as the files of checkpoints in that folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/narrata/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` wrote and that nothing reads any more; others stay."""
    for table in tables:
        if path := _PATHS.pop(table, None):
            delete(table.sparkSession, path)
