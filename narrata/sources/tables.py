"""Loading the project's tables from a folder.

Each table lives at ``<base>/<name>.parquet``. The complaint export may be
``complaint_records.json`` instead, with one record per line. Readers select only the
columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from narrata.sources.records import read_records
from narrata.workspace import path_exists


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def find_table(spark: SparkSession, base: str, name: str) -> str:
    """Where a table is: its Parquet path, or the JSON export's where there is no other."""
    parquet, json = table_path(base, name), f"{base.rstrip('/')}/{name}.json"
    if name == "complaint_records" and not path_exists(spark, parquet) and path_exists(spark, json):
        return json
    return parquet


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    if name == "complaint_records":
        path = find_table(spark, base, name)
        return read_records(spark, path, path.rsplit(".", 1)[1])
    return spark.read.parquet(table_path(base, name))
