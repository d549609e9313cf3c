"""Complaint exports as they arrive: lines of JSON text, some of them damaged.

A line is readable if, apart from outer white space, it is one complete JSON
object whose ``_id`` is a string and whose ``_source`` is an object. Readable
lines become flat records by the declared schema; all others are set aside
with their text, so that no line is ever lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from narrata.sources.records import RECORD_SCHEMA, flatten_records

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("export_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def is_record(line: Column) -> Column:
    """Whether the trimmed ``line`` is one JSON object with a string ``_id`` and an object ``_source``.

    JSON parsers stop at the end of the first value, so the line is parsed as
    the first element of an array whose second element is the line's own
    digest: anything more in the line breaks the array or makes it longer.
    Objects that repeat a field name are no records.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), F.md5(line), F.lit('"]'))).cast("array<variant>")
    kind = lambda path: F.schema_of_variant(F.try_variant_get(F.get(pair, F.lit(0)), path, "variant"))
    found = (F.size(pair) == 2) & (kind("$._id") == "STRING") & kind("$._source").startswith("OBJECT")
    return F.coalesce(found, F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every row of ``lines`` with ``readable`` and the flat record's columns.

    ``line`` keeps the text of unreadable lines and is null for the others.
    Missing fields and JSON nulls give null, unknown fields are ignored and
    strings are unescaped but otherwise unchanged.
    """
    text = F.regexp_replace("line", r"(?U)^\s+|\s+$", "")
    judged = lines.withColumn("readable", is_record(text)).withColumn("_record", F.when(F.col("readable"), F.from_json(text, RECORD_SCHEMA)))
    kept = ["line_id", "export_id", "arrived_at", "file_name", F.when(~F.col("readable"), F.col("line")).alias("line"), "readable"]
    return flatten_records(judged.select("*", "_record.*"), extra=kept)
