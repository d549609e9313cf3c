"""Raw complaint records: the declared nested schema, readers and flattening.

A record is a search-index envelope (``_id``, ``_index``, ``_score``,
``_type``) around a ``_source`` struct of nullable strings. The schema is
declared, never inferred: inference costs an extra pass over the input and
can change types between exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of the `_source` struct, in their stored order.
SOURCE_FIELDS = [
    "tags",
    "zip_code",
    "complaint_id",
    "issue",
    "date_received",
    "state",
    "consumer_disputed",
    "product",
    "company_response",
    "company",
    "submitted_via",
    "date_sent_to_company",
    "company_public_response",
    "sub_product",
    "timely",
    "complaint_what_happened",
    "sub_issue",
    "consumer_consent_provided",
]

SOURCE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in SOURCE_FIELDS])

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType(), True),
        T.StructField("_index", T.StringType(), True),
        T.StructField("_score", T.DoubleType(), True),
        T.StructField("_source", SOURCE_SCHEMA, True),
        T.StructField("_type", T.StringType(), True),
    ]
)

# Column order of the flat table: envelope first, the record fields, `_type` last.
FLAT_COLUMNS = ["_id", "_index", "_score", *SOURCE_FIELDS, "_type"]

FLAT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == "_score" else T.StringType(), True)
        for c in FLAT_COLUMNS
    ]
)


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read raw records with the declared nested schema.

    ``fmt`` is ``"parquet"`` or ``"json"``; JSON may be one record per line
    (the default) or, with ``multi_line=True``, pretty-printed documents.
    """
    reader = spark.read.schema(RECORD_SCHEMA)
    if fmt == "json":
        return reader.option("multiLine", multi_line).json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported record format: {fmt}")


def source_field(name: str) -> Column:
    return F.col("_source").getField(name)


def flatten_records(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Lift the 18 ``_source`` fields beside the envelope, in ``FLAT_COLUMNS`` order.

    A null ``_source`` gives nulls in every lifted column. Values are copied
    unchanged: nothing is trimmed, re-cased or parsed. ``extra`` columns of
    ``records`` follow the flat ones.
    """
    cols = []
    for c in FLAT_COLUMNS:
        if c in SOURCE_FIELDS:
            cols.append(source_field(c).alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*cols, *(extra or []))


def row_fingerprint(columns: list[str]) -> Column:
    """A 256-bit digest of a row's values that tells nulls from empty strings.

    Used as a compact key for exact-duplicate detection, where carrying every
    column through a shuffle or a state store would cost far more.
    """
    parts = []
    for c in columns:
        v = F.col(c).cast("string")
        # Length-prefix every value so no two different rows share an encoding.
        parts.append(
            F.when(v.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.octet_length(v).cast("string"), F.lit(":"), v)
            )
        )
    return F.sha2(F.concat(*parts), 256)
