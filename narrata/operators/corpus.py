"""The training corpus: one cleaned narrative and a category per complaint.

Rows with a NULL narrative, or one that is empty once outer spaces go, are
dropped; tab-only text survives and may clean down to ''. Repeated and
revised records collapse to one row per record id, keeping the greatest
text by code point and then the greatest category. The choice is a ``max``
over a struct, which Spark aggregates partially before the shuffle, so a
record id delivered many times costs no more than one delivered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.functions import text as tx
from narrata.sources.records import source_field


def narrative_rows(records: DataFrame) -> DataFrame:
    """``(complaint_id, category, raw)`` for records that carry a narrative."""
    raw = source_field("complaint_what_happened")
    return records.where(~tx.is_blank(raw)).select(
        F.col("_id").alias("complaint_id"),
        tx.category_of(source_field("product"), source_field("sub_product")).alias("category"),
        raw.alias("raw"),
    )


def one_per_id(df: DataFrame, value_cols: list[str], key: str = "complaint_id") -> DataFrame:
    """One row per ``key``: the greatest ``value_cols`` tuple by code point."""
    best = F.max(F.struct(*[F.col(c) for c in value_cols])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def build_corpus(records: DataFrame, unicode: bool = False, mask_replacement: str = "") -> DataFrame:
    """``(complaint_id, category, text)``: cleaned, unmasked, one row per id."""
    rows = narrative_rows(records).select(
        "complaint_id", "category", tx.prepare_text(F.col("raw"), unicode, mask_replacement).alias("text")
    )
    return one_per_id(rows, ["text", "category"]).select("complaint_id", "category", "text")


def build_premask_corpus(records: DataFrame) -> DataFrame:
    """``(complaint_id, category, text)`` cleaned up to the space strip, masks kept."""
    rows = narrative_rows(records).select(
        "complaint_id", "category", tx.clean_text(F.col("raw")).alias("text")
    )
    return one_per_id(rows, ["text", "category"]).select("complaint_id", "category", "text")


def raw_narratives(records: DataFrame) -> DataFrame:
    """``(complaint_id, raw)``: the uncleaned narrative of corpus rows, greatest per id."""
    return one_per_id(narrative_rows(records).select("complaint_id", "raw"), ["raw"])
