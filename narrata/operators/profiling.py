"""Record-level checks and profiles of the raw complaint export.

All of these are aggregations with map-side partial aggregation, so a
company or record id that holds a large share of the rows is reduced inside
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from narrata.functions import text as tx
from narrata.functions.dates import parse_record_date
from narrata.sources.records import FLAT_COLUMNS, source_field


def validate_records(records: DataFrame) -> DataFrame:
    """Flat records plus ``valid``, ``reason`` and ``has_narrative``.

    Rules in order, the first failure giving the reason: ``missing_source``,
    ``id_mismatch`` (record id absent or different from ``_id``), ``bad_date``
    (``date_received`` is not a valid date). A missing narrative is no fault.
    """
    cid = source_field("complaint_id")
    reason = (
        F.when(F.col("_source").isNull(), F.lit("missing_source"))
        .when(cid.isNull() | F.col("_id").isNull() | (cid != F.col("_id")), F.lit("id_mismatch"))
        .when(parse_record_date(source_field("date_received")).isNull(), F.lit("bad_date"))
    )
    return records.select(
        "*",
        reason.alias("reason"),
        tx.has_visible_char(source_field("complaint_what_happened")).alias("has_narrative"),
    ).withColumn("valid", F.col("reason").isNull())


def field_profile(flat: DataFrame) -> DataFrame:
    """``(field, rows, nulls, empties, distinct_values)`` for every flat column.

    Columns are unpivoted into ``(field, value)`` so one aggregation covers
    all of them; ``_score`` is profiled as numbers.
    """
    string_cols = [c for c in FLAT_COLUMNS if c != "_score"]
    # Values travel as 256-bit digests, so long narratives are not shuffled
    # to count their distinct values.
    long = flat.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.sha2(F.col(c), 256).alias("digest"),
                        (F.col(c) == "").alias("empty"),
                    )
                    for c in string_cols
                ]
            )
        )
    )
    per_value = long.groupBy("field", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("empty").cast("int")).alias("empty")
    )
    found = per_value.groupBy("field").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("digest").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("empty") == 1, F.col("n")).otherwise(0)).alias("empties"),
        F.count("digest").alias("distinct_values"),
    )
    # An empty export has a row for every field, too.
    fields = flat.sparkSession.createDataFrame([(c,) for c in string_cols], "field string")
    strings = fields.join(found, "field", "left").na.fill(0)
    score = flat.agg(
        F.lit("_score").alias("field"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_score").isNull()).alias("nulls"),
        F.lit(0).cast("long").alias("empties"),
        F.countDistinct("_score").alias("distinct_values"),
    )
    out = strings.unionByName(score)
    return out.select(
        "field",
        F.col("rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("empties").cast("long").alias("empties"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
    )


def distinct_rows(flat: DataFrame) -> DataFrame:
    """One row per distinct flat row (NULLs equal) with ``copies``."""
    return flat.groupBy(*FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(*FLAT_COLUMNS, "copies")


def redaction_stats(records: DataFrame) -> DataFrame:
    """``(product, narratives, masked, masks)`` over rows with a narrative."""
    narrative = source_field("complaint_what_happened")
    rows = records.where(narrative.isNotNull()).select(
        source_field("product").alias("product"), tx.count_masks(narrative).alias("masks")
    )
    return rows.groupBy("product").agg(
        F.count(F.lit(1)).alias("narratives"),
        F.sum(F.when(F.col("masks") > 0, 1).otherwise(0)).cast("long").alias("masked"),
        F.sum("masks").cast("long").alias("masks"),
    )


def with_share(df: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count_col`` over its table total; the table is one row per group."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_col, F.col(count_col) / total)


def company_counts(records: DataFrame) -> DataFrame:
    """``(company, records, complaints, with_narrative, share)``."""
    rows = records.select(
        source_field("company").alias("company"),
        F.col("_id"),
        tx.has_visible_char(source_field("complaint_what_happened")).alias("has_text"),
    )
    # Reduce to one row per (company, id) first: the distinct counts then
    # become plain counts and the hot company is pre-aggregated per task.
    per_id = rows.groupBy("company", "_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("has_text").cast("int")).alias("has_text")
    )
    out = per_id.groupBy("company").agg(
        F.sum("n").cast("long").alias("records"),
        F.count("_id").cast("long").alias("complaints"),
        F.sum(F.when(F.col("_id").isNotNull(), F.col("has_text")).otherwise(0)).cast("long").alias("with_narrative"),
    )
    return with_share(out, "records")


def approx_company_counts(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(company, records, complaints)``; complaints is a HyperLogLog++ estimate."""
    out = records.groupBy(source_field("company").alias("company")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("_id", rsd).alias("est")
    )
    return out.select("company", "records", F.least("est", "records").cast("long").alias("complaints"))


def length_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(product, narratives, p50, p90, p99)`` of narrative lengths in code points.

    ``percentile_approx`` keeps a bounded summary per group and returns values
    that occur in the data, with rank error at most ``1 / accuracy`` of rows.
    """
    narrative = source_field("complaint_what_happened")
    rows = records.where(tx.has_visible_char(narrative)).select(
        source_field("product").alias("product"), tx.char_length(narrative).alias("length")
    )
    out = rows.groupBy("product").agg(
        F.count(F.lit(1)).alias("narratives"),
        F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return out.select(
        "product",
        "narratives",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def complaint_dates(records: DataFrame) -> DataFrame:
    """``(complaint_id, received)``: earliest valid ``date_received`` per record id."""
    return records.groupBy(F.col("_id").alias("complaint_id")).agg(
        F.min(parse_record_date(source_field("date_received"))).alias("received")
    )


def complaint_companies(records: DataFrame) -> DataFrame:
    """``(complaint_id, company)``: smallest non-null company per record id."""
    return records.groupBy(F.col("_id").alias("complaint_id")).agg(F.min(source_field("company")).alias("company"))


def upsert_records(stored: DataFrame, incoming: DataFrame, key: str = "_id", version: str = "version") -> DataFrame:
    """Merge ``incoming`` into ``stored`` by ``key``.

    Per key the incoming row with the greatest ``version`` replaces the
    stored one; keys only in ``stored`` stay; new keys are added. Both sides
    carry the same columns including ``version``.
    """
    latest = incoming.groupBy(key).agg(F.max_by(F.struct(*incoming.columns), F.col(version)).alias("_r")).select("_r.*")
    kept = stored.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest)
