"""Jobs over the raw complaint export: ingest, validation, profiles, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.operators import profiling as pf
from narrata.plans.project import ComplaintProject
from narrata.sources.records import FLAT_COLUMNS, flatten_records


def ingest_complaint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with the declared nested schema and write the flat table."""
    p = ComplaintProject(spark, data_dir)
    return p.ws.table("flat_records", lambda: flatten_records(p.records())).select(*FLAT_COLUMNS)


def distinct_complaint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats collapsed, revisions kept, with the number of copies."""
    p = ComplaintProject(spark, data_dir)
    return p.ws.table("distinct_records", lambda: pf.distinct_rows(p.flat_records()))


def validate_complaint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every record; write valid rows onward and quarantine the rest with a reason."""
    p = ComplaintProject(spark, data_dir)
    checked = p.ws.table("validated_records", lambda: pf.validate_records(p.records()))
    p.ws.table("clean_records", lambda: flatten_records(checked.where("valid")))
    p.ws.table("quarantined_records", lambda: flatten_records(checked.where(~F.col("valid")), ["reason"]))
    return checked.select("_id", "valid", "reason", "has_narrative")


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty strings and distinct values of every flat column."""
    return pf.field_profile(ComplaintProject(spark, data_dir).flat_records())


def redaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How heavily narratives are masked, per product."""
    return pf.redaction_stats(ComplaintProject(spark, data_dir).records())


def company_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, complaints and usable narratives per company."""
    return pf.company_counts(ComplaintProject(spark, data_dir).records())


def approx_distinct_complaints_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complaints per company estimated in one pass."""
    return pf.approx_company_counts(ComplaintProject(spark, data_dir).records())


def narrative_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail narrative lengths per product."""
    return pf.length_quantiles(ComplaintProject(spark, data_dir).records())
