"""Current records and full histories of complaints that arrive in successive exports.

Both depend only on each record's export and line, never on the order in
which files or rows arrive, so exports can be merged in any order, in separate
runs and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from narrata.sources.records import SOURCE_FIELDS, row_fingerprint


def current_records(records: DataFrame) -> DataFrame:
    """One row per ``_id``: its record with the greatest ``export_id``, then the greatest ``line_id``."""
    newest = F.max_by(F.struct(*records.columns), F.struct("export_id", "line_id"))
    return records.groupBy("_id").agg(newest.alias("_r")).select("_r.*")


def record_versions(records: DataFrame) -> DataFrame:
    """``(_id, version, valid_from, valid_to, <source fields>)``: each complaint's versions in order.

    Only an export's last record of a complaint counts. It opens a version if
    any source field differs from the version before; a return to earlier
    values is a new version. ``valid_to`` is null for the current version.
    All steps share one shuffle by ``_id``.
    """
    order = Window.partitionBy("_id").orderBy("export_id", "line_id")
    following, before = F.lead("export_id").over(order), F.lag("_digest").over(order)
    last = records.select("*", row_fingerprint(SOURCE_FIELDS).alias("_digest"), following.alias("_following")).where(
        ~F.col("export_id").eqNullSafe(F.col("_following"))
    )
    opened = last.withColumn("_before", before).where(~F.col("_digest").eqNullSafe(F.col("_before")))
    return opened.select(
        "_id",
        F.row_number().over(order).alias("version"),
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"),
        *SOURCE_FIELDS,
    )
