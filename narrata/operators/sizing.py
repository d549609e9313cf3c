"""Size-checked broadcasts and distributed global ordering.

A side is broadcast only after its row count is measured against a bound;
beyond the bound the join stays a shuffle join. Global ranks are assigned
with a range-partitioned sort plus per-partition offsets, so no step moves a
whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a lexicon or label table may hold and still be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def ordered_index(df: DataFrame, order: list[Column], index_col: str = "row_index") -> DataFrame:
    """Add a 0-based position of each row in the global order ``order``.

    The sort is range-partitioned across the cluster and checkpointed so that
    partitions are stable; each partition's offset is the row count of the
    partitions before it (a table with one row per partition).
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
        .withColumn(index_col, (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("long"))
        .drop("_pid", "_mid", "_m0", "_off")
    )


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group under ``order``, with a 1-based rank.

    Rows are first cut to a per-group top ``n`` inside each partition, so the
    shuffle carries at most ``n`` rows per group and partition even when one
    group holds most of the data.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def spread_small_input(df: DataFrame, min_partitions: int) -> DataFrame:
    """Spread ``df`` over ``min_partitions`` tasks if its scan yields fewer.

    Large inputs already split into many more tasks than the cluster has
    cores and pass through unchanged; a small file of long texts would
    otherwise leave most cores idle during CPU-bound cleaning.
    """
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)
