"""Terms that a month's documents hold more often than those of the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.operators.sizing import broadcast_if_small, top_n_per_group


def with_earlier(counts: DataFrame, keys: list[str], months: int) -> DataFrame:
    """``(month, *keys, n, earlier)``: each month's count beside the sum over the ``months`` before it."""
    shifted = counts.select(*keys, "n", "month", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("_later"))
    own = F.when(F.col("_later") == 0, F.col("n")).otherwise(0)
    return shifted.groupBy(F.add_months("month", F.col("_later")).alias("month"), *keys).agg(
        F.sum(own).alias("n"), F.sum(F.col("n") - own).alias("earlier")
    )


def emerging_terms(doc_terms: DataFrame, months_of: DataFrame, vocabulary: DataFrame, top: int = 10, months: int = 3) -> DataFrame:
    """``(month, rank, term, documents, share, earlier_share)`` for the terms whose share rose most.

    ``doc_terms`` holds one row per document: ``month``, its first day, and
    ``terms``, the ids of the terms it holds. ``months_of`` holds ``month`` for
    every document, also those without terms. Rises are compared as whole
    numbers, the numerators of their common fraction, so ties are exact.
    """
    held = doc_terms.select("month", F.explode("terms").alias("term_id")).groupBy("month", "term_id").agg(F.count(F.lit(1)).alias("n"))
    totals = with_earlier(months_of.groupBy("month").agg(F.count(F.lit(1)).alias("n")), [], months).where("n > 0 AND earlier > 0")
    totals = broadcast_if_small(totals.select("month", F.col("n").alias("all_now"), F.col("earlier").alias("all_earlier")))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    rise = whole("n") * whole("all_earlier") - whole("earlier") * whole("all_now")
    risen = (
        with_earlier(held, ["term_id"], months).where("n > 0").join(totals, "month").withColumn("rise", rise).where("rise > 0")
        .join(F.broadcast(vocabulary.select("term_id", "term")), "term_id")
    )
    return top_n_per_group(risen, ["month"], [F.desc("rise"), F.asc("term")], top).select(
        "month", "rank", "term", F.col("n").alias("documents"),
        (F.col("n") / F.col("all_now")).alias("share"), (F.col("earlier") / F.col("all_earlier")).alias("earlier_share"),
    )
