"""Allow and block rules for urls, matched by hashes of host and path parts.

A url is expanded into every expression that a rule for it could have: its
host and parent domains, each with the beginnings of its path. Expressions
meet rules on short hash prefixes, full digests confirm them, and the most
specific rule wins. Rule lists can so be shipped as hashes and grow large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host with its subdomains, beginning of the path, what to do.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# What happens to urls that no rule fits.
OTHERWISE = "allow"
# Hexadecimal digits of a short hash prefix.
PREFIX = 8

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _LETTERS, _LETTERS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = OTHERWISE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and
    all subdomains where the url's path begins with the rule's. The longest
    rule wins, and of equal ones ``block``. ``rule`` is null and ``verdict``
    is ``otherwise`` where none fits. Urls that are null or have no ``://``
    have an empty host and path, which no rule fits. Columns of ``pages`` with
    the names of new ones are replaced. Rules with a null are ignored.
    """
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("letters"),
    )
    digests = known.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, PREFIX))
    # No expression needs more host labels than the longest rule, or another length of path than rules have.
    shape = known.agg(F.max("labels").alias("most"), F.collect_set("letters").alias("lengths"))

    named = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    urls = named.select("host", "path").where("host <> ''").distinct()
    suffixes = F.expr(
        "transform(sequence(1, least(most, size(parts))), n -> array_join(slice(parts, -n, n), '.'))"
    )
    starts = F.expr("transform(filter(lengths, n -> n <= length(path)), n -> substring(path, 1, n))")
    expressions = (
        urls.join(F.broadcast(shape), how="inner")  # one row
        .where("most IS NOT NULL")
        .withColumn("parts", F.split("host", r"\."))
        .select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
        .select("host", "path", "suffix", F.explode("starts").alias("start"))
        .withColumn("full", F.sha2(F.concat("suffix", "start"), 256))
        .withColumn("short", F.substring("full", 1, PREFIX))
    )
    best = (
        expressions.join(digests, "short")
        .where("full = digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("_rule"), F.col("best.verdict").alias("_verdict"))
    )
    return (
        named.join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("_rule"), "verdict": F.coalesce("_verdict", F.lit(otherwise))})
        .drop("_rule", "_verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its url."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
