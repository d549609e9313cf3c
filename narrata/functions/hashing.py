"""Layout-independent hashing of keys, for splits that never depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(c: Column) -> Column:
    """The first 8 hex digits of the lower-case md5 of ``c`` as an unsigned integer."""
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint")


def key_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket of md5('<seed>:' + key) in [0, buckets)."""
    return (md5_prefix_int(F.concat(F.lit(f"{seed}:"), key)) % buckets).cast("int")


def split_side(key: Column, seed: int = 42, train_percent: int = 70) -> Column:
    return F.when(key_bucket(key, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))
