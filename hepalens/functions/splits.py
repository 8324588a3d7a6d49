"""Reproducible train/test assignment that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hepalens import spec


def split_bucket(key: str | Column = "record_id", seed: int = spec.SPLIT_SEED) -> Column:
    """Bucket 0..99 from the first 32 bits of md5("<seed>:<key>")."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)


def is_training(
    key: str | Column = "record_id", seed: int = spec.SPLIT_SEED, train_percent: int = spec.TRAIN_PERCENT
) -> Column:
    return split_bucket(key, seed) < F.lit(train_percent)


def split_name(
    key: str | Column = "record_id", seed: int = spec.SPLIT_SEED, train_percent: int = spec.TRAIN_PERCENT
) -> Column:
    """'train' or 'test' for each key."""
    return F.when(is_training(key, seed, train_percent), F.lit("train")).otherwise(F.lit("test"))
