"""Two alternating output slots for state a stream rewrites every micro-batch.

Micro-batch N writes slot N % 2, so the slot of micro-batch N - 1 stays whole
while N is being written, storage stays at two copies, and a replay of N
rewrites the same slot.  Each slot records the micro-batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.workspace import path_exists

SLOTS = 2
VERSION_COL = "version"


def slot_path(root: str, batch_id: int) -> str:
    return f"{root}/slot={batch_id % SLOTS}"


def newest_slot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The complete slot with the highest version below ``before`` (any for None), without the version column."""
    best, best_version = None, -1
    for slot in range(SLOTS):
        path = f"{root}/slot={slot}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            continue
        version = spark.read.parquet(path).agg(F.max(VERSION_COL)).first()[0]
        if version is None or (before is not None and version >= before):
            continue
        if version > best_version:
            best, best_version = path, version
    return None if best is None else spark.read.parquet(best).drop(VERSION_COL)


def write_slot(df: DataFrame, root: str, batch_id: int) -> str:
    """Overwrite the slot of ``batch_id`` with ``df`` tagged by the micro-batch id."""
    path = slot_path(root, batch_id)
    df.withColumn(VERSION_COL, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(path)
    return path
