"""Results that a later step reads again, kept without the files that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hepalens import workspace

#: Makes Spark free the shuffle files of a query when it ends, not when its objects are collected.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Operators here shuffle several times their input in steps.  What a step has
    shuffled is of no use once its result is stored, so it does not add up on disk.
    """
    df.sparkSession.conf.set(CLEANUP_CONF, "true")
    return workspace.checkpointed(df)
