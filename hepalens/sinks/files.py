"""File outputs: overwrite, CSV export, and appends that a replay cannot duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV written by these sinks keeps text exactly: no trimming of leading or
# trailing spaces, empty strings quoted so they read back as empty, not null.
CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# On reading, an unquoted empty field is null and a quoted one ("") the empty
# string: the null marker is set to a character CSV text never holds, so only
# truly absent fields map to it.
CSV_READ_OPTIONS = {
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write Parquet, replacing whatever was at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write CSV with a header line and no row-number column, replacing ``path``."""
    df.write.mode("overwrite").options(header=str(header).lower(), **CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV written by these sinks back with the given schema; a missing folder reads as no rows."""
    from hepalens.workspace import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(header=str(header).lower(), **CSV_READ_OPTIONS).csv(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> str:
    """Write ``df`` into ``path``, replacing only the partitions present in ``df``.

    A batch written again under the same partition values (a replay after a
    failure) replaces its earlier copy instead of adding to it, and other
    batches are untouched.
    """
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
    if fmt == "csv":
        writer.options(header="false", **CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path
