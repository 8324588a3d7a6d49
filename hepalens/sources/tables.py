"""Parquet tables of a dataset folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hepalens.workspace import is_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name filter to stream a table from, be it a folder of part files or a single file."""
    path = f"{tables_dir}/{name}.parquet"
    return (path, None) if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a dataset folder (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """A feature table written by feature preparation."""
    return spark.read.parquet(path)
