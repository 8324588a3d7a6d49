"""Typed reading of record CSV files.

Two inputs share one set of rules: CSV files on storage (``read_records``) and
uploaded files kept one physical line per row (``parse_uploaded_lines``).
Columns bind by position to the declared schema; the header is skipped
whatever it says.  A cell that is empty, missing or not a literal of its
column's type becomes null while the row's other cells stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hepalens import spec

# Plain decimal literals: optional sign, digits with an optional fraction, optional exponent.
_INTEGER_LITERAL = r"^[+-]?[0-9]+$"
_DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _typed_cell(cell: Column, data_type: T.DataType) -> Column:
    """A raw CSV cell as ``data_type``; null unless it is a literal of that type."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        return F.when(cell.rlike(_INTEGER_LITERAL), cell.try_cast(data_type))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(cell.rlike(_DECIMAL_LITERAL), cell.try_cast(data_type))
    if isinstance(data_type, T.StringType):
        return cell
    return cell.try_cast(data_type)


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def parse_csv_line(line: Column, schema: T.StructType = spec.RECORD_SCHEMA) -> list[Column]:
    """Cells of one CSV line, bound by position and typed by ``schema``."""
    cells = F.from_csv(line, _text_schema(schema).simpleString(), _CSV_OPTIONS)
    return [_typed_cell(cells[f.name], f.dataType).alias(f.name) for f in schema.fields]


def parse_uploaded_lines(
    lines: DataFrame,
    schema: T.StructType = spec.RECORD_SCHEMA,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Records from uploaded CSV files stored one line per row.

    Line 1 of each file is its header.  A trailing carriage return belongs to
    the line ending; lines that are then empty are skipped.  Every other line
    is one row, repeated lines included.  Each line parses on its own, so the
    work spreads over all partitions with no shuffle.
    """
    body = F.regexp_replace(F.col(line_col), "\r$", "")
    return (
        lines.filter(F.col(line_no_col) > 1)
        .withColumn("_body", body)
        .filter(F.length("_body") > 0)
        .select(F.col(file_col), F.col(line_no_col), *parse_csv_line(F.col("_body"), schema))
    )


def profile_uploaded_lines(lines: DataFrame, schema: T.StructType = spec.RECORD_SCHEMA) -> DataFrame:
    """Per uploaded file and column: what the header says, and how many cells are empty or unreadable.

    Rows and cells are those of ``parse_uploaded_lines``; ``n_empty`` and
    ``n_invalid`` add up to the nulls it gives.  A file without data rows is
    listed too.  The table is scanned once, each line is parsed once, and a file
    costs one short row per task in the shuffle, however many lines it has.
    """
    fields = schema.fields
    body = F.regexp_replace("line", "\r$", "")
    is_header = F.col("line_no") == 1
    # A byte-order mark would hide the quotes of the first name.
    text = F.when(is_header, F.regexp_replace(body, "^\ufeff", "")).otherwise(body)
    cells = F.from_csv(text, _text_schema(schema).simpleString(), _CSV_OPTIONS)
    # An array element holds the parsed line, so that the columns below share it.
    parsed = lines.filter(is_header | ((F.col("line_no") > 1) & (F.length(body) > 0))).select(
        "file_name", is_header.alias("_header"), F.explode(F.array(cells)).alias("_c")
    )
    data = ~F.col("_header")
    counts = [F.count_if(data).alias("n_rows")]
    for i, f in enumerate(fields):
        cell = F.col("_c")[f.name]
        empty = cell.isNull() | (F.length(cell) == 0)
        counts += [
            F.max(F.when(F.col("_header") & ~empty, cell)).alias(f"_name{i}"),
            F.count_if(data & empty).alias(f"_empty{i}"),
            F.count_if(data & ~empty & _typed_cell(cell, f.dataType).isNull()).alias(f"_invalid{i}"),
        ]
    per_file = parsed.groupBy("file_name").agg(*counts)
    columns = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"_name{i}").alias("header_name"),
            F.coalesce(F.col(f"_name{i}") == F.lit(f.name), F.lit(False)).alias("header_fits"),
            F.col("n_rows"),
            F.col(f"_empty{i}").alias("n_empty"),
            F.col(f"_invalid{i}").alias("n_invalid"),
        )
        for i, f in enumerate(fields)
    ]
    return per_file.select("file_name", F.inline(F.array(*columns)))


def read_records(spark: SparkSession, path: str, schema: T.StructType = spec.RECORD_SCHEMA) -> DataFrame:
    """Record CSV files with a header line, read with the declared schema.

    Cells are read as text and then typed by the same rules as uploaded
    lines, so a bad cell nulls only itself.  The first line of each file is
    skipped whatever its names or order.
    """
    cells = (
        spark.read.schema(_text_schema(schema))
        .options(header=True, **_CSV_OPTIONS)
        .csv(path)
    )
    return cells.select(*[_typed_cell(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
