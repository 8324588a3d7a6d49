"""Operators over labelled lab records: fill values, encodings, rejects, moments, profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hepalens import spec
from hepalens.functions import labels as L
from hepalens.functions import splits as S


def _present(c: str) -> Column:
    """The value as a double, with null and NaN both treated as missing."""
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def _stack(rows: list[list[Column]], names: list[str]) -> Column:
    """A ``stack`` generator turning one wide row into ``len(rows)`` narrow rows."""
    flat: list[Column] = []
    for r in rows:
        flat.extend(r)
    return F.stack(F.lit(len(rows)), *flat).alias(*names)


def lab_column_means(records: DataFrame, columns: list[str] = spec.LAB_COLUMNS) -> DataFrame:
    """Per lab column: mean of its non-null, non-NaN values, the fill value and how many values entered.

    Fill values of integer columns are the mean truncated toward zero.  One
    aggregate over the table computes every column at once.
    """
    types = {f.name: f.dataType for f in records.schema.fields}
    aggs = []
    for c in columns:
        aggs += [F.avg(_present(c)).alias(f"m_{c}"), F.count(_present(c)).alias(f"n_{c}")]
    wide = records.agg(*aggs)
    rows = []
    for c in columns:
        mean = F.col(f"m_{c}")
        is_int = isinstance(types[c], (T.IntegerType, T.LongType, T.ShortType))
        fill_value = F.when(mean < 0, F.ceil(mean)).otherwise(F.floor(mean)).cast("double") if is_int else mean
        rows.append([F.lit(c), mean, fill_value, F.col(f"n_{c}")])
    return wide.select(_stack(rows, ["column_name", "mean", "fill_value", "n_values"]))


def fill_missing(records: DataFrame, fill_values: DataFrame, columns: list[str] = spec.LAB_COLUMNS) -> DataFrame:
    """Replace null and NaN lab values with fill values, keeping each column's type.

    ``fill_values`` is the one-row-per-column output of ``lab_column_means``.
    Each fill value enters the plan as a scalar subquery, evaluated once.
    """
    out = records
    for c in columns:
        fill = fill_values.filter(F.col("column_name") == F.lit(c)).select("fill_value").scalar()
        dtype = records.schema[c].dataType
        missing = F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
        out = out.withColumn(c, F.when(missing, fill.cast(dtype)).otherwise(F.col(c)))
    return out


def incomplete_reason(inputs: list[str] = spec.FEATURE_SLOTS) -> Column:
    """'missing <column>' for the first feature input that is null or NaN, else null."""
    reason = None
    for c in inputs:
        if c == spec.GENDER_FLAG:
            missing = L.gender_flag("Gender").isNull()
        else:
            missing = F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
        step = F.when(missing, F.lit(f"missing {c}"))
        reason = step if reason is None else F.coalesce(reason, step)
    return reason


def reject_incomplete(filled: DataFrame, key: str = "record_id") -> DataFrame:
    """Rows that feature preparation drops, with the reason."""
    return (
        filled.withColumn("reason", incomplete_reason())
        .filter(F.col("reason").isNotNull())
        .select(key, "reason")
    )


def feature_moments(filled: DataFrame) -> DataFrame:
    """Per feature slot: mean and sample standard deviation over rows with an Age."""
    kept = filled.filter(F.col("Age").isNotNull()).withColumn(spec.GENDER_FLAG, L.gender_flag("Gender"))
    aggs = []
    for c in spec.FEATURE_SLOTS:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}")]
    wide = kept.agg(*aggs)
    rows = [
        [F.lit(i), F.lit(c), F.col(f"m_{c}"), F.col(f"s_{c}")] for i, c in enumerate(spec.FEATURE_SLOTS)
    ]
    return wide.select(_stack(rows, ["slot", "feature", "mean", "std"]))


def label_distribution(records: DataFrame) -> DataFrame:
    """Rows per Result value ('raw') and per remapped label ('remapped').

    The table is scanned once; the remapped counts are folded from the raw
    counts, a table with one row per distinct code.
    """
    raw = records.groupBy(F.col("Result").alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    raw_rows = raw.select(F.lit("raw").alias("stage"), "value", "n_rows")
    remapped = (
        raw.groupBy(L.remap_result("value").alias("value"))
        .agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
        .select(F.lit("remapped").alias("stage"), "value", "n_rows")
    )
    return raw_rows.unionByName(remapped)


def value_ranges(records: DataFrame, fields: list[str] = spec.RECORD_FIELDS) -> DataFrame:
    """Observed min and max of every numeric field and the distinct text values of text fields.

    Distinct spellings are found with a grouped aggregate first, so only the
    set of distinct values, not the rows, reaches the final array.
    """
    numeric = [c for c in fields if not isinstance(records.schema[c].dataType, T.StringType)]
    wide = records.agg(
        *[F.min(_present(c)).alias(f"lo_{c}") for c in numeric],
        *[F.max(_present(c)).alias(f"hi_{c}") for c in numeric],
    )
    # All numeric ranges come from one scan, as one row each.
    ranges = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"lo_{c}").cast("double").alias("min_value"),
            F.col(f"hi_{c}").cast("double").alias("max_value"),
            F.lit(None).cast("array<string>").alias("distinct_values"),
        )
        for c in numeric
    ]
    out = wide.select(F.inline(F.array(*ranges)))
    for c in fields:
        if c not in numeric:
            spellings = records.filter(F.col(c).isNotNull()).select(c).distinct()
            out = out.unionByName(
                spellings.agg(F.array_sort(F.collect_list(c)).alias("distinct_values")).select(
                    F.lit(c).alias("column_name"),
                    F.lit(None).cast("double").alias("min_value"),
                    F.lit(None).cast("double").alias("max_value"),
                    "distinct_values",
                )
            )
    return out


def duplicate_records(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Keys present in more than one row, with row and distinct-row counts and their split.

    Identical rows are combined map-side before the shuffle, so a key repeated
    many times costs one row per distinct version.
    """
    distinct_rows = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.filter(F.col("n_rows") > 1).select(key, "n_rows", "n_distinct", S.split_name(key).alias("split"))
