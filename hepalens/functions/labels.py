"""Encodings between raw record values, model labels and diagnosis text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hepalens import spec


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_flag(gender: str | Column = "Gender", zero_value: str = spec.GENDER_ZERO) -> Column:
    """0 when the value equals ``zero_value`` exactly, else 1 (null included)."""
    return F.when(_col(gender) == F.lit(zero_value), F.lit(0)).otherwise(F.lit(1))


def remap_result(result: str | Column = "Result") -> Column:
    """Result 2 becomes 0; every other value, null included, passes through."""
    r = _col(result)
    return F.when(r == F.lit(spec.RESULT_HEALTHY), F.lit(0)).otherwise(r)


def training_label(result: str | Column = "Result") -> Column:
    """1.0 for Result 1, 0.0 for Result 2, null for anything else."""
    r = _col(result)
    return (
        F.when(r == F.lit(spec.RESULT_SICK), F.lit(1.0))
        .when(r == F.lit(spec.RESULT_HEALTHY), F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )


def diagnosis_of(
    prediction: str | Column = "prediction",
    positive: float = spec.POSITIVE_CLASS,
    sick: str = spec.SICK,
    healthy: str = spec.HEALTHY,
) -> Column:
    """The sick text when the prediction equals the positive class, else the healthy text."""
    return F.when(_col(prediction) == F.lit(positive), F.lit(sick)).otherwise(F.lit(healthy))


def severity_of(prediction: str | Column = "prediction", positive: float = spec.POSITIVE_CLASS) -> Column:
    """Alert colour: red for the positive class, green otherwise."""
    return F.when(_col(prediction) == F.lit(positive), F.lit("red")).otherwise(F.lit("green"))


def is_sick(diagnosis: str | Column = "diagnosis", sick: str = spec.SICK) -> Column:
    """True when the stored diagnosis is exactly the sick text (null for a null diagnosis).

    A plain equality, so a filter on it reaches the Parquet scan.
    """
    return _col(diagnosis) == F.lit(sick)
