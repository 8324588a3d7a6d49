"""A look at the first rows of a table in a stated order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order``.

    Planned as a top-k (each partition keeps its own first ``n``, then one
    merge), so the table is never sorted as a whole.
    """
    return df.orderBy(*order).limit(n)
