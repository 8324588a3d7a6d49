"""Joining a large table with a small one without trusting the small one's size.

The small side is materialized and measured first.  Under the size limit it is
broadcast, so the large side is never shuffled and hot keys on it cost
nothing.  Above the limit the join falls back to a shuffle join in which the
large side is salted and the small side replicated once per salt, so no
single key lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hepalens.workspace import checkpointed

DEFAULT_BROADCAST_BYTES = 64 << 20
DEFAULT_SALT_BUCKETS = 64


def _row_bytes(df: DataFrame) -> Column:
    """About the bytes that a row takes in memory: its texts and lists as long as they are."""
    size = F.lit(16)
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size += F.coalesce(F.length(F.to_json(F.struct(field.name))), F.lit(0))
        size += F.lit(16)
    return size


def join_small(
    large: DataFrame,
    small: DataFrame,
    keys: list[tuple[str, str]],
    how: str = "inner",
    condition: Column | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Equi-join ``large`` (left) with ``small`` (right) on ``keys``, plus an optional condition.

    ``keys`` pairs a column of ``large`` with a column of ``small``; column
    names must not clash between the sides except through the pairs.
    ``condition`` may refer to columns of both sides.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    # The small side is materialized once (a reliable checkpoint in the shared
    # folder), so measuring it and joining it do not both recompute it; that
    # matters when it is an aggregate over a large table.
    small = checkpointed(small)
    small_bytes = small.agg(F.sum(_row_bytes(small))).first()[0] or 0
    if small_bytes <= max_broadcast_bytes:
        right = F.broadcast(small)
        cond = [large[a] == right[b] for a, b in keys]
        if condition is not None:
            cond.append(condition)
        return large.join(right, on=cond, how=how)

    salted_large = large.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(salt_buckets))
    )
    salted_small = small.withColumn("_salt_r", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = [salted_large[a] == salted_small[b] for a, b in keys]
    cond.append(salted_large["_salt"] == salted_small["_salt_r"])
    if condition is not None:
        cond.append(condition)
    joined = salted_large.join(salted_small, on=cond, how=how)
    return joined.drop("_salt", "_salt_r")
