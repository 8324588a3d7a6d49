"""Many small groups in one task, without a Spark group for each."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def by_group(rows: DataFrame, key: str) -> DataFrame:
    """Rows of one ``key`` (a long) next to each other in one partition."""
    return rows.repartition(key).sortWithinPartitions(key)


def groups_of(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each ``key`` of a partition sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if held and keys[start] != last:
                yield _joined(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)
