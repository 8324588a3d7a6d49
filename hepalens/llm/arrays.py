"""Texts as flat byte arrays: word positions and word hashes for a whole Arrow batch at once.

Operators that look at every word of every text run inside ``map_texts``.  They
work on short runs of rows, so the arrays of one run stay small whatever the
batch size; only a single text longer than the limit makes a longer run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hepalens.llm.worker_models import release_models

RUN_BYTES = 500_000
RUN_ROWS = 2_000

#: Spark limits batches to 10,000 rows by default, which is much memory for long texts.
BATCH_BYTES_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_ODD_BASE = 0x9E3779B97F4A7C15
_powers = {"forward": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def map_texts(
    rows: DataFrame,
    step: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
    keeps_model: bool = False,
) -> DataFrame:
    """``mapInArrow`` in little memory, whatever the length of the texts.

    Batches are limited to 4 MB, unless the session names a limit of its own.
    Only steps with ``keeps_model`` find the model that an earlier task left in
    their worker; for others it is given up.
    """
    settings = rows.sparkSession.conf
    if settings.get(BATCH_BYTES_CONF, None) is None:
        settings.set(BATCH_BYTES_CONF, BATCH_BYTES)

    def without_model(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_models()
        yield from step(batches)

    return rows.mapInArrow(step if keeps_model else without_model, schema)


def byte_class(members: bytes) -> np.ndarray:
    """A lookup of 256 booleans, true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


WORD_BYTES = ~byte_class(WHITE_SPACE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of each row; a null is an empty text."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def short_runs(batches: Iterable[pa.RecordBatch], column: str, limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of at most ``RUN_ROWS`` whose texts add up to ``limit`` bytes, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch[column])
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
            end = min(max(end, row + 1), row + RUN_ROWS, batch.num_rows)
            yield batch.slice(row, end - row)
            row = end
    pa.default_memory_pool().release_unused()  # workers outlive their tasks


def word_positions(raw: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = WORD_BYTES):
    """Start and end of every word, and the index of each text's first word."""
    inside = word_bytes[raw]
    before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    held = bounds[1:] > bounds[:-1]
    before[bounds[:-1][held]] = False
    after[bounds[1:][held] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _grown(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        base = _ODD_BASE if kind == "forward" else pow(_ODD_BASE, -1, 1 << 64)
        steps = np.full(max(size, RUN_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def hash_table(fold_case: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte; with ``fold_case``, A-Z share those of a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD_BASE))
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from one running polynomial over the run."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(table[raw] * _grown("forward", len(raw) + 1)[: len(raw)], out=total[1:])
    values = (total[ends] - total[starts]) * _grown("inverse", len(raw) + 1)[starts]
    return mix(values + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring word hashes."""
    count = max(0, len(words) - width + 1)
    found = words[:count].copy()
    for k in range(1, width):
        found = mix(found + np.uint64(_ODD_BASE)) + words[k : k + count]
    return mix(found)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's LongType holds them."""
    return values.view(np.int64)
