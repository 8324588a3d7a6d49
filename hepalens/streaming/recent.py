"""The latest raw messages, kept current across micro-batches.

Each micro-batch combines the previous snapshot (the newest one written by a
lower micro-batch) with its own non-empty messages and keeps the last N by
(timestamp, partition, offset).  Snapshots alternate between two slots, so a
replayed micro-batch reads the same previous snapshot and rebuilds the same
one, and storage stays at two snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hepalens import spec
from hepalens.operators.messages import recent_envelopes, with_positions
from hepalens.streaming.slots import newest_slot, write_slot
from hepalens.streaming.triggers import trigger_options

_ENVELOPE = ["topic", "partition", "offset", "timestamp", "value"]


def previous_snapshot(spark: SparkSession, snapshot_dir: str, before: int) -> DataFrame | None:
    """The newest stored snapshot written below micro-batch ``before``, or None."""
    snapshot = newest_slot(spark, snapshot_dir, before)
    return None if snapshot is None else snapshot.select(*_ENVELOPE)


def start_recent_buffer(
    spark: SparkSession,
    envelope_stream: DataFrame,
    snapshot_dir: str,
    checkpoint_dir: str,
    n: int = spec.RECENT_MESSAGES,
    trigger_interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Start the buffer query; every micro-batch stores the current last-N snapshot."""

    def process(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.select(*_ENVELOPE)
        previous = previous_snapshot(spark, snapshot_dir, batch_id)
        if previous is not None:
            candidates = previous.unionByName(candidates)
        kept = recent_envelopes(candidates, n)
        write_slot(with_positions(kept, keep_value=True), snapshot_dir, batch_id)

    return (
        envelope_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger_interval))
        .start()
    )


def current_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The newest snapshot: position, identity, timestamp and payload text."""
    snapshot = newest_slot(spark, snapshot_dir)
    if snapshot is None:
        raise RuntimeError(f"no snapshot stored in {snapshot_dir}")
    return snapshot.select(F.col("position").cast("int"), "topic", "partition", "offset", "timestamp", "payload")
