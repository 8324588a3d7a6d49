"""Per-batch KPIs of the predictions log, kept current as the log grows.

The streaming query counts rows and sick rows per (job_id, batch_id) with
Spark's state store, so partial counts of a batch that arrives in pieces are
combined exactly and survive restarts.  Each micro-batch hands over only the
counts it changed.

The history is stored in blocks of a job's neighbouring batches.  A micro-batch
rewrites the blocks it touches and no others, so its work does not grow with the
history.  Each block has two slots: the older version is replaced while readers and
replays still find the newer one whole.  Changes since the previous batch are derived on
reading, so a late row never has to reach a neighbour's block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hepalens.functions import labels as L
from hepalens.operators.cohorts import with_deltas
from hepalens.sinks.files import replace_partitions
from hepalens.streaming.triggers import trigger_options
from hepalens.workspace import path_exists

#: Neighbouring batch ids of a job that are stored together.
BLOCK_BATCHES = 1000

_BLOCK = ["job_id", "block"]
_HISTORY = """batch_id long, total_cases long, positive_cases long, version long,
    job_id long, block long, slot int"""


def running_counts(log_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: rows and sick rows per (job_id, batch_id)."""
    return log_stream.groupBy("job_id", "batch_id").agg(
        F.count(F.lit(1)).alias("total_cases"), F.count_if(L.is_sick("diagnosis")).alias("positive_cases")
    )


def stored_counts(spark: SparkSession, history_dir: str, before: int | None = None) -> DataFrame:
    """The newest version of every block (below ``before``, if given)."""
    if not path_exists(spark, history_dir):
        return spark.createDataFrame([], _HISTORY)
    stored = spark.read.schema(_HISTORY).parquet(history_dir)
    if before is not None:
        stored = stored.filter(F.col("version") < F.lit(before))
    newest = F.max("version").over(Window.partitionBy(*_BLOCK))
    return stored.withColumn("_newest", newest).filter(F.col("version") == F.col("_newest")).drop("_newest")


def update_history(
    spark: SparkSession, changed: DataFrame, history_dir: str, batch_id: int, block_batches: int = BLOCK_BATCHES
) -> None:
    """Replace the counts in ``changed`` (job_id, batch_id, total_cases, positive_cases) within their blocks.

    Repeating a micro-batch gives the same blocks again.
    """
    block = F.floor(F.col("batch_id") / F.lit(block_batches)).cast("long")
    fresh = changed.withColumn("block", block).persist()
    try:
        held = stored_counts(spark, history_dir, before=batch_id).join(fresh.select(*_BLOCK).distinct(), _BLOCK, "left_semi")
        both = held.drop("version").withColumn("_fresh", F.lit(0)).unionByName(
            fresh.withColumn("slot", F.lit(None).cast("int")).withColumn("_fresh", F.lit(1))
        )
        other_slot = F.lit(1) - F.coalesce(F.max("slot").over(Window.partitionBy(*_BLOCK)), F.lit(1))
        merged = both.withColumn("slot", other_slot).groupBy(*_BLOCK, "slot", "batch_id").agg(
            *[F.max_by(c, "_fresh").alias(c) for c in ("total_cases", "positive_cases")]
        )
        merged = merged.withColumn("version", F.lit(batch_id).cast("long"))
        replace_partitions(merged.repartition(*_BLOCK), history_dir, [*_BLOCK, "slot"])
    finally:
        fresh.unpersist()


def start_live_kpis(
    spark: SparkSession,
    log_stream: DataFrame,
    history_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Start the KPI query; every micro-batch updates the blocks of the batches it counted."""

    def process(counts: DataFrame, batch_id: int) -> None:
        update_history(spark, counts, history_dir, batch_id)

    return (
        running_counts(log_stream)
        .writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger_interval))
        .start()
    )


def current_kpis(spark: SparkSession, history_dir: str) -> DataFrame:
    """KPIs of every batch and their changes since the job's previous batch."""
    if not path_exists(spark, history_dir):
        raise RuntimeError(f"no KPI history stored in {history_dir}")
    return with_deltas(stored_counts(spark, history_dir))
