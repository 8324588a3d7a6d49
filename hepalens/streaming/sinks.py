"""Single-sink streaming writers, for jobs that deliver scored rows to one place only.

``stream_to_csv`` uses Spark's file sink, whose own commit log makes each
micro-batch appear exactly once; a copy of a message that arrives in a later
micro-batch is written again, since the file sink keeps no record of keys.  ``stream_to_jdbc`` appends each micro-batch
to a database table, skipping keys already stored, so a replayed micro-batch
adds nothing.  ``streaming.scoring.start_scoring`` fans one scored stream out
to several sinks at once instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hepalens.sinks import jdbc
from hepalens.sinks.files import CSV_WRITE_OPTIONS
from hepalens.streaming.triggers import trigger_options


def stream_to_csv(
    scored_stream: DataFrame, path: str, checkpoint_dir: str, trigger_interval: str | None = "10 seconds"
) -> StreamingQuery:
    """Append every micro-batch to ``path`` as headerless CSV."""
    return (
        scored_stream.writeStream.format("csv")
        .outputMode("append")
        .options(header="false", **CSV_WRITE_OPTIONS)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger_interval))
        .start(path)
    )


def stream_to_jdbc(
    scored_stream: DataFrame,
    url: str,
    table: str,
    checkpoint_dir: str,
    group_cols: list[str],
    range_col: str,
    properties: dict | None = None,
    trigger_interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Append every micro-batch to a database table, skipping keys (group + range column) already stored."""

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.append_new_rows(batch.sparkSession, batch, url, table, group_cols, range_col, properties)

    return (
        scored_stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger_interval))
        .start()
    )
