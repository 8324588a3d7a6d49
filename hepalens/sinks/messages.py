"""Publishing records as JSON messages: to a Kafka topic, or offline to envelope files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hepalens import spec
from hepalens.operators.numbering import positions_within
from hepalens.workspace import path_exists


def _published_value(field: T.StructField, decimals: int) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        x = c.cast("double")
        return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(F.bround(x, decimals)).alias(field.name)
    return c.alias(field.name)


def serialize_records(
    records: DataFrame, schema: T.StructType = spec.RECORD_SCHEMA, decimals: int = 1
) -> DataFrame:
    """key (null) and value: one UTF-8 JSON object per record.

    Fractional fields are rounded to ``decimals`` places, ties to even; null
    and NaN fields are left out of the object.
    """
    body = F.struct(*[_published_value(f, decimals) for f in schema.fields])
    return records.select(F.lit(None).cast("binary").alias("key"), F.to_json(body).cast("binary").alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send key/value rows to a topic; the broker assigns partitions and offsets."""
    (
        messages.select("key", "value")
        .write.format(spec.TOPIC_FORMAT)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .mode("append")
        .save()
    )


def publish_to_envelopes(
    spark: SparkSession, messages: DataFrame, path: str, topic: str, partitions: int = 12
) -> str:
    """Append key/value rows to envelope files as a broker would store them.

    Keyed messages go to the partition of their key's hash, unkeyed ones to
    the partition of their value's hash.  Offsets continue from the end of
    each partition already in ``path``, numbered without a global sort.
    """
    routed = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int").alias("partition"),
        F.localtimestamp().alias("timestamp"),
    )
    numbered = positions_within(routed, ["topic", "partition"], "timestamp", out_col="_pos")
    if path_exists(spark, path):
        existing = spark.read.schema(spec.ENVELOPE_SCHEMA).parquet(path)
        ends = existing.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_start"))
    else:
        ends = spark.createDataFrame([], "topic string, partition int, _start bigint")
    placed = numbered.join(ends, on=["topic", "partition"], how="left").withColumn(
        "offset", F.coalesce(F.col("_start"), F.lit(0)) + F.col("_pos")
    )
    placed.select(*[f.name for f in spec.ENVELOPE_SCHEMA.fields]).write.mode("append").parquet(path)
    return path
