"""Operators over raw message envelopes: dedupe, decode, parse, reject, recent, volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hepalens import spec
from hepalens.functions import payloads as P
from hepalens.operators.joins import join_small
from hepalens.operators.numbering import positions_within
from hepalens.workspace import checkpointed

_ID = spec.MESSAGE_IDENTITY


def dedupe_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing an identity are copies of one message, so any one is kept.
    The aggregate combines copies map-side before the shuffle; producer
    retries sit at other offsets and all stay.
    """
    return envelopes.dropDuplicates(_ID).select(*_ID, "key", "value", "timestamp")


def parse_envelopes(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-empty messages parsed into the 11 typed record fields.

    Invalid UTF-8 becomes U+FFFD before parsing, so one bad byte inside a
    string does not lose the whole record.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset", "timestamp"]
    parsed = envelopes.filter(~P.is_empty_payload("value")).withColumn(
        "_r", P.parse_record(P.payload_text("value"))
    )
    return parsed.select(*keep, *P.record_columns("_r"))


def lenient_payloads(envelopes: DataFrame) -> DataFrame:
    """topic, partition, offset and the payload as text with invalid bytes dropped."""
    return envelopes.select("topic", "partition", "offset", P.lenient_text("value").alias("payload"))


def reject_reasons(envelopes: DataFrame) -> DataFrame:
    """Messages that cannot be scored, one row per identity, with the first reason that applies.

    Reasons are 'empty', 'malformed' (not a JSON object) and 'missing Age'.
    Reasons are decided before deduplication, so only rejected rows are
    shuffled; copies of a message share their reason.
    """
    rejected = with_reason(envelopes).filter(F.col("reason").isNotNull())
    return rejected.dropDuplicates(_ID).select(*_ID, P.decoded_key("key").alias("site"), "reason")


def with_reason(envelopes: DataFrame) -> DataFrame:
    """Envelopes with ``reason``: why a message cannot be scored, null if it can be.  Each payload is parsed once."""
    parsed = envelopes.withColumn("_r", P.parse_record(P.payload_text("value")))
    reason = (
        F.when(P.is_empty_payload("value"), F.lit("empty"))
        .when(F.col("_r").isNull(), F.lit("malformed"))
        .when(F.col("_r.Age").isNull(), F.lit("missing Age"))
    )
    return parsed.withColumn("reason", reason).drop("_r")


def _sites(envelopes: DataFrame, *keep: str) -> DataFrame:
    """One row per message identity with its site and reject reason; payloads are not shuffled."""
    judged = with_reason(envelopes).select(*_ID, P.decoded_key("key").alias("site"), "reason", *keep)
    return judged.dropDuplicates(_ID)


def site_quality(envelopes: DataFrame) -> DataFrame:
    """Per sending site (null for unkeyed senders): messages, rejects by reason, and the reject share.

    Messages are counted once per identity.  One site may send a large share
    of the topic; the per-site counts are partial aggregates, so its rows are
    combined map-side.
    """
    per_site = _sites(envelopes).groupBy("site").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("reason") == "empty").alias("n_empty"),
        F.count_if(F.col("reason") == "malformed").alias("n_malformed"),
        F.count_if(F.col("reason") == "missing Age").alias("n_missing_age"),
    )
    rejected = F.col("n_empty") + F.col("n_malformed") + F.col("n_missing_age")
    return per_site.withColumn("reject_share", rejected / F.col("n_messages"))


def site_trend(envelopes: DataFrame) -> DataFrame:
    """Messages and reject share per sending site and day of the send time.

    A late message counts on the day it was sent, and unkeyed senders form the
    site null.  Counts combine map-side, so a busy site costs one row per task and day.
    """
    per_day = _sites(envelopes, "timestamp").groupBy("site", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count("reason").alias("n_rejects")
    )
    return per_day.withColumn("reject_share", F.col("n_rejects") / F.col("n_messages"))


def resent_messages(envelopes: DataFrame) -> DataFrame:
    """Scorable messages that repeat an earlier one of their partition byte for byte, with the original's offset.

    Key and payload are compared by a SHA-256 digest, so payloads are not
    shuffled, and each is parsed once.  Sets of copies may be of any size: only their first offset is
    looked up, and copies are numbered in ranges (``positions_within``).
    """
    key = F.coalesce(F.length("key").cast("string"), F.lit("no key"))
    content = F.concat(F.encode(F.concat(key, F.lit(":")), "UTF-8"), F.coalesce("key", F.lit(b"")), F.col("value"))
    scorable = with_reason(envelopes).filter(F.col("reason").isNull())
    messages = scorable.select(
        *_ID, P.decoded_key("key").alias("site"), "timestamp", F.unhex(F.sha2(content, 256)).alias("content")
    )
    messages = checkpointed(messages.dropDuplicates(_ID))

    of_set = ["topic", "partition", "content"]
    originals = messages.groupBy(*of_set).agg(
        F.min("offset").alias("original_offset"),
        F.min_by("timestamp", "offset").alias("_sent"),
        F.count(F.lit(1)).alias("_copies"),
    )
    repeated = originals.filter(F.col("_copies") > 1).select(
        *[F.col(c).alias(f"_{c}") for c in of_set], "original_offset", "_sent"
    )
    again = join_small(messages, repeated, [(c, f"_{c}") for c in of_set]).filter(F.col("offset") > F.col("original_offset"))
    numbered = positions_within(again, of_set, "offset", out_col="_again")
    delay = (_micros("timestamp") - _micros("_sent")) / F.lit(1_000_000.0)
    return numbered.select(
        *_ID, "site", "original_offset", (F.col("_again") + 1).alias("resend_number"), delay.alias("delay_seconds")
    )


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def recent_envelopes(envelopes: DataFrame, n: int = spec.RECENT_MESSAGES) -> DataFrame:
    """The last ``n`` distinct non-empty messages by (timestamp, partition, offset).

    The newest rows are found with a top-k (each partition keeps its own top
    k, then one merge), never a global sort.  Copies of a message are equal in
    every column, so they sit next to each other in that order; the
    candidate count grows until it holds ``n`` distinct messages or the whole
    input.  Each round scans the table once; its candidates are checkpointed
    and the result is built from them.
    """
    candidates = envelopes.filter(~P.is_empty_payload("value")).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    newest_first = [F.desc("timestamp"), F.desc("partition"), F.desc("offset"), F.desc("topic")]
    # Twice the wanted count leaves room for a few copies, so one round is the norm.
    k = 2 * n
    while True:
        # The candidates are at most k rows; a reliable checkpoint keeps them,
        # so the table is scanned once per round, not again for the result.
        top = checkpointed(candidates.orderBy(*newest_first).limit(k))
        stats = top.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*[F.col(c) for c in _ID]).alias("messages"),
        ).first()
        if stats["messages"] >= n or stats["rows"] < k:
            break
        k *= 4
    return top.dropDuplicates(_ID).orderBy(*newest_first).limit(n)


def with_positions(recent: DataFrame, keep_value: bool = False) -> DataFrame:
    """Number a small set of recent messages from 0 (oldest) and decode their payloads."""
    oldest_first = Window.orderBy("timestamp", "partition", "offset", "topic")
    extra = ["value"] if keep_value else []
    return recent.select(
        (F.row_number().over(oldest_first) - 1).cast("int").alias("position"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        P.lenient_text("value").alias("payload"),
        *extra,
    )


def recent_messages(envelopes: DataFrame, n: int = spec.RECENT_MESSAGES) -> DataFrame:
    """The last ``n`` distinct non-empty messages, oldest first, with positions and payload text."""
    return with_positions(recent_envelopes(envelopes, n))


def with_prior_max_time(msgs: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Add ``prior_max_timestamp``: the latest timestamp at lower offsets of the same partition.

    One Kafka partition can hold a large share of the topic (a hot sending
    site), so the running maximum is computed in offset chunks: each chunk's
    maximum is folded into a prefix over the small chunk table, and rows are
    ordered only inside their own chunk.  ``msgs`` holds one row per message.
    """
    part = ["topic", "partition"]
    chunked = msgs.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long"))
    chunk_max = chunked.groupBy(*part, "_chunk").agg(F.max("timestamp").alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select(*part, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_prior_max"))
    lower_offsets = (
        Window.partitionBy(*part, "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked.withColumn("_within_max", F.max("timestamp").over(lower_offsets))
        .join(prior, on=[*part, "_chunk"], how="inner")
        .withColumn("prior_max_timestamp", F.greatest("_within_max", "_prior_max"))
        .drop("_chunk", "_within_max", "_prior_max")
    )


def volume_by_partition(envelopes: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Per (topic, partition): messages, empty payloads, late messages, offset and time range.

    A message is late when some message at a lower offset of its partition
    has a later timestamp (see ``with_prior_max_time``).
    """
    flags = envelopes.select(*_ID, "timestamp", P.is_empty_payload("value").alias("_empty")).dropDuplicates(_ID)
    flagged = with_prior_max_time(flags, chunk_offsets).withColumn(
        "_late", F.coalesce(F.col("timestamp") < F.col("prior_max_timestamp"), F.lit(False))
    )
    return flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("_empty").alias("n_empty"),
        F.count_if("_late").alias("n_late"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def late_messages(envelopes: DataFrame, min_delay_seconds: int = 3600, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Messages whose timestamp trails the latest one at lower offsets of their partition by more than the delay.

    One row per such message: identity, site, its timestamp, the earlier
    maximum and the delay in seconds.
    """
    msgs = dedupe_envelopes(envelopes)
    flagged = with_prior_max_time(msgs, chunk_offsets)
    delay = (_micros("prior_max_timestamp") - _micros("timestamp")) / F.lit(1_000_000.0)
    return (
        flagged.withColumn("delay_seconds", delay)
        .filter(F.col("delay_seconds") > F.lit(float(min_delay_seconds)))
        .select(
            "topic",
            "partition",
            "offset",
            P.decoded_key("key").alias("site"),
            "timestamp",
            "prior_max_timestamp",
            "delay_seconds",
        )
    )


def replay_parsed(envelopes: DataFrame) -> DataFrame:
    """Distinct non-empty messages with the sending site and the 11 parsed fields."""
    msgs = dedupe_envelopes(envelopes).withColumn("site", P.decoded_key("key"))
    return parse_envelopes(msgs, keep=["topic", "partition", "offset", "timestamp", "site"])
