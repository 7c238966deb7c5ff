"""Stateful streaming aggregates over the message stream.

Each builder takes a streaming (or batch) DataFrame and returns the
aggregate; :mod:`dropstream.streaming.results` runs it into a replay-safe
result folder. None uses a watermark unless it says so: late rows are
counted, and state for every key is kept in the checkpoint, so a restart
resumes from it. For large key spaces (message ids, devices) configure the
RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.functions import time as TM
from dropstream.operators import monitoring as M
from dropstream.operators import parse as P
from dropstream.operators.reports import client_key


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", M.event_time_col())


def typed_stream(messages: DataFrame) -> DataFrame:
    """Typed ok rows carrying the envelope columns reports need."""
    classified = P.classify_messages(messages)
    rows = P.enforce_schema(
        classified, keep=("message_id", "publish_time", "ingest_time", "ordering_key", "payload")
    )
    return with_event_time(rows)


def minute_counts(messages: DataFrame) -> DataFrame:
    w = F.window(M.event_time_col(), "1 minute")
    return messages.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )


def minute_health(messages: DataFrame) -> DataFrame:
    classified = P.classify_messages(messages)
    w = F.window(M.event_time_col(), "1 minute")
    return classified.groupBy(w.alias("w")).agg(*M.status_counts()).select(
        F.col("w.start").alias("window_start"),
        "messages",
        "invalid_payloads",
        "parse_errors",
        "rejected_typing",
        "ok_rows",
    )


def sliding_counts(messages: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    rows = typed_stream(messages)
    w = F.window(F.col("event_time"), length, slide)
    return rows.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("QUANTITY").cast("bigint").alias("quantity")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "quantity")


def device_sessions(messages: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions per device: a silence longer than ``gap`` starts a new one.

    Spark merges two events whose distance equals the gap, so a gap of
    exactly 30 minutes continues the session. Session windows support the
    complete output mode without a watermark, which keeps late rows.
    """
    keyed = with_event_time(messages).filter(F.col("ordering_key").isNotNull())
    s = F.session_window(F.col("event_time"), gap)
    return keyed.groupBy(F.col("ordering_key"), s.alias("s")).agg(F.count(F.lit(1)).alias("messages")).select(
        "ordering_key",
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        "messages",
    )


def watermarked_minute_counts(messages: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-minute counts finalised once the event-time watermark (max event
    time seen minus ``delay``) passes the window end; rows arriving after that
    are dropped. Runs in append mode: each window is emitted once, final."""
    timed = with_event_time(messages).withWatermark("event_time", delay)
    w = F.window(F.col("event_time"), "1 minute")
    return timed.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )


def first_receipt_per_id(messages: DataFrame) -> DataFrame:
    return messages.groupBy("message_id").agg(
        F.min("ingest_time").alias("first_ingest_time"),
        F.min("publish_time").alias("publish_time"),
        F.count(F.lit(1)).alias("receipts"),
    )


def client_totals(messages: DataFrame) -> DataFrame:
    rows = typed_stream(messages)
    return rows.groupBy(client_key().alias("client")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("QUANTITY").cast("bigint").alias("quantity"),
        F.max("ingest_time").alias("last_ingest_time"),
    )


def descending_bytes_key(value):
    """A string key whose ascending order is the descending byte order of
    ``value`` (binary, or a string by its UTF-8 bytes): hex digits
    complemented, then a terminator above every digit."""
    return F.concat(F.translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def last_positions(messages: DataFrame) -> DataFrame:
    """Latest fix per device: largest event time, then larger ingest time,
    larger message id, smaller payload. An older late row changes nothing.

    One ``min`` over a struct ordered as wanted: times negated, the short
    message id reversed through its hex form, the payload compared as it is.
    """
    rows = typed_stream(messages).filter(
        F.col("ordering_key").isNotNull() & F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    )
    latest = F.min(
        F.struct(
            (-F.unix_micros("event_time")).alias("k_event"),
            (-F.unix_micros("ingest_time")).alias("k_ingest"),
            descending_bytes_key(F.col("message_id")).alias("k_message"),
            F.col("payload").alias("k_payload"),
            F.col("event_time"),
            F.col("message_id"),
            F.col("job_id"),
            F.col("LATITUDE"),
            F.col("LONGITUDE"),
        )
    )
    return rows.groupBy("ordering_key").agg(latest.alias("_p")).select(
        "ordering_key",
        F.col("_p.event_time").alias("event_time"),
        F.col("_p.message_id").alias("message_id"),
        F.col("_p.job_id").alias("job_id"),
        F.col("_p.LATITUDE").alias("LATITUDE"),
        F.col("_p.LONGITUDE").alias("LONGITUDE"),
    )


def client_minute_quantity(messages: DataFrame) -> DataFrame:
    """Per-client, per-minute totals. Partial aggregation inside each task
    folds the hot client's rows before the shuffle on (window, client)."""
    rows = typed_stream(messages)
    w = F.window(F.col("event_time"), "1 minute")
    return rows.groupBy(w.alias("w"), client_key().alias("client")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("QUANTITY").cast("bigint").alias("quantity")
    ).select(F.col("w.start").alias("window_start"), "client", "row_count", "quantity")


def devices_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active devices per UTC hour of event time."""
    keyed = messages.filter(F.col("ordering_key").isNotNull())
    w = F.window(M.event_time_col(), "1 hour")
    return keyed.groupBy(w.alias("w")).agg(
        F.approx_count_distinct("ordering_key", rsd).cast("bigint").alias("devices_estimate")
    ).select(F.col("w.start").alias("hour_start"), "devices_estimate")


def first_receipt_state(messages: DataFrame) -> DataFrame:
    """Per message id: its first receipt (smallest ingest time, then smallest
    payload, null first), when that was seen, and the times of the first and latest
    micro-batch that saw the id. ``current_timestamp()`` is the batch time in
    a streaming plan and is restored on replay."""
    cols = ["ingest_time", "payload", "publish_time", "ordering_key", "seen"]
    seen = messages.withColumn("seen", F.current_timestamp())
    return seen.groupBy("message_id").agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("first"),
        F.min("seen").alias("first_batch"),
        F.max("seen").alias("last_batch"),
    )


def first_receipts_of_batch(state_updates: DataFrame) -> DataFrame:
    """From one batch of :func:`first_receipt_state` updates, the first receipts that
    came with this batch, as envelope rows. ``corrects`` marks those whose id an earlier
    batch has already handled with a later receipt."""
    new = state_updates.filter(F.col("first.seen") == F.col("last_batch"))
    return new.select(
        "message_id",
        F.col("first.publish_time").alias("publish_time"),
        F.col("first.ingest_time").alias("ingest_time"),
        F.col("first.ordering_key").alias("ordering_key"),
        F.col("first.payload").alias("payload"),
        (F.col("first_batch") < F.col("last_batch")).alias("corrects"),
    )
