"""Reports over received messages: timing, delivery, devices and outcomes.

All of them are grouped aggregations or narrow projections over the message
envelope (and the parse status), so they run unchanged on batch and streaming
DataFrames unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstream import schema as S
from dropstream.functions import time as TM
from dropstream.functions.text import invalid_utf8_bytes, is_valid_utf8
from dropstream.functions.geo import haversine_km

MINUTE = "1 minute"


def event_time_col():
    return TM.event_time(F.col("publish_time"), F.col("ingest_time"))


def assign_minute_window(messages: DataFrame) -> DataFrame:
    """Each message with its event time and one-minute window, every row kept."""
    et = event_time_col()
    return messages.select(
        "message_id",
        et.alias("event_time"),
        TM.minute_start(et).alias("window_start"),
        TM.add_micros(TM.minute_start(et), TM.MICROS_PER_MINUTE).alias("window_end"),
    )


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Messages received at or after the end of their publish minute."""
    window_end = TM.add_micros(TM.minute_start(F.col("publish_time")), TM.MICROS_PER_MINUTE)
    return messages.filter(F.col("publish_time").isNotNull() & (F.col("ingest_time") >= window_end)).select(
        "message_id",
        "publish_time",
        "ingest_time",
        TM.seconds_between(F.col("ingest_time"), F.col("publish_time")).alias("lateness_seconds"),
    )


def lateness_bucket():
    delay = F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("publish_time"))
    return (
        F.when(F.col("publish_time").isNull(), F.lit("unknown"))
        .when(delay < F.lit(1_000_000), F.lit("under_1s"))
        .when(delay < F.lit(TM.MICROS_PER_MINUTE), F.lit("1s_1m"))
        .when(delay < F.lit(TM.MICROS_PER_HOUR), F.lit("1m_1h"))
        .when(delay < F.lit(TM.MICROS_PER_DAY), F.lit("1h_1d"))
        .otherwise(F.lit("over_1d"))
    )


def lateness_histogram(messages: DataFrame) -> DataFrame:
    return messages.groupBy(
        TM.utc_date(F.col("ingest_time")).alias("ingest_date"), lateness_bucket().alias("bucket")
    ).agg(F.count(F.lit(1)).alias("messages"))


def ingest_throughput_per_hour(messages: DataFrame) -> DataFrame:
    delay = TM.seconds_between(F.col("ingest_time"), F.col("publish_time"))
    return messages.groupBy(TM.hour_start(F.col("ingest_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.count_if(F.col("payload").isNull()).cast("bigint").alias("null_payloads"),
        F.max(delay).alias("max_delay_seconds"),
    )


def top_devices_per_day(messages: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest devices of each UTC day; the ranking window runs over one
    day's per-device counts, never over messages."""
    counts = (
        messages.filter(F.col("ordering_key").isNotNull())
        .groupBy(TM.utc_date(event_time_col()).alias("day"), F.col("ordering_key"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("ordering_key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("day", "rank", "ordering_key", "messages")


def status_counts():
    st = F.col("status")
    return [
        F.count(F.lit(1)).alias("messages"),
        F.count_if(st == S.STATUS_INVALID_PAYLOAD).cast("bigint").alias("invalid_payloads"),
        F.count_if(st.isin(*S.PARSE_ERROR_STATUSES)).cast("bigint").alias("parse_errors"),
        F.count_if(st.isin(S.STATUS_BAD_QUANTITY, S.STATUS_BAD_COORDINATE)).cast("bigint").alias("rejected_typing"),
        F.count_if(st == S.STATUS_OK).cast("bigint").alias("ok_rows"),
    ]


def parse_errors_per_device(classified: DataFrame) -> DataFrame:
    return classified.groupBy("ordering_key").agg(*status_counts())


def parse_status_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy(TM.utc_date(F.col("ingest_time")).alias("ingest_date"), "status").agg(
        F.count(F.lit(1)).alias("messages")
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Every message that does not become a table row, with its status and original bytes."""
    return classified.filter(F.col("status") != S.STATUS_OK).select(
        "message_id", "publish_time", "ingest_time", "status", "payload"
    )


def invalid_utf8_messages(messages: DataFrame) -> DataFrame:
    bad = messages.filter(F.col("payload").isNotNull() & ~is_valid_utf8(F.col("payload")))
    return bad.select(
        "message_id", "ordering_key", "ingest_time", invalid_utf8_bytes(F.col("payload")).alias("invalid_bytes")
    )


def late_rows_by_day_partition(rows_with_times: DataFrame) -> DataFrame:
    """Typed rows whose ingest day differs from their publish day."""
    pub = TM.utc_date(F.col("publish_time"))
    return (
        rows_with_times.filter(F.col("publish_time").isNotNull())
        .select(pub.alias("publish_date"), F.col("ingest_date"))
        .filter(F.col("publish_date") != F.col("ingest_date"))
        .groupBy("publish_date", "ingest_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def suspect_coordinates(rows: DataFrame) -> DataFrame:
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    reason = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero"))
    )
    return rows.select("message_id", "LATITUDE", "LONGITUDE", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def with_usable_position(rows: DataFrame) -> DataFrame:
    """The rows that :func:`suspect_coordinates` does not report."""
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    return rows.filter(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.min("ingest_time").alias("first_ingest_time"),
            F.max("ingest_time").alias("last_ingest_time"),
        )
        .filter(F.col("receipts") >= 2)
        .select("message_id", "receipts", "first_ingest_time", "last_ingest_time")
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Identical payloads published under two or more message ids.

    Rows are first counted per (payload, id), which collapses redeliveries
    before the payload-level shuffle; a payload sent under millions of ids is
    then folded by partial aggregation in every task. The string minimum makes
    Spark aggregate by sorting, so the payload's 64-bit hash leads the
    grouping key: sorts compare a long first, not payloads that often share
    their first bytes. Groups are the same, since the hash depends only on
    the payload.
    """
    per_id = (
        messages.filter(F.col("payload").isNotNull() & (F.octet_length("payload") > 0))
        .groupBy(F.xxhash64("payload").alias("_h"), "payload", "message_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_id.groupBy("_h", "payload")
        .agg(
            F.count(F.lit(1)).alias("distinct_ids"),
            F.sum("_n").cast("bigint").alias("receipts"),
            F.min("message_id").alias("first_message_id"),
        )
        .filter(F.col("distinct_ids") >= 2)
        .drop("_h")
    )


def first_receipts(messages: DataFrame) -> DataFrame:
    """One row per message id: the receipt with the smallest ingest time, ties
    by the smallest payload in byte order, null first."""
    cols = [c for c in messages.columns if c not in ("message_id",)]
    order = F.struct(F.col("ingest_time"), F.col("payload"))
    picked = messages.groupBy("message_id").agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return picked.select("message_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def device_daily_travel(fixes: DataFrame, bucket_micros: int = TM.MICROS_PER_MINUTE) -> DataFrame:
    """Kilometres per device and UTC day along its fixes in time order.

    ``fixes`` holds ordering_key, event_time, message_id, LATITUDE, LONGITUDE.
    A busy device-day is not sorted in one task: fixes are ordered inside
    small time buckets (one minute by default), each bucket reports its leg
    sum and its first and last fix, and a second window over that per-bucket
    table, one row per bucket, adds the legs that cross bucket edges.
    """
    order = F.struct(F.col("event_time"), F.col("message_id"))
    point = F.struct(F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"))
    bucket = F.floor(F.unix_micros(F.col("event_time")) / F.lit(bucket_micros)).cast("bigint")
    inner = Window.partitionBy("ordering_key", "day", "bucket").orderBy("event_time", "message_id")
    legs = (
        fixes.withColumn("day", TM.utc_date(F.col("event_time")))
        .withColumn("bucket", bucket)
        .withColumn(
            "_leg",
            haversine_km(
                F.lag("LATITUDE").over(inner), F.lag("LONGITUDE").over(inner), F.col("LATITUDE"), F.col("LONGITUDE")
            ),
        )
    )
    buckets = legs.groupBy("ordering_key", "day", "bucket").agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("_leg"), F.lit(0.0)).alias("inner_km"),
        F.min_by(point, order).alias("first"),
        F.max_by(point, order).alias("last"),
    )
    across = Window.partitionBy("ordering_key", "day").orderBy("bucket")
    prev = F.lag("last").over(across)
    edges = buckets.withColumn(
        "edge_km",
        F.coalesce(haversine_km(prev["lat"], prev["lon"], F.col("first.lat"), F.col("first.lon")), F.lit(0.0)),
    )
    return edges.groupBy("ordering_key", "day").agg(
        F.sum("points").alias("points"), (F.sum("inner_km") + F.sum("edge_km")).alias("km")
    )


def job_span(rows: DataFrame) -> DataFrame:
    """When each job started and finished in the stream, with rows, items and devices."""
    return (
        rows.filter(F.col("job_id") != "")
        .groupBy("job_id")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum("QUANTITY").cast("bigint").alias("quantity"),
            F.countDistinct("ordering_key").alias("devices"),
        )
    )
