"""Monitoring and delivery reports over the received messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.config import run_dir
from dropstream.functions.time import utc_date
from dropstream.operators import crossings as CR
from dropstream.operators import drop_points as DP
from dropstream.operators import monitoring as M
from dropstream.operators import parse as P
from dropstream.plans.paths import BACKLOG, MESSAGES, table_path
from dropstream.sinks import merge as MERGE
from dropstream.sinks import table as TBL
from dropstream.sources.messages import read_messages


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, MESSAGES))


def assign_minute_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its event time and one-minute tumbling window."""
    return M.assign_minute_window(_messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received after their publish minute had closed."""
    return M.late_arrivals(_messages(spark, data_dir))


def lateness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay buckets per UTC ingest day."""
    return M.lateness_histogram(_messages(spark, data_dir))


def ingest_throughput_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes, null payloads and worst delay per ingest hour, backlog included."""
    both = _messages(spark, data_dir).unionByName(read_messages(spark, table_path(data_dir, BACKLOG)))
    return M.ingest_throughput_per_hour(both)


def top_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest devices of each day."""
    return M.top_devices_per_day(_messages(spark, data_dir))


def parse_errors_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and parse outcomes per publishing device."""
    return M.parse_errors_per_device(P.classify_messages(_messages(spark, data_dir)))


def parse_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC ingest day and parse status."""
    return M.parse_status_counts(P.classify_messages(_messages(spark, data_dir)))


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that does not become a row, written to a quarantine
    folder partitioned by UTC ingest day and read back."""
    rejected = M.rejected_messages(P.classify_messages(_messages(spark, data_dir)))
    out = f"{run_dir(spark, 'quarantine')}/quarantine"
    rejected.withColumn("ingest_date", utc_date(F.col("ingest_time"))).write.mode("append").partitionBy(
        "ingest_date"
    ).parquet(out)
    back = spark.read.schema(
        "message_id string, publish_time timestamp, ingest_time timestamp, status string, payload binary, "
        "ingest_date date"
    ).parquet(out)
    return back.select("message_id", "publish_time", "ingest_time", "status", "payload")


def invalid_utf8_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload is not well-formed UTF-8, with the bad byte count."""
    return M.invalid_utf8_messages(_messages(spark, data_dir))


def late_rows_by_day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows landing in a later ingest day than their publish day."""
    rows = P.table_rows(_messages(spark, data_dir), keep=("publish_time",))
    return M.late_rows_by_day_partition(rows)


def suspect_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose drop point is missing, out of range or at zero."""
    rows = P.enforce_schema(P.classify_messages(_messages(spark, data_dir)), keep=("message_id",))
    return M.suspect_coordinates(rows)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once, with first and last receipt."""
    return M.redelivered_messages(_messages(spark, data_dir))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical payloads sent under different message ids."""
    return M.duplicate_payloads(_messages(spark, data_dir))


def _typed_with_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = P.classify_messages(_messages(spark, data_dir))
    rows = P.enforce_schema(classified, keep=("message_id", "publish_time", "ingest_time", "ordering_key", "payload"))
    return rows.withColumn("event_time", M.event_time_col())


def device_daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres each device travels per UTC day."""
    rows = _typed_with_envelope(spark, data_dir).filter(
        F.col("ordering_key").isNotNull() & F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    )
    fixes = rows.select(
        # The payload only breaks ties between receipts, for which its hash will do.
        "message_id", "ingest_time", F.xxhash64("payload").alias("payload"), "ordering_key", "event_time",
        "LATITUDE", "LONGITUDE",
    )
    firsts = M.first_receipts(fixes)
    return M.device_daily_travel(firsts)


def job_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time, rows, items and devices of each job."""
    return M.job_span(_typed_with_envelope(spark, data_dir))


def drop_point_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address book of drop points: newest position, deliveries and clients of each."""
    return DP.drop_point_register(_messages(spark, data_dir))


def crews_crossing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of devices within a kilometre and half an hour of each other, to merge or part their walks."""
    return CR.crews_crossing_paths(M.with_usable_position(_typed_with_envelope(spark, data_dir)).filter("ordering_key IS NOT NULL"))


def recover_quoted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with commas inside quotes, replayed into a new table and read back."""
    table = f"{run_dir(spark, 'recover_quoted_records')}/table"
    MERGE.replay_rejected(spark, _messages(spark, data_dir), table, "first")
    return TBL.read_table(spark, table, with_message=True)
