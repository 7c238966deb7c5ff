"""Jobs that read the subscription as a stream.

Each runs its Structured Streaming query over the message folder with an
available-now trigger (the same plan a continuous deployment runs every
minute), into a replay-safe result folder under the session's checkpoint
directory, and returns the result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropstream.config import run_dir
from dropstream.plans.paths import GRID, MESSAGES, table_path
from dropstream.sinks import fs
from dropstream.sinks import table as TBL
from dropstream.sources.messages import message_envelope, read_message_stream
from dropstream.sources.tables import read_grid
from dropstream.streaming import ingest as ING
from dropstream.streaming import monitors as MON
from dropstream.streaming import results as RES


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, table_path(data_dir, MESSAGES))


def _run_update(spark: SparkSession, name: str, agg: DataFrame, keys) -> DataFrame:
    d = run_dir(spark, name)
    RES.run_until_done(RES.start(agg, f"{d}/result", f"{d}/checkpoint", "update", keys=keys))
    return RES.latest_by_key(spark, f"{d}/result", keys, schema=agg.schema)


def _run_complete(spark: SparkSession, name: str, agg: DataFrame) -> DataFrame:
    d = run_dir(spark, name)
    RES.run_until_done(RES.start(agg, f"{d}/result", f"{d}/checkpoint", "complete"))
    return RES.latest_snapshot(spark, f"{d}/result", schema=agg.schema)


def _run_append(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    d = run_dir(spark, name)
    RES.run_until_done(RES.start(df, f"{d}/result", f"{d}/checkpoint", "append"))
    if not fs.has_data_files(spark, f"{d}/result"):
        return spark.createDataFrame([], df.schema)
    return spark.read.schema(df.schema).parquet(f"{d}/result").select(*df.columns)


def read_message_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscription read as a stream into the fixed envelope."""
    return _run_append(spark, "read_message_stream", message_envelope(_stream(spark, data_dir)))


def messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per one-minute event-time window, late rows included."""
    return _run_update(spark, "messages_per_minute", MON.minute_counts(_stream(spark, data_dir)), ["window_start"])


def minute_window_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: messages, invalid, parse errors, typing rejects, ok rows."""
    return _run_update(spark, "minute_window_health", MON.minute_health(_stream(spark, data_dir)), ["window_start"])


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows and quantity per five-minute window sliding every minute."""
    return _run_update(spark, "sliding_window_counts", MON.sliding_counts(_stream(spark, data_dir)), ["window_start"])


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per device, split by 30 minutes of silence."""
    return _run_complete(spark, "device_sessions", MON.device_sessions(_stream(spark, data_dir)))


def watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts finalised by a ten-minute watermark."""
    return _run_append(spark, "watermarked_window_counts", MON.watermarked_minute_counts(_stream(spark, data_dir)))


def stream_dedup_first_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message id: first receipt, publish time and number of receipts."""
    return _run_update(
        spark, "stream_dedup_first_receipt", MON.first_receipt_per_id(_stream(spark, data_dir)), ["message_id"]
    )


def running_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously updated rows, items and last receipt per client."""
    return _run_update(spark, "running_client_totals", MON.client_totals(_stream(spark, data_dir)), ["client"])


def device_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-position table: each device's latest fix, upserted per batch."""
    return _run_update(spark, "device_last_position", MON.last_positions(_stream(spark, data_dir)), ["ordering_key"])


def client_minute_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-client, per-minute rows and items."""
    return _run_update(
        spark,
        "client_minute_quantity",
        MON.client_minute_quantity(_stream(spark, data_dir)),
        ["window_start", "client"],
    )


def approx_distinct_devices_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active devices per hour of event time."""
    return _run_update(
        spark, "approx_distinct_devices_per_hour", MON.devices_per_hour(_stream(spark, data_dir)), ["hour_start"]
    )


def ingest_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest with redeliveries removed: the rows it appends to a new table."""
    d = run_dir(spark, "ingest_dedup_redeliveries")
    q = ING.start_ingest(
        spark, table_path(data_dir, MESSAGES), f"{d}/table", f"{d}/checkpoint", available_now=True, once_per_message=True
    )
    RES.run_until_done(q)
    return TBL.read_table(spark, f"{d}/table")


def ingest_once_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest with every option on: each message id is a table row with elevation, or
    set aside with its status and payload."""
    d = run_dir(spark, "ingest_once_with_quarantine")
    q = ING.start_ingest(
        spark, table_path(data_dir, MESSAGES), f"{d}/table", f"{d}/checkpoint", grid=read_grid(spark, table_path(data_dir, GRID)),
        available_now=True, quarantine=f"{d}/quarantine", once_per_message=True,
    )
    RES.run_until_done(q)
    return ING.outcomes(spark, f"{d}/table", f"{d}/quarantine")
