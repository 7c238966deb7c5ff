"""The message subscription, read as a batch or as an unbounded stream.

Messages arrive as Parquet files in a folder (or any file-based landing zone);
the envelope schema is declared, never inferred. A streaming read records its
position in the query checkpoint, so a restart reads only files not read
before.
"""

from __future__ import annotations

import posixpath
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.functions.time import event_time
from dropstream.schema import MESSAGE_SCHEMA


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of messages with the fixed envelope schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_location(path: str) -> str:
    """A streaming source path that works for a folder and for a single file.

    The last path component is wrapped in a one-name glob, so a file is read
    relative to its parent folder and a folder is read with all files in it.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    if any(c in name for c in "*?[{"):
        return path
    return f"{parent}/{{{name}}}"


def read_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Unbounded read of the message folder with the fixed envelope schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(path))


def message_envelope(messages: DataFrame) -> DataFrame:
    """The fixed envelope: a missing publish time is filled from the receive
    time, so event time is never null. Payload bytes are untouched."""
    return messages.select(
        "message_id",
        event_time(F.col("publish_time"), F.col("ingest_time")).alias("publish_time"),
        "ingest_time",
        "payload",
    )


def with_event_time(messages: DataFrame, name: str = "event_time") -> DataFrame:
    return messages.withColumn(name, event_time(F.col("publish_time"), F.col("ingest_time")))


def kafka_envelope(records: DataFrame) -> DataFrame:
    """Map rows of Spark's Kafka source to the message envelope.

    ``message_id`` is ``topic/partition/offset``, unique per broker record,
    so a redelivery after a consumer restart keeps its id; ``publish_time``
    is the record timestamp; ``ingest_time`` is the micro-batch time (the
    same on replay, so a retried batch lands in the same day); the record key
    is the ordering key and the value the payload, bytes untouched.
    """
    return records.select(
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("publish_time"),
        F.current_timestamp().alias("ingest_time"),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("value").alias("payload"),
    )


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The subscription as a Kafka topic, in the message envelope.

    Needs Spark's Kafka connector on the classpath; extra ``options`` go to
    the reader (for example ``startingOffsets`` or ``maxOffsetsPerTrigger``).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    try:
        return kafka_envelope(reader.load())
    except Exception as exc:
        if "kafka" in str(exc).lower() and ("not find" in str(exc).lower() or "failed to find" in str(exc).lower()):
            raise RuntimeError("Spark's Kafka connector is not on the classpath") from exc
        raise
