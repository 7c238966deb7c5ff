"""Message sources: the Kafka record mapping and the folder reader."""

import datetime as dt

import pytest

from dropstream.sources.messages import kafka_envelope, read_kafka_stream, stream_location
from dropstream.schema import MESSAGE_SCHEMA


def test_kafka_records_map_to_the_envelope(spark):
    # Made-up broker records in the shape of Spark's Kafka source.
    t = dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(b"hh-1", b"a,b", "loc", 3, 42, t, 0), (None, None, "loc", 0, 7, t, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    out = kafka_envelope(records)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA.fields]
    rows = {r["message_id"]: r for r in out.collect()}
    assert set(rows) == {"loc/3/42", "loc/0/7"}
    assert rows["loc/3/42"]["ordering_key"] == "hh-1" and bytes(rows["loc/3/42"]["payload"]) == b"a,b"
    assert rows["loc/0/7"]["payload"] is None and rows["loc/0/7"]["ingest_time"] is not None


def test_kafka_reader_reports_a_missing_connector(spark):
    with pytest.raises(Exception) as info:
        read_kafka_stream(spark, "localhost:1", "loc")
    assert "kafka" in str(info.value).lower()


def test_stream_location_wraps_the_last_component():
    assert stream_location("/data/in/loc_messages.parquet") == "/data/in/{loc_messages.parquet}"
    assert stream_location("/data/in/subscription/") == "/data/in/{subscription}"
    assert stream_location("/data/in/*.parquet") == "/data/in/*.parquet"
