"""Stream and sink scenarios: windows at their edges, late and repeated
messages, UTC days, missing and existing tables, restarts and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropstream.operators import elevation as E
from dropstream.operators import monitoring as M
from dropstream.operators import parse as P
from dropstream.schema import DAY_ROW_COLUMNS, MESSAGE_SCHEMA, TABLE_SCHEMA
from dropstream.sinks import table as TBL
from dropstream.sources.messages import message_envelope, read_messages
from dropstream.streaming import ingest as ING
from dropstream.streaming.metrics import ParseErrorTotal

UTC = dt.timezone.utc
# A made-up record that parses; {d} is the scheduled date.
RECORD = '"7",{d},"A","42 ","ACME",a,b,c,d,+00000012.,"9",-026.5,+153.25'


def msg(mid, publish, ingest, text, key="dev"):
    return (mid, publish, ingest, key, None if text is None else text.encode())


def frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_minute_window_edges(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)
    rows = [
        msg("a", t, t, "x"),
        msg("b", t + dt.timedelta(seconds=59, microseconds=999999), t, "x"),
        msg("c", t + dt.timedelta(minutes=1), t, "x"),
        msg("d", None, t + dt.timedelta(minutes=5), "x"),
    ]
    got = {r["message_id"]: r for r in M.assign_minute_window(frame(spark, rows)).collect()}
    assert got["a"]["window_start"] == got["b"]["window_start"]
    assert got["c"]["window_start"] == got["a"]["window_end"]
    assert got["d"]["event_time"] == got["d"]["window_start"]
    assert got["d"]["window_end"] - got["d"]["window_start"] == dt.timedelta(minutes=1)
    env = {r["message_id"]: r for r in message_envelope(frame(spark, rows)).collect()}
    assert env["d"]["publish_time"] == env["d"]["ingest_time"]


def test_late_and_repeated_messages_and_utc_day(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Brisbane")
    try:
        pub = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
        rows = [
            msg("late", pub, pub + dt.timedelta(days=1), RECORD.format(d="20240101")),
            msg("twice1", pub, pub, RECORD.format(d="20240101")),
            msg("twice2", pub, pub, RECORD.format(d="20240101")),
            msg("edge", pub, dt.datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC), RECORD.format(d="20240101")),
        ]
        got = P.table_rows(frame(spark, rows), keep=("message_id",)).collect()
        days = {r["message_id"]: r["ingest_date"] for r in got}
        assert days == {
            "late": dt.date(2024, 1, 2),
            "twice1": dt.date(2024, 1, 1),
            "twice2": dt.date(2024, 1, 1),
            "edge": dt.date(2024, 1, 1),
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _messages_file(spark, folder, rows):
    frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_missing_table_then_restart_then_new_checkpoint(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    t = dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC)
    _messages_file(spark, src, [msg("1", t, t, RECORD.format(d="20240101")), msg("2", t, t, "junk")])
    ING.start_ingest(spark, src, table, str(tmp_path / "ck1"), available_now=True).awaitTermination()
    stored = spark.read.parquet(table)
    assert {f.name: f.dataType for f in stored.schema.fields} == {f.name: f.dataType for f in TABLE_SCHEMA.fields}
    assert TBL.read_table(spark, table).count() == 1
    # New input, same checkpoint: only the new file is read.
    _messages_file(spark, src, [msg("3", t, t, RECORD.format(d="20240102"))])
    ING.start_ingest(spark, src, table, str(tmp_path / "ck1"), available_now=True).awaitTermination()
    assert TBL.read_table(spark, table).count() == 2
    # A new checkpoint over the same input appends everything again; earlier rows stay.
    ING.start_ingest(spark, src, table, str(tmp_path / "ck2"), available_now=True).awaitTermination()
    assert TBL.read_table(spark, table).count() == 4


def test_existing_rows_stay(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    earlier = spark.createDataFrame(
        [("old", dt.date(2024, 1, 1), "1 ", "N", 1, "9", -26.0, 153.0, 0.0, dt.date(2024, 1, 1))],
        ", ".join(f"{c} {t}" for c, t in zip(DAY_ROW_COLUMNS, ["string", "date", "string", "string", "bigint", "string", "double", "double", "double", "date"])),
    )
    TBL.write_commit(earlier, table, "earlier-run")
    t = dt.datetime(2024, 1, 2, 1, 0, tzinfo=UTC)
    _messages_file(spark, src, [msg("1", t, t, RECORD.format(d="20240102"))])
    ING.start_ingest(spark, src, table, str(tmp_path / "ck"), available_now=True).awaitTermination()
    assert sorted(r["job_id"] for r in TBL.read_table(spark, table).collect()) == ["7", "old"]


def test_replayed_batch_adds_no_duplicates(spark, tmp_path):
    table, metrics = str(tmp_path / "table"), str(tmp_path / "metrics")
    t = dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC)
    batch = P.classify_messages(frame(spark, [msg("1", t, t, RECORD.format(d="20240101")), msg("2", t, t, ",,,")]))
    write = ING.batch_writer(table, metrics)
    sc = spark.sparkContext
    sc.setLocalProperty("sql.streaming.queryId", "query-under-test")
    try:
        write(batch, 7)
        write(batch, 7)
    finally:
        sc.setLocalProperty("sql.streaming.queryId", None)
    assert TBL.read_table(spark, table).count() == 1
    assert ING.parse_error_total(spark, metrics) == 1


def test_listener_sums_parse_errors(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    t = dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC)
    _messages_file(spark, src, [msg("1", t, t, ",,,"), msg("2", t, t, "a,20240230,b")])
    _messages_file(spark, src, [msg("3", t, t, RECORD.format(d="20240101")), msg("4", t, t, "x,y")])
    listener = ParseErrorTotal()
    spark.streams.addListener(listener)
    try:
        q = ING.start_ingest(spark, src, table, str(tmp_path / "ck"), available_now=True, max_files_per_trigger=1)
        q.awaitTermination()
        import time

        deadline = time.time() + 20
        while listener.total < 3 and time.time() < deadline:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    assert listener.total == 3


def test_lookup_function_rules(spark):
    base = P.table_rows(
        frame(
            spark,
            [
                msg("a", None, dt.datetime(2024, 1, 1, tzinfo=UTC), RECORD.format(d="20240101")),
                msg("b", None, dt.datetime(2024, 1, 1, tzinfo=UTC), RECORD.format(d="20240101").replace("+153.25", '""')),
            ],
        ),
        keep=("message_id",),
    ).withColumn("ELEVATION", F.lit(99.0))

    def service(points):
        return [12.3] * len(points)

    def broken(points):
        raise RuntimeError("made-up service failure")

    got = {r["message_id"]: r["ELEVATION"] for r in E.enrich_with_function(base, service).collect()}
    assert got == {"a": 12.3, "b": 0.0}
    got = {r["message_id"]: r["ELEVATION"] for r in E.enrich_with_function(base, broken).collect()}
    assert got == {"a": 0.0, "b": 0.0}


def test_ingest_accepts_an_envelope_stream(spark, tmp_path):
    from dropstream.sources.messages import read_message_stream

    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    t = dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC)
    _messages_file(spark, src, [msg("1", t, t, RECORD.format(d="20240101"))])
    stream = read_message_stream(spark, src)
    ING.start_ingest(spark, stream, table, str(tmp_path / "ck"), available_now=True).awaitTermination()
    assert TBL.read_table(spark, table).count() == 1


def test_ingest_refuses_to_start_without_its_arguments(spark, tmp_path):
    with pytest.raises(ValueError):
        ING.start_ingest(spark, "", str(tmp_path / "t"), str(tmp_path / "ck"))
    with pytest.raises(ValueError):
        ING.start_ingest(spark, str(tmp_path / "src"), None, str(tmp_path / "ck"))
    with pytest.raises(ValueError):
        ING.start_ingest(spark, str(tmp_path / "src"), str(tmp_path / "t"), "")
