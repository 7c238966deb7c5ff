"""Streaming runs over several micro-batches equal the batch results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dropstream.operators import parse as P
from dropstream.plans.paths import MESSAGES, table_path
from dropstream.sinks import table as TBL
from dropstream.sources.messages import read_messages
from dropstream.streaming import ingest as ING
from dropstream.streaming import monitors as MON
from dropstream.streaming import results as RES
from tests.compare import data_dir, normalize


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def split_messages(spark, folder, parts=3):
    """Land the small message table as several files, in ingest order, so a
    stream with one file per trigger runs several micro-batches."""
    msgs = read_messages(spark, table_path(data_dir("sf0.001"), MESSAGES))
    ordered = msgs.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingest_time", "message_id")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return msgs


def test_ingest_stream_equals_batch_and_counts_parse_errors(spark, work):
    src, table, ck = f"{work}/src", f"{work}/table", f"{work}/ck"
    msgs = split_messages(spark, src)
    q = ING.start_ingest(spark, src, table, ck, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    got = TBL.read_table(spark, table)
    expected = P.table_rows(msgs)
    assert normalize(got.collect()) == normalize(expected.collect())
    batch_errors = msgs.transform(P.classify_messages).filter(F.col("status").isin("too_few_fields", "bad_date")).count()
    assert ING.parse_error_total(spark, f"{ck}/parse_metrics") == batch_errors
    assert ING.batch_metrics(spark, f"{ck}/parse_metrics").count() >= 3


def test_restart_reads_only_new_files_and_replay_adds_nothing(spark, work):
    src, table, ck = f"{work}/src", f"{work}/table", f"{work}/ck"
    msgs = split_messages(spark, src, parts=2)
    q = ING.start_ingest(spark, src, table, ck, available_now=True)
    q.awaitTermination()
    first = TBL.read_table(spark, table).count()
    q = ING.start_ingest(spark, src, table, ck, available_now=True)
    q.awaitTermination()
    assert TBL.read_table(spark, table).count() == first
    assert first == P.table_rows(msgs).count()


def test_bad_only_batch_leaves_table_unchanged(spark, work):
    src, table, ck = f"{work}/src", f"{work}/table", f"{work}/ck"
    t = dt.datetime(2025, 3, 1, 1, 0, 0)
    # Made-up junk payloads: nothing in them parses.
    bad = spark.createDataFrame(
        [("1", t, t, "k", b"heartbeat"), ("2", t, t, "k", b",,,"), ("3", t, t, None, None)],
        "message_id string, publish_time timestamp, ingest_time timestamp, ordering_key string, payload binary",
    )
    bad.write.parquet(src)
    q = ING.start_ingest(spark, src, table, ck, available_now=True)
    q.awaitTermination()
    assert TBL.read_table(spark, table).count() == 0
    assert ING.parse_error_total(spark, f"{ck}/parse_metrics") == 1


def test_dedup_ingest_across_batches(spark, work):
    src, table, ck = f"{work}/src", f"{work}/table", f"{work}/ck"
    msgs = split_messages(spark, src)
    q = ING.start_ingest(spark, src, table, ck, available_now=True, max_files_per_trigger=1, once_per_message=True)
    q.awaitTermination()
    got = TBL.read_table(spark, table)
    from dropstream.operators.monitoring import first_receipts
    expected = P.table_rows(first_receipts(msgs))
    assert normalize(got.collect()) == normalize(expected.collect())


def test_update_mode_monitor_over_batches(spark, work):
    src = f"{work}/src"
    msgs = split_messages(spark, src)
    from dropstream.sources.messages import read_message_stream
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    agg = MON.minute_counts(stream)
    RES.run_until_done(RES.start(agg, f"{work}/out", f"{work}/ck"))
    got = RES.latest_by_key(spark, f"{work}/out", ["window_start"])
    expected = MON.minute_counts(msgs)
    assert normalize(got.collect()) == normalize(expected.select(*got.columns).collect())
    assert sum(r["messages"] for r in got.collect()) == msgs.count()


def test_enriched_stream_equals_enriched_batch(spark, work):
    from dropstream.operators import elevation as E
    from dropstream.plans.paths import GRID
    from dropstream.sources.tables import read_grid

    src, table, ck = f"{work}/src", f"{work}/table", f"{work}/ck"
    msgs = split_messages(spark, src)
    grid = read_grid(spark, table_path(data_dir("sf0.001"), GRID))
    q = ING.start_ingest(spark, src, table, ck, grid=grid, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    got = TBL.read_table(spark, table)
    expected = E.enrich(P.table_rows(msgs), E.lookup_side(grid))
    assert normalize(got.collect()) == normalize(expected.collect())
    assert got.filter(F.col("ELEVATION") > 0).count() > 0


def test_last_position_ignores_an_older_late_fix(spark, work):
    import datetime as dt

    from dropstream.sources.messages import read_message_stream

    # Made-up fixes for one device: the newer one arrives first, the older one late.
    rec = '"7",20240105,"A","42 ","ACME",a,b,c,d,+00000012.,"9",{lat},+153.25'
    t = dt.datetime(2024, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    schema = "message_id string, publish_time timestamp, ingest_time timestamp, ordering_key string, payload binary"
    src = f"{work}/src"
    first = [("m2", t + dt.timedelta(minutes=10), t + dt.timedelta(minutes=10), "d", rec.format(lat="-026.5").encode())]
    late = [("m1", t, t + dt.timedelta(minutes=20), "d", rec.format(lat="-027.5").encode())]
    import time

    for rows in (first, late):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    RES.run_until_done(RES.start(MON.last_positions(stream), f"{work}/out", f"{work}/ck"))
    got = RES.latest_by_key(spark, f"{work}/out", ["ordering_key"]).collect()
    assert len(got) == 1 and got[0]["message_id"] == "m2" and got[0]["LATITUDE"] == -26.5


def test_last_position_tie_rules(spark):
    import datetime as dt

    # Made-up fixes that tie on time: the larger message id wins, and for one id
    # received twice at the same instant, the smaller payload wins.
    rec = '"7",20240105,"A","42 ","ACME",a,b,c,d,+00000012.,"9",{lat},+153.25'
    t = dt.datetime(2024, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    schema = "message_id string, publish_time timestamp, ingest_time timestamp, ordering_key string, payload binary"
    rows = [
        ("m1", t, t, "a", rec.format(lat="-026.5").encode()),
        ("m2", t, t, "a", rec.format(lat="-027.5").encode()),
        ("m3", t, t, "b", rec.format(lat="-029.5").encode()),
        ("m3", t, t, "b", rec.format(lat="-028.5").encode()),
    ]
    got = {r["ordering_key"]: r for r in MON.last_positions(spark.createDataFrame(rows, schema)).collect()}
    assert got["a"]["message_id"] == "m2" and got["a"]["LATITUDE"] == -27.5
    assert got["b"]["LATITUDE"] == -28.5


def test_client_totals_over_batches_equal_batch(spark, work):
    from dropstream.sources.messages import read_message_stream

    src = f"{work}/src"
    msgs = split_messages(spark, src)
    for name, builder, keys in (
        ("totals", MON.client_totals, ["client"]),
        ("minutes", MON.client_minute_quantity, ["window_start", "client"]),
    ):
        stream = read_message_stream(spark, src, max_files_per_trigger=1)
        RES.run_until_done(RES.start(builder(stream), f"{work}/{name}", f"{work}/ck-{name}"))
        got = RES.latest_by_key(spark, f"{work}/{name}", keys)
        expected = builder(msgs).select(*got.columns)
        assert normalize(got.collect()) == normalize(expected.collect())


def test_first_receipts_and_sessions_over_batches_equal_batch(spark, work):
    from dropstream.sources.messages import read_message_stream

    src = f"{work}/src"
    msgs = split_messages(spark, src)
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    RES.run_until_done(RES.start(MON.first_receipt_per_id(stream), f"{work}/first", f"{work}/ck1"))
    got = RES.latest_by_key(spark, f"{work}/first", ["message_id"])
    expected = MON.first_receipt_per_id(msgs).select(*got.columns)
    assert normalize(got.collect()) == normalize(expected.collect())

    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    RES.run_until_done(RES.start(MON.device_sessions(stream), f"{work}/sessions", f"{work}/ck2", "complete"))
    got = RES.latest_snapshot(spark, f"{work}/sessions")
    expected = MON.device_sessions(msgs).select(*got.columns)
    assert normalize(got.collect()) == normalize(expected.collect())


def test_sliding_windows_and_device_estimates_over_batches(spark, work):
    from dropstream.sources.messages import read_message_stream

    src = f"{work}/src"
    msgs = split_messages(spark, src)
    for name, builder, keys in (
        ("sliding", MON.sliding_counts, ["window_start"]),
        ("devices", MON.devices_per_hour, ["hour_start"]),
        ("health", MON.minute_health, ["window_start"]),
    ):
        stream = read_message_stream(spark, src, max_files_per_trigger=1)
        RES.run_until_done(RES.start(builder(stream), f"{work}/{name}", f"{work}/ck-{name}"))
        got = RES.latest_by_key(spark, f"{work}/{name}", keys)
        expected = builder(msgs).select(*got.columns)
        assert normalize(got.collect()) == normalize(expected.collect())


def test_a_read_touches_the_folded_table_and_recent_batches(spark, work, monkeypatch):
    monkeypatch.setattr(RES, "FOLD_EVERY", 3)
    msgs = split_messages(spark, f"{work}/src", parts=8)
    from dropstream.sources.messages import read_message_stream

    positions = MON.last_positions(read_message_stream(spark, f"{work}/src", max_files_per_trigger=1))
    RES.run_until_done(RES.start(positions, f"{work}/out", f"{work}/ck", keys=["ordering_key"]))
    got = RES.latest_by_key(spark, f"{work}/out", ["ordering_key"])
    assert normalize(got.collect()) == normalize(MON.last_positions(msgs).select(*got.columns).collect())
    read = {f.split("/out/")[1].rsplit("/", 1)[0] for f in got.inputFiles()}
    assert read == {"folded/batch_id=5", "batch_id=6", "batch_id=7"}
