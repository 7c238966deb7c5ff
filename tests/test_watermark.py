"""Watermarked per-minute counts: final windows only, late rows dropped."""

import datetime as dt
import time

from pyspark.sql import functions as F
from pyspark.sql import Window

from dropstream.plans.paths import MESSAGES, table_path
from dropstream.sources.messages import read_message_stream, read_messages
from dropstream.streaming import monitors as MON
from dropstream.streaming import results as RES
from tests.compare import data_dir


def exact_counts(msgs):
    return {r["window_start"]: r["messages"] for r in MON.minute_counts(msgs).collect()}


def test_one_batch_emits_every_window_behind_the_watermark(spark, tmp_path):
    msgs = read_messages(spark, table_path(data_dir("sf0.01"), MESSAGES))
    stream = read_message_stream(spark, table_path(data_dir("sf0.01"), MESSAGES))
    q = RES.start(MON.watermarked_minute_counts(stream), str(tmp_path / "out"), str(tmp_path / "ck"), "append")
    RES.run_until_done(q)
    got = {r["window_start"]: r["messages"] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    exact = exact_counts(msgs)
    max_event = msgs.select(F.max(F.coalesce("publish_time", "ingest_time"))).collect()[0][0]
    watermark = max_event - dt.timedelta(minutes=10)
    assert got
    for start, n in got.items():
        assert n == exact[start]
        assert start + dt.timedelta(minutes=1) <= watermark
    assert set(got) == {s for s in exact if s + dt.timedelta(minutes=1) <= watermark}


def test_rows_behind_a_final_window_are_dropped(spark, tmp_path):
    # Made-up receipts in three files, one micro-batch each: rows up to 10:30,
    # then rows at 10:40-10:45 (the 10:05 window becomes final), then a row
    # published at 10:05 that arrives too late, with a row at 10:50.
    src = str(tmp_path / "src")
    schema = "message_id string, publish_time timestamp, ingest_time timestamp, ordering_key string, payload binary"
    base = dt.datetime(2025, 3, 1, 10, 0)

    def at(name, minutes, received=None):
        t = base + dt.timedelta(minutes=minutes)
        return (name, t, base + dt.timedelta(minutes=received) if received else t, "k", b"x")

    files = [
        [at(f"a{i}", i) for i in range(0, 31, 5)],
        [at("b40", 40), at("b45", 45)],
        [at("late", 5.5, received=50), at("c50", 50)],
    ]
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    q = RES.start(MON.watermarked_minute_counts(stream), str(tmp_path / "out"), str(tmp_path / "ck"), "append")
    RES.run_until_done(q)
    got = {r["window_start"]: r["messages"] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    # Each final window is emitted once; the late row is not counted, and
    # windows newer than the last watermark (10:40) are not final yet.
    assert got == {base + dt.timedelta(minutes=m): 1 for m in (0, 5, 10, 15, 20, 25, 30)}
