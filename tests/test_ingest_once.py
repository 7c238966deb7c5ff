"""Each message id counts once: across batches in any order, restarts and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropstream.operators.elevation import DuplicateCellError
from dropstream.schema import DAY_ROW_SCHEMA, GRID_SCHEMA, MESSAGE_SCHEMA
from dropstream.sinks import quarantine as Q
from dropstream.sinks import table as TBL
from dropstream.streaming import ingest as ING

GOOD = '"{job}","20250301","A","77 ","Made Up",,,,,+00000005.,"9",-26.55,153.25,"1 Invented St"'


def at(day, second=0):
    return dt.datetime(2025, 3, day, 10, 0, second)


def message(message_id, time, payload):
    """A made-up message of one device."""
    return (message_id, at(1), time, "hh-1", payload.encode() if payload is not None else None)


#: Made-up receipts by micro-batch. Ids 2, 3 and 5 come again earlier or with another payload.
BATCHES = [
    [message("1", at(1, 5), GOOD.format(job="a")), message("2", at(2, 5), GOOD.format(job="b")), message("5", at(2, 9), "heartbeat")],
    [message("2", at(1, 3), GOOD.format(job="b")), message("3", at(2, 7), "too,short"), message("1", at(3), GOOD.format(job="late"))],
    [message("3", at(2, 6), GOOD.format(job="c")), message("4", at(3), None), message("5", at(2, 8), "PING"), message("5", at(2, 8), "PING")],
]
EXPECTED = [
    ("1", dt.date(2025, 3, 1), "ok", "a", None), ("2", dt.date(2025, 3, 1), "ok", "b", None), ("3", dt.date(2025, 3, 2), "ok", "c", None),
    ("4", dt.date(2025, 3, 3), "invalid_payload", None, None), ("5", dt.date(2025, 3, 2), "invalid_payload", None, b"PING"),
]


def run(spark, work, batch=None):
    if batch is not None:
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/src")
    grid = spark.createDataFrame([(1, -266, 1532, 12.3)], GRID_SCHEMA)  # a made-up cell under all drops
    ING.start_ingest(
        spark, f"{work}/src", f"{work}/table", f"{work}/ck", grid=grid, available_now=True, quarantine=f"{work}/set-aside",
        once_per_message=True,
    ).awaitTermination()


def outcomes(spark, work):
    found = ING.outcomes(spark, f"{work}/table", f"{work}/set-aside")
    return sorted((r["message_id"], r["ingest_date"], r["status"], r["job_id"], r["rejected_payload"]) for r in found.collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_the_cut_into_batches_and_their_order_do_not_matter(spark, tmp_path, order):
    for i in order:
        run(spark, tmp_path, BATCHES[i])  # each run also restarts from the checkpoint
    assert outcomes(spark, tmp_path) == EXPECTED
    run(spark, tmp_path)
    assert outcomes(spark, tmp_path) == EXPECTED
    assert {r["ELEVATION"] for r in TBL.read_table(spark, f"{tmp_path}/table").collect()} == {12.3}


def test_one_batch_and_parse_errors(spark, tmp_path):
    run(spark, tmp_path, [m for batch in BATCHES for m in batch] + [message("6", at(4), "a,b,c")] * 2)
    assert outcomes(spark, tmp_path) == [*EXPECTED, ("6", dt.date(2025, 3, 4), "too_few_fields", None, b"a,b,c")]
    assert ING.parse_error_total(spark, f"{tmp_path}/ck/parse_metrics") == 1


def test_a_batch_lost_between_its_sinks_is_replayed_whole(spark, tmp_path, monkeypatch):
    run(spark, tmp_path, BATCHES[0])
    real = Q.write_rejected

    def lost(*args):
        real(*args)
        raise RuntimeError("made-up loss of the driver")

    monkeypatch.setattr(Q, "write_rejected", lost)
    with pytest.raises(Exception, match="made-up loss"):
        run(spark, tmp_path, BATCHES[1])
    monkeypatch.undo()
    run(spark, tmp_path, BATCHES[2])
    assert outcomes(spark, tmp_path) == EXPECTED


def test_earlier_rows_stay_and_a_doubled_grid_is_refused(spark, tmp_path):
    row = ("old", dt.date(2025, 2, 1), "1 ", "N", 5, "9", 1.0, 2.0, 0.0, dt.date(2025, 3, 2))
    TBL.write_commit(spark.createDataFrame([row], DAY_ROW_SCHEMA), f"{tmp_path}/table", "earlier")
    for batch in BATCHES:
        run(spark, tmp_path, batch)
    assert TBL.read_table(spark, f"{tmp_path}/table").filter(F.col("job_id") == "old").count() == 1
    assert outcomes(spark, tmp_path) == EXPECTED
    doubled = spark.createDataFrame([(1, 0, 0, 1.0), (1, 0, 0, 2.0)], GRID_SCHEMA)
    with pytest.raises(DuplicateCellError):
        ING.start_ingest(spark, f"{tmp_path}/src", f"{tmp_path}/table", f"{tmp_path}/ck2", grid=doubled, once_per_message=True)
