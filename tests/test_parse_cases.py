"""Parse and typing rules on small hand-built messages, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropstream.functions.text import invalid_utf8_bytes
from dropstream.functions.time import utc_date
from dropstream.operators import parse as P
from dropstream.schema import MESSAGE_SCHEMA

# A made-up 13-position record used as the base of most cases.
BASE = ['"7"', "20240105", '"A"', '"42 "', '"ACME"', "a", "b", "c", "d", "+00000012.", '"9"', "-026.5", "+153.25"]


def rec(**changes):
    toks = list(BASE)
    for k, v in changes.items():
        toks[int(k[1:])] = v
    return ",".join(toks)


CASES = [
    (1, ",".join(BASE), "ok"),
    (2, None, "invalid_payload"),
    (3, "", "invalid_payload"),
    (4, "heartbeat", "invalid_payload"),
    (5, ",,,", "too_few_fields"),
    (6, ",".join(BASE[:12]), "too_few_fields"),
    (7, ",".join(BASE[:12]) + ",,,", "too_few_fields"),
    (8, ",".join(BASE[:12]) + ",,x", "ok"),
    (9, rec(p12='""'), "ok"),
    (10, rec(p1="20240230"), "bad_date"),
    (11, rec(p1="2024-01-05"), "bad_date"),
    (12, rec(p1='"20240229"'), "ok"),
    (13, rec(p1="2024015"), "bad_date"),
    (14, rec(p4='"A""B"'), "ok"),
    (15, rec(p4='"ACME, LTD"'), "bad_quantity"),
    (16, rec(p9="12.5"), "bad_quantity"),
    (17, rec(p9="9223372036854775808"), "bad_quantity"),
    (18, rec(p9=""), "ok"),
    (19, rec(p11="north"), "bad_coordinate"),
    (20, rec(p11="+095.0"), "ok"),
    (21, rec(p0=""), "ok"),
    (22, ",".join(BASE) + ",x\n" + ",".join(BASE), "ok"),
    (23, ",".join(BASE) + "\n", "bad_coordinate"),
    (24, rec(p9="-3.00"), "ok"),
    (25, rec(p1=" 20240105"), "bad_date"),
    (26, rec(p11="1e999"), "bad_coordinate"),
    (27, rec(p11="NaN"), "bad_coordinate"),
    (28, rec(p9="-9223372036854775808"), "ok"),
    (29, rec(p1="00000101"), "bad_date"),
    (30, rec(p1="00010101"), "ok"),
]


@pytest.fixture(scope="module")
def classified(spark):
    t0 = dt.datetime(2024, 1, 5, 12, 0, 0)
    rows = [
        (str(i), t0, t0, "dev", None if text is None else text.encode("utf-8"))
        for i, text, _ in CASES
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return {r["message_id"]: r for r in P.classify_messages(df).collect()}


@pytest.mark.parametrize("case_id,text,status", CASES)
def test_status(classified, case_id, text, status):
    assert classified[str(case_id)]["status"] == status


def test_field_values(spark, classified):
    t0 = dt.datetime(2024, 1, 5, 12, 0, 0)
    rows = [(str(i), t0, t0, "dev", None if x is None else x.encode()) for i, x, _ in CASES]
    typed = P.enforce_schema(P.classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)), keep=("message_id",))
    by_id = {r["message_id"]: r for r in typed.collect()}
    base = by_id["1"]
    assert base["DISTN_DATE"] == dt.date(2024, 1, 5)
    assert base["CLIENT_ID"] == "42 "
    assert base["QUANTITY"] == 12 and base["LATITUDE"] == -26.5 and base["LONGITUDE"] == 153.25
    assert base["ELEVATION"] == 0.0
    assert by_id["9"]["LONGITUDE"] is None
    assert by_id["12"]["DISTN_DATE"] == dt.date(2024, 2, 29)
    assert by_id["14"]["CONTACT_NAME"] == "AB"
    assert by_id["18"]["QUANTITY"] is None
    assert by_id["21"]["job_id"] == ""
    assert by_id["24"]["QUANTITY"] == -3
    assert by_id["28"]["QUANTITY"] == -9223372036854775808
    assert classified["15"]["contact_name"] == "ACME" and classified["15"]["latitude"] == "9"
    assert classified["23"]["longitude"] == "+153.25\n"


def test_full_record(spark):
    # Made up for the test: all 23 positions, with a client id that ends in a space,
    # a signed quantity with a final dot, empty positions and signed coordinates.
    positions = [
        '"55"', "20310714", '"PM"', '"C-9 "', '"Quillfeather Kites"', '"N"', '"w3"', '"r8"', '"0"', "-00000031.",
        '"K77"', "+012.500000000000", "-071.250000000000", '"2 Example Row"', "", "", '"Testford"', '"0000"',
        "+1.50000000000000E+000", "+2.00000000000000E+000", "+0.00000000000000E+000", '"2031-07-13-09.00.00.000000"',
        "+3.00000000000000E-001",
    ]
    assert len(positions) == 23
    received = dt.datetime(2031, 7, 14)
    df = spark.createDataFrame([("m", received, received, None, ",".join(positions).encode())], MESSAGE_SCHEMA)
    (row,) = P.table_rows(df).collect()
    assert row["job_id"] == "55" and row["DISTN_DATE"] == dt.date(2031, 7, 14)
    assert row["CLIENT_ID"] == "C-9 " and row["CONTACT_NAME"] == "Quillfeather Kites"
    assert row["QUANTITY"] == -31 and row["CONTRACT_ID"] == "K77"
    assert row["LATITUDE"] == 12.5 and row["LONGITUDE"] == -71.25
    assert row["ELEVATION"] == 0.0


def test_decode_and_invalid_bytes(spark):
    # Deliberately broken byte strings, made up for the test.
    payloads = [b"a\xffb", b"ok", b"", None, "é�".encode(), b"\xe0\x80x", b"\xf0\x9f\x98"]
    df = spark.createDataFrame([(p,) for p in payloads], "payload binary")
    got = P.decode_payloads(df).select("text", invalid_utf8_bytes(F.col("payload")).alias("n")).collect()
    for p, r in zip(payloads, got):
        if p is None:
            assert r["text"] is None and r["n"] is None
            continue
        assert r["text"] == p.decode("utf-8", "replace")
    assert [r["n"] for r in got] == [1, 0, 0, None, 0, 2, 3]


def test_utc_day_in_other_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Brisbane")
        ts = dt.datetime(2024, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_date(F.col("t")).alias("d")).collect()[0]["d"] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
