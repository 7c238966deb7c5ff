"""Random inputs against direct Python statements: UTF-8 repair and invalid
byte counts, and device travel across time-bucket edges."""

import codecs
import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropstream.functions.text import invalid_utf8_bytes
from dropstream.operators import monitoring as M
from dropstream.operators import parse as P

_spans = []


def _record(err):
    _spans.append(err.end - err.start)
    return ("�", err.end)


codecs.register_error("count-and-replace", _record)


def python_decode(data: bytes):
    _spans.clear()
    text = data.decode("utf-8", "count-and-replace")
    return text, sum(_spans)


# Made-up byte strings: valid UTF-8 pieces mixed with stray and truncated bytes.
byte_pieces = st.sampled_from(
    [b"a", b",", b"\xc3\xa9", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\xff", b"\x80", b"\xc3", b"\xe2\x82",
     b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b"\xef\xbf\xbd", b"\xf4\x90\x80\x80", b"\xe0\x80\x80"]
)
payloads = st.lists(st.lists(byte_pieces, max_size=12).map(b"".join), min_size=1, max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads)
def test_decode_and_count_like_python(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, payload binary")
    got = {
        r["i"]: (r["text"], r["n"])
        for r in P.decode_payloads(df).select("i", "text", invalid_utf8_bytes(F.col("payload")).alias("n")).collect()
    }
    for i, b in enumerate(blobs):
        assert got[i] == python_decode(b), b


def haversine(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


fix = st.tuples(
    st.sampled_from(["d1", "d2"]),
    st.integers(min_value=0, max_value=3 * 86400 * 10),
    st.floats(min_value=-40, max_value=-20, allow_nan=False),
    st.floats(min_value=140, max_value=155, allow_nan=False),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fix, min_size=1, max_size=60, unique_by=lambda f: (f[0], f[1])))
def test_travel_matches_a_direct_sum(spark, fixes):
    # Made-up fixes: times in tenths of a second over three days, so some
    # share a minute bucket and some cross bucket and day edges.
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (key, t0 + dt.timedelta(milliseconds=100 * t), f"{key}-{t:09d}", lat, lon) for key, t, lat, lon in fixes
    ]
    schema = "ordering_key string, event_time timestamp, message_id string, LATITUDE double, LONGITUDE double"
    df = spark.createDataFrame(rows, schema)
    got = {(r["ordering_key"], r["day"]): (r["points"], r["km"]) for r in M.device_daily_travel(df).collect()}
    groups = {}
    for key, ts, mid, lat, lon in rows:
        groups.setdefault((key, ts.date()), []).append((ts, mid, lat, lon))
    assert set(got) == set(groups)
    for g, pts in groups.items():
        pts.sort()
        km = sum(haversine(pts[i - 1][2:], pts[i][2:]) for i in range(1, len(pts)))
        assert got[g][0] == len(pts)
        assert math.isclose(got[g][1], km, rel_tol=1e-9, abs_tol=1e-9)
