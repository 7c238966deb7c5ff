"""Random records against a direct Python statement of the parse rules."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dropstream.operators import parse as P
from dropstream.schema import MESSAGE_SCHEMA

QUANTITY = re.compile(r"[+-]?[0-9]+([.]0*)?")
COORDINATE = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def expected(text):
    """Status and typed quantity of one text, by the documented rules."""
    if text is None or "," not in text:
        return "invalid_payload", None
    tokens = text.rstrip(",").split(",")
    if len(tokens) < 13:
        return "too_few_fields", None
    f = [t.replace('"', "") for t in tokens[:13]]
    d = f[1]
    ok_date = bool(re.fullmatch(r"[0-9]{8}", d, re.ASCII))
    if ok_date:
        try:
            dt.date(int(d[:4]), int(d[4:6]), int(d[6:]))
        except ValueError:
            ok_date = False
        ok_date = ok_date and int(d[:4]) >= 1
    if not ok_date:
        return "bad_date", None
    q = f[9]
    qv = None
    if q != "":
        if not QUANTITY.fullmatch(q):
            return "bad_quantity", None
        qv = int(re.match(r"[+-]?[0-9]+", q).group(0))
        if not -(2**63) <= qv < 2**63:
            return "bad_quantity", None
    for c in (f[11], f[12]):
        if c != "" and (not COORDINATE.fullmatch(c) or not math.isfinite(float(c))):
            return "bad_coordinate", None
    return "ok", qv


pieces = st.sampled_from(
    ['"7"', "20240105", "20240230", "2024015", '"20240229"', "x", "", '""', ",", '"A,B"', "+00000012.",
     "12.5", "-3.00", "99999999999999999999", "+153.25", ".5", "5.", "1e999", "north", "\n", " ", "é", '"']
)
# A made-up record whose date, name, quantity and coordinates vary.
BASE = ['"7"', "20240105", '"A"', '"42 "', '"ACME"', "a", "b", "c", "d", "+00000012.", '"9"', "-026.5", "+153.25"]
dates = st.sampled_from(["20240105", "20240230", '"20240229"', "2024015", " 20240105", "00000101", "20241301", ""])
names = st.sampled_from(['"ACME"', '"A, B"', '"A""B"', "", "é"])
quantities = st.sampled_from(["+00000012.", "12.5", "-3.00", "", '""', "9223372036854775807", "9223372036854775808",
                              "-9223372036854775808", "+0.", "abc", "1 2"])
coordinates = st.sampled_from(["+153.25", "-026.5", ".5", "5.", "1e5", "1e999", "NaN", "north", "", '""', "+095.0",
                               "1.5\n", "-"])
tails = st.sampled_from(["", ",", ",,,", ',"x",y', "\n", ',"1 TEST ST",,,"T","4000"'])
structured = st.builds(
    lambda d, n, q, la, lo, tail: ",".join(BASE[:1] + [d] + BASE[2:4] + [n] + BASE[5:9] + [q, BASE[10], la, lo]) + tail,
    dates, names, quantities, coordinates, coordinates, tails,
)
records = st.one_of(
    st.none(),
    structured,
    structured,
    st.lists(pieces, min_size=0, max_size=20).map(lambda xs: ",".join(xs)),
    st.lists(pieces, min_size=0, max_size=30).map(lambda xs: "".join(xs)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=40))
def test_random_records_follow_the_rules(spark, texts):
    t0 = dt.datetime(2024, 1, 5)
    rows = [(str(i), t0, t0, None, None if x is None else x.encode("utf-8")) for i, x in enumerate(texts)]
    got = {
        r["message_id"]: (r["status"], r[P.QUANTITY_VALUE])
        for r in P.classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
        .select("message_id", "status", P.QUANTITY_VALUE)
        .collect()
    }
    for i, text in enumerate(texts):
        status, quantity = expected(text)
        assert got[str(i)][0] == status, (text, got[str(i)])
        if status == "ok":
            assert got[str(i)][1] == quantity, (text, got[str(i)])
