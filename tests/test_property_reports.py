"""Random groups against direct Python statements: exact percentiles and top-k ties."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dropstream.operators import reports as R
from dropstream.schema import DAY_ROW_SCHEMA

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", " a ", "hot"]), st.one_of(st.none(), st.integers(-5, 20))),
    min_size=1,
    max_size=80,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_nearest_rank_percentiles(spark, pairs):
    # Made-up (group, value) pairs with repeats, nulls and one busy group.
    df = spark.createDataFrame(pairs, "g string, v long")
    got = {r["g"]: r for r in R.nearest_rank_percentiles(df, "g", "v").collect()}
    groups = {}
    for g, v in pairs:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        vs.sort()
        assert got[g]["n"] == len(vs)
        for p in (50, 90, 99):
            assert got[g][f"p{p}"] == vs[math.ceil(p * len(vs) / 100) - 1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["1", "2 ", " 2", "3", "B", "b", "é"]), st.one_of(st.none(), st.integers(0, 5))),
        min_size=1,
        max_size=40,
    )
)
def test_top_clients_with_ties(spark, pairs):
    # Made-up table rows: client ids with stray spaces and quantities that tie.
    day = dt.date(2025, 3, 1)
    rows = [("j", day, c, "N", q, "9", 1.0, 2.0, 0.0, day) for c, q in pairs]
    got = R.top_clients_by_quantity(spark.createDataFrame(rows, DAY_ROW_SCHEMA), k=3).collect()
    totals = {}
    for c, q in pairs:
        key = c.strip(" ")
        qty, n = totals.get(key, (0, 0))
        totals[key] = (qty + (q or 0), n + 1)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1][0], kv[0].encode()))[:3]
    assert [(r["rank"], r["client"], r["quantity"], r["row_count"]) for r in got] == [
        (i + 1, c, q, n) for i, (c, (q, n)) in enumerate(ranked)
    ]
