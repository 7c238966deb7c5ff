"""Approximate jobs against exact brute-force answers; elevation value rules."""

import math

import pytest
from pyspark.sql import functions as F

from dropstream.functions.elevation import positive_elevation
from dropstream.operators import elevation as E
from dropstream.plans import streams, table_reports
from dropstream.plans.paths import MESSAGES, TABLE_ROWS, table_path
from dropstream.schema import GRID_SCHEMA
from dropstream.sources.messages import read_messages
from dropstream.sinks import table as TBL
from tests.compare import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _client_values(spark, folder):
    t = TBL.read_table(spark, table_path(folder, TABLE_ROWS)).filter(F.col("QUANTITY").isNotNull())
    out = {}
    for r in t.select(F.trim("CLIENT_ID", F.lit(" ")).alias("c"), "QUANTITY").collect():
        out.setdefault(r["c"], []).append(r["QUANTITY"])
    return out


def test_approx_quantiles_within_rank_tolerance(spark, folder):
    values = _client_values(spark, folder)
    got = table_reports.approx_quantity_quantiles(spark, folder).collect()
    assert {r["client"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["client"]])
        n = len(vs)
        assert r["n"] == n
        for p in (50, 90, 99):
            v = r[f"p{p}"]
            k = math.ceil(p * n / 100)
            assert v in vs
            assert sum(1 for x in vs if x < v) <= k - 1 + 0.01 * n
            assert sum(1 for x in vs if x <= v) >= k - 0.01 * n


def test_exact_percentiles_brute_force(spark, folder):
    values = _client_values(spark, folder)
    for r in table_reports.quantity_percentiles_by_client(spark, folder).collect():
        vs = sorted(values[r["client"]])
        for p in (50, 90, 99):
            assert r[f"p{p}"] == vs[math.ceil(p * len(vs) / 100) - 1]


def test_distinct_job_estimate(spark, folder):
    t = TBL.read_table(spark, table_path(folder, TABLE_ROWS))
    exact = {r["DISTN_DATE"]: r["n"] for r in t.groupBy("DISTN_DATE").agg(
        F.countDistinct(F.when(F.col("job_id") != "", F.col("job_id"))).alias("n")).collect()}
    got = {r["DISTN_DATE"]: r["jobs_estimate"] for r in table_reports.approx_distinct_jobs_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_heavy_hitters(spark, folder):
    t = TBL.read_table(spark, table_path(folder, TABLE_ROWS))
    n = t.count()
    exact = {r["c"]: r["k"] for r in t.groupBy(F.trim("CLIENT_ID", F.lit(" ")).alias("c")).agg(F.count(F.lit(1)).alias("k")).collect()}
    got = {r["client"]: r["rows_estimate"] for r in table_reports.heavy_hitter_clients(spark, folder).collect()}
    for c, k in exact.items():
        if k >= 0.02 * n:
            assert c in got
        if k < 0.015 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.005 * n


def test_devices_per_hour_estimate(spark, folder):
    m = read_messages(spark, table_path(folder, MESSAGES)).filter(F.col("ordering_key").isNotNull())
    et = F.coalesce("publish_time", "ingest_time")
    hour = F.timestamp_micros(F.unix_micros(et) - F.pmod(F.unix_micros(et), F.lit(3600000000)))
    exact = {r["h"]: r["n"] for r in m.groupBy(hour.alias("h")).agg(F.countDistinct("ordering_key").alias("n")).collect()}
    got = {r["hour_start"]: r["devices_estimate"] for r in streams.approx_distinct_devices_per_hour(spark, folder).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= (1 if n < 20 else 0.05 * n)


def test_positive_elevation_rule(spark):
    vals = [(12.3,), (0.0,), (-28.0,), (float("nan"),), (None,), (1e-3,)]
    df = spark.createDataFrame(vals, "e double")
    got = [r[0] for r in df.select(positive_elevation(F.col("e"))).collect()]
    assert got == [12.3, 0.0, 0.0, 0.0, 0.0, 0.001]


def test_duplicate_cell_is_rejected(spark):
    # A made-up grid with two rows for one cell.
    grid = spark.createDataFrame([(1, 1, 1, 5.0), (2, 1, 1, 6.0)], GRID_SCHEMA)
    with pytest.raises(E.DuplicateCellError):
        E.lookup_side(grid)
