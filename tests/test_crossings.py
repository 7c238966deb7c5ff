"""Crews crossing paths, against a comparison of all fixes with each other."""

import datetime as dt
import math
import random

import pytest

from dropstream.operators.crossings import crews_crossing_paths

SCHEMA = "ordering_key string, message_id string, event_time timestamp, LATITUDE double, LONGITUDE double"
START = dt.datetime(2025, 3, 1, 23, 0, tzinfo=dt.timezone.utc)


def km(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def by_hand(fixes):
    met = {}
    for a in fixes:
        for b in fixes:
            if a[0] < b[0] and abs(a[2] - b[2]) <= dt.timedelta(minutes=30) and km(a, b) <= 1:
                messages, nearest = met.get((a[0], b[0]), (set(), math.inf))
                met[a[0], b[0]] = messages | {(a[1], b[1])}, min(nearest, km(a, b))
    return {pair: (len(messages), pytest.approx(nearest, abs=1e-6)) for pair, (messages, nearest) in met.items()}


@pytest.mark.parametrize("at_once", [3, 2000])
def test_equals_comparing_all_fixes(spark, at_once):
    """Made-up fixes around a town, a pole and the 180th meridian, over midnight."""
    pick = random.Random(4)
    fixes = []
    for i in range(400):
        lat, lon = pick.choice([(-37.8, 144.9), (89.999, pick.uniform(-180, 180)), (10.0, pick.choice([-180.0, 179.999]))])
        at = START + dt.timedelta(seconds=pick.randint(0, 7200))
        lat, lon = min(90.0, lat + pick.uniform(0, 0.02)), min(180.0, lon + pick.uniform(0, 0.02))
        # Some messages have several fixes.
        fixes.append((f"d{pick.randint(0, 5)}", f"m{pick.randint(0, 300)}", at, lat, lon))
    found = crews_crossing_paths(spark.createDataFrame([*fixes, *fixes[:50]], SCHEMA), at_once=at_once).collect()
    assert len(found) > 5
    assert {(r["device_a"], r["device_b"]): (r["meetings"], r["nearest_km"]) for r in found} == by_hand(fixes)
    assert len(found) == len({(r["device_a"], r["device_b"]) for r in found})


def test_fixes_meet_where_the_sides_of_the_earth_join(spark):
    """Made-up fixes around places as far out on two or three axes; those without a position or device meet nobody."""
    pick = random.Random(7)
    corner = math.degrees(math.atan(math.sqrt(0.5)))
    fixes = []
    for i in range(300):
        lat, lon = pick.choice([(0.0, 45.0), (45.0, 0.0), (-45.0, 180.0), (corner, -135.0), (0.0, 0.0)])
        lat, lon = lat + pick.uniform(-0.01, 0.01), lon + pick.uniform(-0.01, 0.01)
        fixes.append((f"d{pick.randint(0, 5)}", f"m{i}", START + dt.timedelta(seconds=pick.randint(0, 7200)), lat, (lon + 180) % 360 - 180))
    odd = [("d8", "m8", START, None, None), ("d9", "m9", START, None, 0.0), (None, "m10", START, 0.0, 0.0)]
    found = crews_crossing_paths(spark.createDataFrame([*fixes, *odd], SCHEMA)).collect()
    assert len(found) > 10
    assert {(r["device_a"], r["device_b"]): (r["meetings"], r["nearest_km"]) for r in found} == by_hand(fixes)


def test_fixes_are_read_and_dealt_out_once(spark, tmp_path):
    fixes = [(f"d{i % 7}", f"m{i}", START, 5.0, 5.0 + i / 1000) for i in range(50)]
    spark.createDataFrame(fixes, SCHEMA).write.parquet(f"{tmp_path}/fixes")
    found = crews_crossing_paths(spark.read.parquet(f"{tmp_path}/fixes"))
    assert len(found.collect()) == 21
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    assert len([x for x in plan if "FileScan" in x]) == 1


def test_the_limits_themselves_meet(spark):
    fixes = [("a", "1", START, 5.0, 5.0), ("b", "2", START + dt.timedelta(minutes=30), 5.0, 5.0), ("c", "3", START + dt.timedelta(minutes=30, microseconds=1), 5.0, 5.0)]
    found = {(r["device_a"], r["device_b"], r["meetings"]) for r in crews_crossing_paths(spark.createDataFrame(fixes, SCHEMA)).collect()}
    assert found == {("a", "b", 1), ("b", "c", 1)}
    assert crews_crossing_paths(spark.createDataFrame([], SCHEMA)).count() == 0
