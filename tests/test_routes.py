"""Routes of delivery jobs: every point once, no longer than promised, no reversal helps."""

import math
import random
from collections import defaultdict

from dropstream.operators.routes import plan_drop_routes
from dropstream.plans.table_reports import plan_drop_routes as plan_table
from tests.compare import data_dir, duck

SCHEMA = "job_id string, LATITUDE double, LONGITUDE double"


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1)))


def network(points):
    """Length of the shortest network, joining the closest parts first."""
    part = {p: p for p in points}
    total = 0.0
    for length, a, b in sorted((km(a, b), a, b) for a in points for b in points if a < b):
        if part[a] != part[b]:
            total += length
            old = part[a]
            part = {p: part[b] if q == old else q for p, q in part.items()}
    return total


def check(rows, wanted):
    routes = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["stop"]):
        routes[r["job_id"]].append(r)
    assert {job: {(r["LATITUDE"], r["LONGITUDE"]) for r in route} for job, route in routes.items()} == wanted
    for job, route in routes.items():
        assert [r["stop"] for r in route] == list(range(1, len(wanted[job]) + 1))
        walk = [(r["LATITUDE"], r["LONGITUDE"]) for r in route]
        ways = [0.0, *(km(a, b) for a, b in zip(walk, walk[1:]))]
        assert all(abs(r["km"] - way) < 1e-6 for r, way in zip(route, ways))
        assert sum(ways) <= 2 * network(walk) + 1e-6
        for i in range(len(walk)):
            for j in range(i + 1, len(walk)):
                now = (km(walk[i - 1], walk[i]) if i else 0) + (km(walk[j], walk[j + 1]) if j + 1 < len(walk) else 0)
                then = (km(walk[i - 1], walk[j]) if i else 0) + (km(walk[i], walk[j + 1]) if j + 1 < len(walk) else 0)
                assert now - then <= 1e-6 * sum(ways)


def test_routes_of_made_up_jobs(spark):
    pick = random.Random(6)
    rows = [("far", pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(60)]
    rows += [("town", -37.8 + pick.uniform(0, 0.02), 144.9 + pick.uniform(0, 0.02)) for _ in range(120)]
    rows += [("grid", float(i % 5), float(i // 5)) for i in range(1, 25)] + [("one", 1.0, 1.0), ("two", 1.0, 1.0), ("two", 1.0, 2.0), (" two", 3.0, 1.0)]
    wanted = defaultdict(set)
    for job, lat, lon in rows:
        wanted[job].add((lat, lon))
    odd = [("", 1.0, 1.0), (None, 1.0, 1.0), ("one", None, 1.0), ("one", 91.0, 1.0), ("one", 0.0, 0.0), ("one", float("nan"), 2.0), ("gone", 0.0, 0.0)]
    check(plan_drop_routes(spark.createDataFrame([*rows, *rows, *odd], SCHEMA)).collect(), wanted)
    assert plan_drop_routes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_routes_of_the_stored_table(spark):
    wanted = defaultdict(set)
    for job, lat, lon in duck(data_dir("odd")).execute(
        "SELECT DISTINCT job_id, LATITUDE, LONGITUDE FROM loc_event_rows WHERE job_id <> '' AND LATITUDE BETWEEN -90 AND 90 "
        "AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0)"
    ).fetchall():
        wanted[job].add((lat, lon))
    check(plan_table(spark, data_dir("odd")).collect(), wanted)
