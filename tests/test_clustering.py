"""Drop-point clustering against a brute-force flood fill."""

from pyspark.sql import functions as F

from dropstream.operators.clustering import drop_point_clusters
from dropstream.plans.paths import TABLE_ROWS, table_path
from dropstream.sinks.table import read_table
from tests.compare import data_dir


def brute_force(points, min_points=3):
    import math
    cells = {}
    for lat, lon in points:
        if lat is None or lon is None or not (-90 <= lat <= 90 and -180 <= lon <= 180) or (lat == 0 and lon == 0):
            continue
        c = (math.floor(lat * 100), math.floor(lon * 100))
        cells[c] = cells.get(c, 0) + 1
    dense = {c for c, n in cells.items() if n >= min_points}
    seen, sizes = set(), []
    for c in dense:
        if c in seen:
            continue
        stack, total = [c], 0
        seen.add(c)
        while stack:
            x = stack.pop()
            total += cells[x]
            for a in (-1, 0, 1):
                for b in (-1, 0, 1):
                    y = (x[0] + a, x[1] + b)
                    if y in dense and y not in seen:
                        seen.add(y)
                        stack.append(y)
        sizes.append(total)
    return sorted(sizes)


def test_clusters_match_flood_fill(spark):
    t = read_table(spark, table_path(data_dir("sf0.01"), TABLE_ROWS))
    got = sorted(r["drop_points"] for r in drop_point_clusters(t).collect())
    pts = [(r["LATITUDE"], r["LONGITUDE"]) for r in t.select("LATITUDE", "LONGITUDE").collect()]
    assert got == brute_force(pts)


def test_small_points(spark):
    # Made-up points: two touching dense cells, one far dense cell, one sparse cell.
    pts = [(-26.501, 153.001)] * 3 + [(-26.511, 153.011)] * 4 + [(-30.0, 150.0)] * 5 + [(-20.0, 140.0)] + [(0.0, 0.0)] * 9
    df = spark.createDataFrame(pts, "LATITUDE double, LONGITUDE double")
    got = sorted(r["drop_points"] for r in drop_point_clusters(df).collect())
    assert got == [5, 7]
