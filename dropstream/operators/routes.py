"""Short walks through the drop points of each delivery job."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dropstream.functions.geo import EARTH_RADIUS_KM
from dropstream.operators.monitoring import with_usable_position

#: A reversal must shorten the route by this part to be worth making.
WORTHWHILE = 1e-7


class Points:
    """Great-circle distances from one point to all; never all pairs at once."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray):
        self.lat, self.lon = np.radians(lat), np.radians(lon)
        self.cos = np.cos(self.lat)

    def km_from(self, point: int) -> np.ndarray:
        across = self.cos * self.cos[point] * np.sin((self.lon - self.lon[point]) / 2) ** 2
        a = np.sin((self.lat - self.lat[point]) / 2) ** 2 + across
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1)))


def _along_network(points: Points) -> np.ndarray:
    """The points in the order of a walk around their shortest network, at most twice as long as it."""
    count = len(points.lat)
    nearest, link, open_ = points.km_from(0), np.zeros(count, int), np.ones(count, bool)
    open_[0] = False
    branches: list[list[int]] = [[] for _ in range(count)]
    for _ in range(count - 1):
        point = int(np.where(open_, nearest, np.inf).argmin())
        branches[link[point]].append(point)
        open_[point] = False
        km = points.km_from(point)
        closer = km < nearest
        nearest[closer], link[closer] = km[closer], point
    order, waiting = [], [0]
    while waiting:
        order.append(waiting.pop())
        # The nearest branch joined first and is walked first.
        waiting.extend(reversed(branches[order[-1]]))
    return np.array(order)


def shortest_found(lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, km)``: the points in walking order and the way to each from the one before.

    Runs of stops are reversed for as long as that shortens the walk.
    """
    points = Points(lat, lon)
    order = _along_network(points)
    # The way from each stop to the next; none after the last.
    ahead = np.array([*(points.km_from(a)[b] for a, b in zip(order, order[1:])), 0.0])
    least, shorter = WORTHWHILE * ahead.sum(), True
    while shorter:
        shorter = False
        for first in range(len(order) - 1):
            to_first = points.km_from(order[first])
            # The run from ``first`` may end at any later stop.
            saved = ahead[first + 1 :] - np.append(to_first[order[first + 2 :]], 0.0)
            if first:
                before = points.km_from(order[first - 1])
                saved += ahead[first - 1] - before[order[first + 1 :]]
            best = int(saved.argmax())
            if saved[best] <= least:
                continue
            last, shorter = first + 1 + best, True
            if first:
                ahead[first - 1] = before[order[last]]
            if last + 1 < len(order):
                ahead[last] = to_first[order[last + 1]]
            ahead[first:last] = ahead[first:last][::-1].copy()
            order[first : last + 1] = order[first : last + 1][::-1].copy()
    return order, np.append(0.0, ahead[:-1])


def plan_drop_routes(table: DataFrame) -> DataFrame:
    """One row per job and distinct drop point: ``job_id, LATITUDE, LONGITUDE, stop, km``.

    ``stop`` is the place on the route, ``km`` the way from the stop before. A route is at
    most twice as long as the shortest network that joins its points, and no reversal of
    consecutive stops shortens it. Rows without a job or a usable position are left out.

    Repeated points are dropped before the shuffle. One task plans one job: its memory grows
    with the job's distinct points, its time with their square.
    """
    points = with_usable_position(table.filter("job_id <> ''")).select("job_id", "LATITUDE", "LONGITUDE").distinct()

    def plan(job: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that a job gets the same route in every run.
        job = job.sort_values(["LATITUDE", "LONGITUDE"], ignore_index=True)
        order, km = shortest_found(job["LATITUDE"].to_numpy(), job["LONGITUDE"].to_numpy())
        return job.iloc[order].assign(stop=np.arange(1, len(job) + 1), km=km)

    # Planning takes long for its few bytes, so tasks must not be joined by size.
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.repartition(tasks, "job_id").groupBy("job_id").applyInPandas(plan, "job_id string, LATITUDE double, LONGITUDE double, stop long, km double")
