"""Grid cells and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropstream.schema import CELLS_PER_DEGREE

EARTH_RADIUS_KM = 6371.0088


def cell_index(coordinate: Column, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """``floor(coordinate * cells_per_degree)``; null for a null, NaN or
    infinite coordinate (a plain floor would turn NaN into cell 0)."""
    finite = ~F.isnan(coordinate) & (F.abs(coordinate) < F.lit(float("inf")))
    return F.when(finite, F.floor(coordinate * F.lit(cells_per_degree)).cast("bigint"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
