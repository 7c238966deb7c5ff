"""Delivery areas: density clustering of drop points on a fine grid.

Drop points are counted per cell of ``1/cells_per_degree`` degrees (0.01
degrees, about a kilometre, by default). Cells holding at least
``min_points`` drops are dense; dense cells that touch, sides or corners,
form one area (connected components on the cell graph, found tile by tile). Work grows with the
number of occupied cells, not with the rows: rows are aggregated per cell
first, so the hot client's drops cost one pre-aggregated row per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.functions.geo import cell_index
from dropstream.operators.components import grid_components

CELL_SPAN = 1_000_000


def valid_points(rows: DataFrame) -> DataFrame:
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    return rows.filter(
        lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    )


def drop_point_clusters(rows: DataFrame, cells_per_degree: int = 100, min_points: int = 3) -> DataFrame:
    pts = valid_points(rows).withColumn("c_lat", cell_index(F.col("LATITUDE"), cells_per_degree)).withColumn(
        "c_lon", cell_index(F.col("LONGITUDE"), cells_per_degree)
    )
    per_cell = pts.groupBy("c_lat", "c_lon").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("LATITUDE").alias("sum_lat"),
        F.sum("LONGITUDE").alias("sum_lon"),
        F.min("LATITUDE").alias("min_lat"),
        F.max("LATITUDE").alias("max_lat"),
        F.min("LONGITUDE").alias("min_lon"),
        F.max("LONGITUDE").alias("max_lon"),
    )
    dense = (
        per_cell.filter(F.col("points") >= min_points)
        .withColumn(
            "id",
            (F.col("c_lat") + 90 * cells_per_degree) * CELL_SPAN + (F.col("c_lon") + 180 * cells_per_degree),
        )
        .checkpoint()
    )
    offsets = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)]
    comps = grid_components(dense.select("id", F.col("c_lat").alias("x"), F.col("c_lon").alias("y")), offsets)
    return (
        dense.join(comps, "id")
        .groupBy(F.col("component").alias("cluster_id"))
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("points").alias("drop_points"),
            (F.sum("sum_lat") / F.sum("points")).alias("center_lat"),
            (F.sum("sum_lon") / F.sum("points")).alias("center_lon"),
            F.min("min_lat").alias("min_lat"),
            F.max("max_lat").alias("max_lat"),
            F.min("min_lon").alias("min_lon"),
            F.max("max_lon").alias("max_lon"),
        )
    )
