"""Checks and repairs of the elevation grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstream.functions.geo import cell_index

LAT_OFFSET = 900
LON_OFFSET = 1800
LON_SPAN = 4000


def expected_cell_id():
    """Cell number from its keys: ``(cell_lat + 900) * 4000 + (cell_lon + 1800)``."""
    return (F.col("cell_lat") + LAT_OFFSET) * LON_SPAN + (F.col("cell_lon") + LON_OFFSET)


def grid_problems(grid: DataFrame) -> DataFrame:
    """One row per grid row and problem: duplicate_cell, bad_cell_id,
    null_elevation, nan_elevation."""
    dup_count = F.count(F.lit(1)).over(Window.partitionBy("cell_lat", "cell_lon"))
    flagged = grid.withColumn("_copies", dup_count)
    problems = F.array_compact(
        F.array(
            F.when(F.col("_copies") > 1, F.lit("duplicate_cell")),
            F.when(F.col("cell_id") != expected_cell_id(), F.lit("bad_cell_id")),
            F.when(F.col("elevation").isNull(), F.lit("null_elevation")),
            F.when(F.isnan("elevation"), F.lit("nan_elevation")),
        )
    )
    return flagged.select("cell_id", "cell_lat", "cell_lon", F.explode(problems).alias("problem"))


def cells_missing_from_grid(rows: DataFrame, grid: DataFrame) -> DataFrame:
    """Cells with deliveries but no grid row: counted per cell first, then
    anti-joined with the grid's keys."""
    located = rows.filter(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
    per_cell = located.groupBy(
        cell_index(F.col("LATITUDE")).alias("cell_lat"), cell_index(F.col("LONGITUDE")).alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    keys = grid.select("cell_lat", "cell_lon")
    return per_cell.join(keys, ["cell_lat", "cell_lon"], "left_anti")
