"""Ground elevation from a grid of tenth-of-a-degree cells.

Each row's cell is ``(floor(LATITUDE*10), floor(LONGITUDE*10))``; the lookup
is a left equi-join on the two cell keys, so it never drops a row, and the
grid must hold at most one row per cell so it never multiplies one either.
The grid grows with the number of depots served, not with message volume; it
is broadcast only when its row count is under a checked bound, and joined with
a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.functions.elevation import positive_elevation
from dropstream.functions.geo import cell_index

# Largest grid broadcast to every task (rows of four 8-byte columns: ~64 MB).
MAX_BROADCAST_GRID_ROWS = 2_000_000


class DuplicateCellError(ValueError):
    """The grid holds more than one row for a cell."""


def duplicate_cells(grid: DataFrame) -> DataFrame:
    """Cells that occur more than once in the grid."""
    return grid.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def validate_grid(grid: DataFrame) -> None:
    """Refuse a grid with two rows for one cell."""
    dup = duplicate_cells(grid).limit(1).collect()
    if dup:
        r = dup[0]
        raise DuplicateCellError(f"grid holds {r['rows']} rows for cell ({r['cell_lat']}, {r['cell_lon']})")


def lookup_side(grid: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_GRID_ROWS) -> DataFrame:
    """The grid's join side: validated, pruned to the keys and value, and
    marked for broadcast only when its size is within the bound."""
    validate_grid(grid)
    side = grid.select(
        F.col("cell_lat").alias("_cell_lat"),
        F.col("cell_lon").alias("_cell_lon"),
        F.col("elevation").alias("grid_elevation"),
    )
    if grid.count() <= max_broadcast_rows:
        return F.broadcast(side)
    return side


def with_cells(rows: DataFrame) -> DataFrame:
    """Add ``cell_lat`` and ``cell_lon``; null when the coordinate is null."""
    return rows.withColumn("cell_lat", cell_index(F.col("LATITUDE"))).withColumn(
        "cell_lon", cell_index(F.col("LONGITUDE"))
    )


def lookup_elevation(rows: DataFrame, grid_side: DataFrame) -> DataFrame:
    """Add ``cell_lat``, ``cell_lon``, ``grid_elevation`` (raw, null when no
    cell) and ``has_cell``. One output row per input row."""
    cells = with_cells(rows)
    joined = cells.join(
        grid_side,
        (F.col("cell_lat") == F.col("_cell_lat")) & (F.col("cell_lon") == F.col("_cell_lon")),
        "left",
    )
    return joined.withColumn("has_cell", F.col("_cell_lat").isNotNull()).drop("_cell_lat", "_cell_lon")


def default_elevation(looked_up: DataFrame) -> DataFrame:
    """Set ``ELEVATION`` by the positive-only rule; earlier values are ignored."""
    return looked_up.withColumn("ELEVATION", positive_elevation(F.col("grid_elevation")))


def enrich(rows: DataFrame, grid_side: DataFrame) -> DataFrame:
    """Rows with ``ELEVATION`` from the grid, columns and order unchanged."""
    cols = rows.columns
    return default_elevation(lookup_elevation(rows, grid_side)).select(*cols)


def outcome_column():
    """positive, not_positive (a cell exists but its value fails the rule) or no_cell."""
    e = F.col("grid_elevation")
    return (
        F.when(~F.col("has_cell"), F.lit("no_cell"))
        .when((e > 0) & ~F.isnan(e), F.lit("positive"))
        .otherwise(F.lit("not_positive"))
    )


def enrich_with_function(rows: DataFrame, lookup) -> DataFrame:
    """Elevation from a user-supplied lookup instead of a grid.

    ``lookup(points)`` receives a pandas DataFrame of distinct ``latitude``,
    ``longitude`` pairs and returns a sequence of elevations in the same
    order (for example by calling an elevation service once per batch). It
    runs in ``mapInPandas``, once per Arrow batch with duplicates removed, not
    once per row. If it raises, every row of that batch keeps 0.0 and the job
    goes on; values pass through the positive-only rule, so zero, negative,
    NaN and missing results also give 0.0. Rows are never dropped or added.
    """
    import numpy as np
    import pandas as pd

    cols = rows.columns
    schema = rows.drop("ELEVATION").schema.add("grid_elevation", "double")

    def run(batches):
        for pdf in batches:
            lat = pd.to_numeric(pdf["LATITUDE"], errors="coerce")
            lon = pd.to_numeric(pdf["LONGITUDE"], errors="coerce")
            ok = lat.notna() & lon.notna() & np.isfinite(lat) & np.isfinite(lon)
            values = pd.Series(np.nan, index=pdf.index)
            if ok.any():
                points = pd.DataFrame({"latitude": lat[ok], "longitude": lon[ok]}).drop_duplicates()
                try:
                    found = pd.to_numeric(pd.Series(list(lookup(points.reset_index(drop=True)))), errors="coerce")
                    if len(found) != len(points):
                        raise ValueError("lookup returned a different number of values")
                    points = points.assign(_e=found.to_numpy())
                    keyed = pd.DataFrame({"latitude": lat[ok], "longitude": lon[ok]}).merge(
                        points, on=["latitude", "longitude"], how="left"
                    )
                    values.loc[ok] = keyed["_e"].to_numpy()
                except Exception:
                    values[:] = np.nan
            out = pdf.drop(columns=["ELEVATION"])
            out["grid_elevation"] = values.astype("float64")
            yield out

    looked = rows.mapInPandas(run, schema)
    return default_elevation(looked).select(*cols)
