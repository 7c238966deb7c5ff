"""Harmonic filling of grid holes.

Known cells have a usable value; unknown cells are grid rows whose value is
null or NaN, plus absent cells whose four neighbours are all grid rows. Each
unknown equals the mean of its neighbours that are known or unknown: a
discrete Laplace equation with the known cells as boundary. Spark finds the
unknowns, their neighbours and the connected components of unknown cells.
The grid is cut into fixed tiles, and a task solves the cells of one tile at a
time, whatever the size of a hole; holes that cross tile edges are joined up by
conjugate gradients. Components that touch no known cell have no anchor and are
dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.config import run_dir
from dropstream.operators.components import grid_components
from dropstream.operators.elevation import validate_grid

NEIGHBOUR_STEPS = ((1, 0), (-1, 0), (0, 1), (0, -1))
LAT_OFFSET, LON_OFFSET, LON_SPAN = 900, 1800, 4000
#: Side of a tile in cells; a task solves at most its square at once.
TILE = 40


def _cell_id(lat, lon):
    return (lat + LAT_OFFSET) * LON_SPAN + (lon + LON_OFFSET)


def _neighbours(df: DataFrame, lat: str = "cell_lat", lon: str = "cell_lon") -> DataFrame:
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in NEIGHBOUR_STEPS])
    return df.select("*", F.explode(steps).alias("_s")).withColumn("n_lat", F.col(lat) + F.col("_s.a")).withColumn(
        "n_lon", F.col(lon) + F.col("_s.b")
    ).drop("_s")


def unknown_cells(grid: DataFrame) -> DataFrame:
    """Cells to solve for: (cell_lat, cell_lon, was_absent)."""
    cells = grid.select("cell_lat", "cell_lon").distinct()
    bad_rows = (
        grid.filter(F.col("elevation").isNull() | F.isnan("elevation"))
        .select("cell_lat", "cell_lon")
        .distinct()
        .withColumn("was_absent", F.lit(False))
    )
    candidates = (
        _neighbours(cells)
        .groupBy(F.col("n_lat").alias("cell_lat"), F.col("n_lon").alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("rows_around"))
        .filter(F.col("rows_around") == 4)
        .join(cells, ["cell_lat", "cell_lon"], "left_anti")
        .select("cell_lat", "cell_lon", F.lit(True).alias("was_absent"))
    )
    return bad_rows.unionByName(candidates)


def _solve_tile(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solves the cells of one tile for the right-hand side ``r``, with 0 in all other tiles."""
    ids = pdf["id"].to_numpy()
    order = np.argsort(ids)
    a = np.diag(pdf["degree"].to_numpy(dtype=float))
    neighbours = [np.asarray(n, np.int64) for n in pdf["unknown_neighbours"]]
    row = np.repeat(np.arange(len(ids)), [len(n) for n in neighbours])
    wanted = np.concatenate(neighbours)
    at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    inside = ids[at] == wanted
    a[row[inside], at[inside]] = -1.0
    return pd.DataFrame({"id": ids, "z": np.linalg.solve(a, pdf["r"].to_numpy(dtype=float))})


def _in_tiles(cells: DataFrame, r: DataFrame) -> DataFrame:
    """``(id, z)``: every tile solved on its own for the right-hand side ``r``."""
    sides = cells.select("id", "tile", "degree", "unknown_neighbours").join(r.select("id", "r"), "id")
    return sides.groupBy("tile").applyInPandas(_solve_tile, "id long, z double")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared working folder and read back. Unlike a checkpoint
    this also gives the planner true sizes, whose estimates multiply with every join."""
    path = run_dir(df.sparkSession, "grid-holes")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _solve_across_tiles(cells: DataFrame, tolerance: float) -> DataFrame:
    """``(id, x)`` for holes that cross tile edges, by conjugate gradients.

    Each step solves all tiles separately and corrects one level per tile, so
    values travel across the whole hole at once and the number of steps depends
    on the size of a tile, not on that of the hole. Only the level per tile is
    solved in one place: the grid of the whole earth has about 4,000 tiles.
    """
    links = cells.select("id", "tile", F.explode("unknown_neighbours").alias("nid")).checkpoint()
    tile_of = cells.select(F.col("id").alias("nid"), F.col("tile").alias("other"))
    crossings = links.join(tile_of, "nid").groupBy("tile", "other").agg(F.count(F.lit(1)).alias("n")).collect()
    degrees = {r["tile"]: r["d"] for r in cells.groupBy("tile").agg(F.sum("degree").alias("d")).collect()}
    place = {tile: i for i, tile in enumerate(sorted(degrees))}
    levels = np.diag([float(degrees[tile]) for tile in sorted(degrees)])
    for r in crossings:
        levels[place[r["tile"]], place[r["other"]]] -= r["n"]
    levels = np.linalg.inv(levels)

    def conditioned(state: DataFrame) -> DataFrame:
        """``state`` with ``z``, the tiles' solutions for ``r`` plus their levels."""
        sums = np.zeros(len(place))
        for row in state.groupBy("tile").agg(F.sum("r").alias("r")).collect():
            sums[place[row["tile"]]] = row["r"]
        found = [(tile, float(v)) for tile, v in zip(sorted(place), levels @ sums)]
        level = state.sparkSession.createDataFrame(found, "tile long, level double")
        solved = state.join(_in_tiles(cells, state), "id").join(F.broadcast(level), "tile")
        return solved.withColumn("z", F.col("z") + F.col("level")).drop("level")

    start = cells.select("id", "tile", "degree", F.lit(0.0).alias("x"), F.col("known_sum").alias("r")).checkpoint()
    state = _stored(conditioned(start).withColumn("p", F.col("z")))
    first = size = state.agg(F.sum(F.col("r") * F.col("z"))).first()[0]
    while size > tolerance**2 * first:
        around = links.join(state.select(F.col("id").alias("nid"), F.col("p").alias("beside")), "nid")
        around = around.groupBy("id").agg(F.sum("beside").alias("beside"))
        product = F.col("degree") * F.col("p") - F.coalesce("beside", F.lit(0.0))
        state = _stored(state.join(around, "id", "left").withColumn("q", product).drop("beside"))
        step = size / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = state.select(
            "id", "tile", "degree", "p",
            (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("q")).alias("r"),
        )
        state = _stored(conditioned(moved))
        before, size = size, state.agg(F.sum(F.col("r") * F.col("z"))).first()[0]
        state = state.withColumn("p", F.col("z") + size / before * F.col("p")).drop("z")
    return state.select("id", "x")


def interpolate_holes(grid: DataFrame, tile: int = TILE, tolerance: float = 1e-10) -> DataFrame:
    """Interpolated values of the unknown cells (see the module docstring).

    Returns ``cell_lat, cell_lon, elevation, was_absent``. ``tile`` is the side of a
    tile in cells, ``tolerance`` the error left, relative to the first residual.
    A grid with two rows for one cell is refused, as for lookups.
    """
    validate_grid(grid)
    unknown = unknown_cells(grid).withColumn("id", _cell_id(F.col("cell_lat"), F.col("cell_lon"))).checkpoint()
    known = grid.filter(F.col("elevation").isNotNull() & ~F.isnan("elevation")).select(
        F.col("cell_lat").alias("n_lat"), F.col("cell_lon").alias("n_lon"), F.col("elevation").alias("k")
    )
    unknown_keys = unknown.select(
        F.col("cell_lat").alias("n_lat"), F.col("cell_lon").alias("n_lon"), F.col("id").alias("nid")
    )
    links = _neighbours(unknown).join(known, ["n_lat", "n_lon"], "left").join(unknown_keys, ["n_lat", "n_lon"], "left")
    per_cell = links.groupBy("id", "cell_lat", "cell_lon", "was_absent").agg(
        F.coalesce(F.sum("k"), F.lit(0.0)).alias("known_sum"),
        F.count("k").alias("known_count"),
        F.collect_list("nid").alias("unknown_neighbours"),
    ).withColumn("degree", (F.col("known_count") + F.size("unknown_neighbours")).cast("double"))
    comps = grid_components(
        unknown.select("id", F.col("cell_lat").alias("x"), F.col("cell_lon").alias("y")), NEIGHBOUR_STEPS
    )
    cells = per_cell.join(comps, "id")
    anchored = cells.groupBy("component").agg(F.max("known_count").alias("_anchor")).filter("_anchor > 0")
    tile_no = F.floor((F.col("cell_lat") + LAT_OFFSET) / tile) * LON_SPAN + F.floor((F.col("cell_lon") + LON_OFFSET) / tile)
    cells = cells.join(anchored.select("component"), "component", "left_semi").withColumn("tile", tile_no).checkpoint()
    spans = cells.groupBy("component").agg((F.min("tile") != F.max("tile")).alias("crosses"))
    cells = cells.join(spans, "component").checkpoint()
    # A hole inside one tile is solved at once.
    inside, across = cells.filter(~F.col("crosses")), cells.filter("crosses")
    values = _in_tiles(inside, inside.select("id", F.col("known_sum").alias("r"))).withColumnRenamed("z", "x")
    if not across.isEmpty():
        values = values.union(_solve_across_tiles(across, tolerance))
    return cells.join(values, "id").select("cell_lat", "cell_lon", F.col("x").alias("elevation"), "was_absent")
