"""Hole filling: every solved value is the mean of its usable neighbours."""

import math

import pytest

from dropstream.operators.interpolation import interpolate_holes
from dropstream.plans.paths import GRID, table_path
from dropstream.schema import GRID_SCHEMA
from dropstream.sources.tables import read_grid
from tests.compare import data_dir


def check_harmonic(grid_rows, solved):
    rows = {(r[1], r[2]): r[3] for r in grid_rows}
    values = {(r["cell_lat"], r["cell_lon"]): r["elevation"] for r in solved}
    for (lat, lon), x in values.items():
        nbrs = []
        for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1)):
            c = (lat + a, lon + b)
            if c in values:
                nbrs.append(values[c])
            elif c in rows and rows[c] is not None and not math.isnan(rows[c]):
                nbrs.append(rows[c])
        assert nbrs
        assert x == pytest.approx(sum(nbrs) / len(nbrs), rel=1e-6, abs=1e-6)


def test_small_grid(spark):
    # A 5x5 made-up grid with a null pair in the middle, one absent cell,
    # and a separate 1x2 island of nulls touching no known cell.
    rows = []
    for i in range(5):
        for j in range(5):
            if (i, j) == (3, 3):
                continue
            v = None if (i, j) in ((1, 1), (1, 2)) else float(i * 10 + j)
            rows.append(((i + 900) * 4000 + (j + 1800), i, j, v))
    rows += [(1, 50, 50, None), (2, 50, 51, float("nan"))]
    for tile in (40, 2):
        solved = interpolate_holes(spark.createDataFrame(rows, GRID_SCHEMA), tile=tile).collect()
        cells = {(r["cell_lat"], r["cell_lon"]): r for r in solved}
        assert set(cells) == {(1, 1), (1, 2), (3, 3)}
        assert cells[(3, 3)]["was_absent"] and not cells[(1, 1)]["was_absent"]
        check_harmonic(rows, solved)


def test_grid_of_data(spark):
    grid = read_grid(spark, table_path(data_dir("sf0.01"), GRID))
    solved = interpolate_holes(grid).collect()
    assert solved
    check_harmonic([tuple(r) for r in grid.collect()], solved)


def test_hole_over_many_tiles(spark):
    # A made-up 14x14 hole whose rim follows a plane, which is then the solution everywhere.
    plane = lambda i, j: 100.0 + 3 * i - 2 * j
    rows = [
        ((i + 900) * 4000 + (j + 1800), i, j, plane(i, j) if i in (0, 15) or j in (0, 15) else None)
        for i in range(16) for j in range(16)
    ]
    solved = interpolate_holes(spark.createDataFrame(rows, GRID_SCHEMA), tile=5).collect()
    assert len(solved) == 14 * 14
    for r in solved:
        assert r["elevation"] == pytest.approx(plane(r["cell_lat"], r["cell_lon"]), rel=1e-7)


def test_duplicate_cells_are_refused(spark):
    from dropstream.operators.elevation import DuplicateCellError

    # A made-up grid with two rows for one cell.
    grid = spark.createDataFrame([(1, 0, 0, 1.0), (2, 0, 0, None)], GRID_SCHEMA)
    with pytest.raises(DuplicateCellError):
        interpolate_holes(grid)
