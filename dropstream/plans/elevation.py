"""Elevation enrichment jobs and grid checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.config import run_dir
from dropstream.operators import elevation as E
from dropstream.operators import grid as G
from dropstream.operators import interpolation as I
from dropstream.operators import parse as P
from dropstream.plans.paths import GRID, MESSAGES, table_path
from dropstream.sinks import table as TBL
from dropstream.sinks.ingest import ingest_batch
from dropstream.sources.messages import read_messages
from dropstream.sources.tables import read_grid


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_grid(spark, table_path(data_dir, GRID))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, table_path(data_dir, MESSAGES))
    return P.enforce_schema(P.classify_messages(messages), keep=("message_id",))


def _looked_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.lookup_elevation(_typed(spark, data_dir), E.lookup_side(_grid(spark, data_dir)))


def lookup_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed row's grid cell and the raw grid elevation there."""
    return _looked_up(spark, data_dir).select("message_id", "cell_lat", "cell_lon", "grid_elevation")


def default_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed row's final elevation by the positive-only rule."""
    return E.default_elevation(_looked_up(spark, data_dir)).select("message_id", "ELEVATION")


def elevation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and elevation sum per enrichment outcome."""
    final = E.default_elevation(_looked_up(spark, data_dir))
    return final.groupBy(E.outcome_column().alias("outcome")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("ELEVATION").alias("elevation_sum")
    )


def ingest_with_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ingest with elevation from the grid, appended to a new
    day-partitioned table and read back."""
    table = f"{run_dir(spark, 'ingest_with_elevation')}/table"
    messages = read_messages(spark, table_path(data_dir, MESSAGES))
    ingest_batch(spark, messages, table, grid=_grid(spark, data_dir))
    return TBL.read_table(spark, table)


def grid_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows with duplicate cells, inconsistent ids or unusable values."""
    return G.grid_problems(_grid(spark, data_dir))


def cells_missing_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery cells the grid does not cover, with their row counts."""
    return G.cells_missing_from_grid(_typed(spark, data_dir), _grid(spark, data_dir))


def elevation_hole_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values for unusable and isolated missing grid cells, solved from their neighbours."""
    return I.interpolate_holes(_grid(spark, data_dir))
