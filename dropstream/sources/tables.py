"""Reader for the elevation grid. The location table itself is read with
:func:`dropstream.sinks.table.read_table`, which knows its stored layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropstream.schema import GRID_SCHEMA


def read_grid(spark: SparkSession, path: str) -> DataFrame:
    """The elevation grid with its declared schema."""
    return spark.read.schema(GRID_SCHEMA).parquet(path)
