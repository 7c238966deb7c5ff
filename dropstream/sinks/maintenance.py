"""Maintenance jobs on the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.operators import elevation as E
from dropstream.schema import COMMIT_ID, INGEST_DATE
from dropstream.sinks import table as TBL


def _has_elevation():
    e = F.col("ELEVATION")
    return F.coalesce((e > 0) & ~F.isnan(e), F.lit(False))


def _with_backfilled_elevation(stored: DataFrame, grid_side: DataFrame, keep_old: bool = False) -> DataFrame:
    looked = E.lookup_elevation(stored, grid_side).withColumn("_old_elevation", F.col("ELEVATION"))
    filled = F.when(_has_elevation(), F.col("ELEVATION")).otherwise(E.positive_elevation(F.col("grid_elevation")))
    cols = list(stored.columns) + (["_old_elevation"] if keep_old else [])
    return looked.withColumn("ELEVATION", filled).select(*cols)


def backfill_elevation(spark: SparkSession, path: str, grid: DataFrame) -> dict:
    """Fill ELEVATION of stored rows that have none, from the grid.

    A row whose ELEVATION is above 0.0 keeps it; any other row takes its
    cell's grid value by the positive-only rule, or 0.0. Only the
    ``(ingest_date, commit_id)`` folders holding a row that changes are
    rewritten, and readers switch to all new folders at once.
    """
    TBL.check_layout(spark, path)
    grid_side = E.lookup_side(grid)
    stored = TBL.read_stored(spark, path)
    updated = _with_backfilled_elevation(stored.filter(~_has_elevation()), grid_side, keep_old=True)
    touched = (
        updated.filter(~F.col("ELEVATION").eqNullSafe(F.col("_old_elevation"))).select(INGEST_DATE, COMMIT_ID).distinct()
    ).checkpoint()
    folders = touched.count()
    if not folders:
        return {"partitions": 0, "rewrite": None}
    content = stored.join(touched, [INGEST_DATE, COMMIT_ID], "left_semi")
    return {"partitions": folders, "rewrite": TBL.replace_folders(path, _with_backfilled_elevation(content, grid_side), touched)}
