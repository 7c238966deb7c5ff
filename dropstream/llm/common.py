"""Small pieces the corpus operators share: folds and written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropstream.config import run_dir

#: Characters handled at once in numpy, so that memory stays flat for any text length.
CHARS_AT_ONCE = 1 << 20


def in_fold(id_column: str, fold: int, folds: int = 5) -> Column:
    """True for rows whose ``crc32`` of the id, written as text, falls in ``fold``;
    false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def written(df: DataFrame, job: str, rows_a_file: int | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared working folder and read back.

    Cuts the lineage: a lost executor costs a later stage only its own tasks. A task
    holds much of a file in memory while it writes or reads it, so for rows of many MB
    ``rows_a_file`` says how many go into one.
    """
    path = run_dir(df.sparkSession, job)
    df.write.options(compression="zstd", maxRecordsPerFile=rows_a_file or 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
