"""Messages that did not become table rows, kept with their reason.

Stored like the table, by UTC ingest day and by commit, so a replayed batch
replaces what it set aside and never adds a message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.operators import parse as P
from dropstream.schema import COMMIT_ID, INGEST_DATE, STATUS_OK
from dropstream.sinks import fs
from dropstream.sinks import table as TBL

SCHEMA = (
    f"message_id string, status string, payload binary, {INGEST_DATE} date, {COMMIT_ID} string, "
    f"{TBL.SOURCE_COMMIT_ID} string"
)


def write_rejected(classified: DataFrame, path: str, commit_id: str) -> None:
    """Set aside the messages of ``classified`` that are not ``ok``, payload bytes unchanged."""
    rejected = P.with_ingest_date(classified.filter(F.col("status") != STATUS_OK))
    TBL.write_partitions(rejected.select("message_id", "status", "payload", INGEST_DATE, F.lit(commit_id).alias(COMMIT_ID)), path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The messages set aside: ``message_id, status, payload, ingest_date`` and where they are stored."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    return TBL.read_current(spark, path, SCHEMA)
