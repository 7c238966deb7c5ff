"""Batch ingest and backfill: messages to typed rows appended to the table."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from dropstream.operators import elevation as E
from dropstream.operators import parse as P
from dropstream.sinks import table as TBL


def ingest_batch(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    grid: Optional[DataFrame] = None,
    commit_id: Optional[str] = None,
) -> str:
    """Append the typed ok rows of ``messages`` to ``table`` as one commit.

    The same parse, typing and UTC ingest day as the streaming ingest; with
    ``grid`` the rows get elevation by the positive-only rule. Existing rows
    stay; running again with the same ``commit_id`` replaces only this
    commit's rows. Returns the commit id.
    """
    rows = P.table_rows(messages)
    if grid is not None:
        rows = E.enrich(rows, E.lookup_side(grid))
    commit = commit_id or TBL.new_commit_id("batch")
    TBL.write_commit(rows, table, commit)
    return commit
