"""Loads that add only what the table lacks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream.operators import parse as P
from dropstream.schema import COMMIT_ID, INGEST_DATE, ROW_COLUMNS
from dropstream.sinks import table as TBL

#: Rows that agree in these columns are the same delivery; nulls equal nulls.
DELIVERY = tuple(c for c in ROW_COLUMNS if c != "ELEVATION")
RECOVERED_PREFIX = "recovered-"


def merge_rows(spark: SparkSession, path: str, load: DataFrame, name: str) -> str:
    """Add the deliveries of ``load`` that the table at ``path`` lacks, and return the commit.

    ``load`` has the table's eleven columns. Of several rows for one missing delivery the
    one with the smallest ingest date, then commit, then elevation is added, with its own
    values. Stored rows stay as they are. The commit is called after ``name``: a retry
    compares with everything but its own earlier rows and replaces those, and loading the
    same rows again under another name adds nothing.
    """
    TBL.check_layout(spark, path)
    commit = f"load-{name}"
    chosen = load.groupBy(*DELIVERY).agg(F.min(F.struct(INGEST_DATE, COMMIT_ID, "ELEVATION")).alias("first")).alias("new")
    dates = load.agg(F.min("DISTN_DATE").alias("low"), F.max("DISTN_DATE").alias("high")).first()
    near = F.col("DISTN_DATE").between(F.lit(dates["low"]), F.lit(dates["high"])) | F.col("DISTN_DATE").isNull()
    # Repeats are dropped before the shuffle, so a delivery stored very often costs a row per task.
    stored = TBL.read_stored(spark, path).filter((F.col(COMMIT_ID) != commit) & near).select(*DELIVERY).distinct().alias("old")
    same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in DELIVERY))
    added = chosen.join(stored, same, "left_anti").select(
        *DELIVERY, "first.ELEVATION", f"first.{INGEST_DATE}", F.col(f"first.{COMMIT_ID}").alias(TBL.SOURCE_COMMIT_ID)
    )
    TBL.write_commit(added.hint("rebalance", F.col(INGEST_DATE)), path, commit, check=False)
    return commit


def recovered_rows(messages: DataFrame) -> DataFrame:
    """Typed rows, with ``message_id``, of rejected messages that parse once quotes are heeded.

    A comma inside double quotes then stays in its field. Messages that are not
    rejected, and those that still fail, give no row.
    """
    rejected = P.classify_messages(messages).filter(F.col("status") != "ok").select(*messages.columns)
    again = P.classify_messages(rejected, quoted=True)
    return P.with_ingest_date(P.enforce_schema(again, keep=("message_id", "ingest_time"))).drop("ingest_time")


def replay_rejected(spark: SparkSession, messages: DataFrame, path: str, name: str) -> str:
    """Append the :func:`recovered_rows` of ``messages`` to the table, and return the commit.

    The table remembers the ids of recovered messages: a retry under the same ``name``
    replaces its own rows, and a replay under another adds only messages not recovered before.
    """
    commit = f"{RECOVERED_PREFIX}{name}"
    rows = recovered_rows(messages)
    if TBL.found_schema(spark, path) is not None:
        origin = F.coalesce(TBL.SOURCE_COMMIT_ID, COMMIT_ID)
        before = TBL.read_stored(spark, path).filter(origin.startswith(RECOVERED_PREFIX) & (F.col(COMMIT_ID) != commit))
        rows = rows.join(before.select("message_id").distinct(), "message_id", "left_anti")
    TBL.write_commit(rows.hint("rebalance", F.col(INGEST_DATE)), path, commit)
    return commit
