"""The continuous ingest: subscription folder to day-partitioned table.

One checkpointed streaming query reads new message files, classifies every
message (a narrow stage of built-in expressions), and hands each micro-batch
to a writer that

* appends the ok rows under ``commit_id = <query id>-<batch id>`` with dynamic
  partition overwrite, so a batch replayed after a crash replaces its own
  files instead of adding them again, and rows already in the table stay;
* records the batch's ParseErrors count (too few fields or a bad date) in a
  replay-safe metrics folder, and exposes the live count as the observed
  metric ``main.ParseErrors`` of the query.

Options of the same ingest: elevation from a grid or a function; a quarantine that
keeps every rejected message with its status; and ``once_per_message``, which makes
each message id count once, by its first receipt, however often the broker delivers it.

``ingest_date`` is computed from each message's own ``ingest_time`` inside the
streaming plan, so a retry can never move a row to another day.
"""

from __future__ import annotations

import json
from typing import Optional

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropstream import schema as S
from dropstream.operators import elevation as E
from dropstream.operators import parse as P
from dropstream.sinks import fs
from dropstream.sinks import quarantine as Q
from dropstream.sinks import table as TBL
from dropstream.sources.messages import read_message_stream
from dropstream.streaming import monitors as MON


def parse_error_flag():
    return F.col("status").isin(*S.PARSE_ERROR_STATUSES)


def _messages(spark: SparkSession, source, max_files_per_trigger: Optional[int]) -> DataFrame:
    return source if isinstance(source, DataFrame) else read_message_stream(spark, source, max_files_per_trigger)


def classified_stream(spark: SparkSession, source, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Classified messages of the source (a message folder, or a streaming
    DataFrame already in the envelope), with the live ParseErrors metric."""
    classified = P.classify_messages(_messages(spark, source, max_files_per_trigger))
    return classified.observe(
        "main",
        F.count_if(parse_error_flag()).alias("ParseErrors"),
        F.count(F.lit(1)).alias("messages"),
    )


def rows_of_batch(classified: DataFrame, grid_side: Optional[DataFrame] = None, lookup=None) -> DataFrame:
    """Typed ok rows with ``ingest_date``; elevation from the grid or from a
    lookup function when given. Rows of first receipts keep their message id."""
    keep = ("ingest_time", "message_id") if "corrects" in classified.columns else ("ingest_time",)
    rows = P.with_ingest_date(P.enforce_schema(classified, keep=keep)).drop("ingest_time")
    if grid_side is not None:
        rows = E.enrich(rows, grid_side)
    elif lookup is not None:
        rows = E.enrich_with_function(rows, lookup)
    return rows


def batch_commit_id(spark: SparkSession, batch_id: int) -> str:
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query_id:
        raise RuntimeError("no streaming query id in the batch context")
    return f"{query_id}-{batch_id}"


def batch_writer(
    table: str,
    metrics: str,
    grid_side: Optional[DataFrame] = None,
    lookup=None,
    catalog_name: Optional[str] = None,
    quarantine: Optional[str] = None,
    once_per_message: bool = False,
):
    """foreachBatch callback: append the batch's ok rows, set the others aside and record its counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit = batch_commit_id(spark, batch_id)
        if once_per_message:
            batch = P.classify_messages(MON.first_receipts_of_batch(batch))
        several = once_per_message or quarantine is not None
        if several:
            batch = batch.persist()  # read by both sinks
        corrects = F.col("corrects") if once_per_message else F.lit(False)
        obs = Observation(f"ingest_{batch_id}")
        observed = batch.observe(
            obs,
            F.count(F.lit(1)).alias("messages"),
            F.count_if(parse_error_flag() & ~corrects).alias("parse_errors"),
            F.count_if(F.col("status") == S.STATUS_OK).alias("rows"),
            F.count_if(corrects).alias("corrections"),
        )
        rows = rows_of_batch(observed, grid_side, lookup)
        if once_per_message:
            rows = rows.hint("rebalance", F.col(S.INGEST_DATE))  # the state is spread by message id
        TBL.write_commit(rows, table, commit, check=False, catalog_name=catalog_name)
        counts = obs.get
        if quarantine is not None:
            Q.write_rejected(batch, quarantine, commit)
        if counts["corrections"]:  # a receipt older than the one written came late
            ids = batch.filter("corrects").select("message_id")
            TBL.withdraw_messages(TBL.read_stored(spark, table), table, ids, commit)
            if quarantine is not None:
                TBL.withdraw_messages(Q.read_quarantine(spark, quarantine), quarantine, ids, commit)
        if several:
            batch.unpersist()
        record = {
            "batch_id": batch_id,
            "commit_id": commit,
            "messages": int(counts["messages"]),
            "parse_errors": int(counts["parse_errors"]),
            "rows": int(counts["rows"]),
        }
        # One small JSON record per batch, replaced on replay: no extra Spark job.
        fs.write_text(spark, f"{metrics}/batch-{batch_id}.json", json.dumps(record) + "\n")

    return write


def start_ingest(
    spark: SparkSession,
    source,
    table: str,
    checkpoint: str,
    grid: Optional[DataFrame] = None,
    elevation_lookup=None,
    metrics: Optional[str] = None,
    trigger_interval: Optional[str] = "1 minute",
    available_now: bool = False,
    max_files_per_trigger: Optional[int] = None,
    catalog_name: Optional[str] = None,
    quarantine: Optional[str] = None,
    once_per_message: bool = False,
) -> StreamingQuery:
    """Start the ingest from ``source`` into ``table``, checkpointed at ``checkpoint``.

    ``source`` is a folder of message files, or a streaming DataFrame in the
    message envelope (for example from :func:`dropstream.sources.messages.read_kafka_stream`).

    The table is created when missing and its layout checked when present.
    With ``grid`` (or a vectorised ``elevation_lookup`` function, see
    :func:`dropstream.operators.elevation.enrich_with_function`) the rows get
    elevation by the positive-only rule. ``quarantine`` names a folder for rejected
    messages (see :mod:`dropstream.sinks.quarantine`).

    With ``once_per_message`` each message id gives one row or one rejected message,
    from its receipt with the smallest ingest time. The checkpoint remembers every id. If
    an older receipt comes in a later batch, the row written before is taken out again.

    With ``available_now`` the query processes what is there and stops; otherwise
    it runs every ``trigger_interval``.
    """
    for name, value in (("source", source), ("table", table), ("checkpoint", checkpoint)):
        if value is None or (isinstance(value, str) and not value):
            raise ValueError(f"the ingest needs a {name}")
    TBL.create_table(spark, table, catalog_name)
    TBL.check_layout(spark, table)
    grid_side = E.lookup_side(grid) if grid is not None else None
    metrics = metrics or f"{checkpoint.rstrip('/')}/parse_metrics"
    if once_per_message:
        stream = MON.first_receipt_state(_messages(spark, source, max_files_per_trigger))
    else:
        stream = classified_stream(spark, source, max_files_per_trigger)
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table, metrics, grid_side, elevation_lookup, catalog_name, quarantine, once_per_message))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def outcomes(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """What became of each message of an ingest with ``once_per_message``: its table row,
    or its status and payload."""
    rows = TBL.read_table(spark, table, with_message=True).filter("message_id is not null")
    rows = rows.select("message_id", S.INGEST_DATE, F.lit(S.STATUS_OK).alias("status"), *S.ROW_COLUMNS, F.lit(None).cast("binary").alias("rejected_payload"))
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.ROW_SCHEMA]
    rejected = Q.read_quarantine(spark, quarantine)
    return rows.union(rejected.select("message_id", S.INGEST_DATE, "status", *nothing, F.col("payload")))


METRICS_SCHEMA = "batch_id long, commit_id string, messages long, parse_errors long, rows long"


def batch_metrics(spark: SparkSession, metrics: str) -> DataFrame:
    """One row per committed micro-batch: its messages, parse errors and rows."""
    if not fs.exists(spark, metrics):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA).json(metrics)


def parse_error_total(spark: SparkSession, metrics: str) -> int:
    """ParseErrors over every batch the ingest has committed (replays counted once)."""
    row = batch_metrics(spark, metrics).agg(F.sum("parse_errors").alias("n")).collect()[0]
    return int(row["n"] or 0)
