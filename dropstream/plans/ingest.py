"""Parsing and typing jobs over the received messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstream import schema as S
from dropstream.config import run_dir
from dropstream.operators import parse as P
from dropstream.plans.paths import MESSAGES, table_path
from dropstream.sinks import table as TBL
from dropstream.sinks.ingest import ingest_batch
from dropstream.sources.messages import read_messages


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, MESSAGES))


def parse_status_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received message with its parse status, repeats included."""
    c = P.classify_messages(_messages(spark, data_dir))
    return c.select("message_id", "ingest_time", "status")


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its payload decoded as UTF-8 (bad bytes as U+FFFD)."""
    return P.decode_payloads(_messages(spark, data_dir)).select("message_id", "text")


def filter_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose text could be a record: not null and holding a comma."""
    return P.filter_payloads(P.decode_payloads(_messages(spark, data_dir))).select("message_id", "text")


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.extract_fields(P.filter_payloads(P.decode_payloads(_messages(spark, data_dir))))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and the nine read fields of every candidate record."""
    return _candidates(spark, data_dir).select("message_id", "token_count", *P.FIELD_COLUMNS)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled-date field of every candidate record and its calendar date."""
    d = P.normalize_dates(_candidates(spark, data_dir))
    return d.select("message_id", F.col("sched_date_text").alias("date_text"), "sched_date")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location events: records that parse, quantity and coordinates unchecked."""
    events = P.parse_events(P.classify_messages(_messages(spark, data_dir)))
    return events.select("message_id", *P.EVENT_COLUMNS)


def parse_error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ParseErrors counter: records too short or with a bad date."""
    c = P.classify_messages(_messages(spark, data_dir))
    return c.agg(F.count_if(F.col("status").isin(*S.PARSE_ERROR_STATUSES)).cast("bigint").alias("parse_errors"))


def project_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events renamed to the nine table columns, before typing."""
    return P.project_rows(P.parse_events(P.classify_messages(_messages(spark, data_dir))))


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table rows of the ok messages."""
    return P.enforce_schema(P.classify_messages(_messages(spark, data_dir)))


def ingest_location_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the messages add to the table, with their UTC ingest day:
    appended to a new day-partitioned table and read back."""
    table = f"{run_dir(spark, 'ingest_location_batch')}/table"
    ingest_batch(spark, _messages(spark, data_dir), table)
    return TBL.read_table(spark, table)


def partition_by_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed rows into a new day-partitioned table and count the
    rows read back from each ingest-day partition."""
    out = f"{run_dir(spark, 'partition_by_ingest_day')}/table"
    TBL.write_commit(P.table_rows(_messages(spark, data_dir)), out, TBL.new_commit_id("batch"))
    back = TBL.read_table(spark, out)
    return back.groupBy(S.INGEST_DATE).agg(F.count(F.lit(1)).alias("row_count"))
