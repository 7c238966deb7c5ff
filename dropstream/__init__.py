"""dropstream: ingest of delivery location events on Spark.

Handheld devices publish one comma-separated record per delivery drop to a
message broker. This package reads those messages (batch or Structured
Streaming), parses and types them with built-in column expressions, optionally
adds ground elevation from a grid, and appends typed rows to a Parquet table
partitioned by the UTC day of ingestion. It also carries the monitoring and
reporting jobs a data team runs over the messages and the table.

Every transform is a ``DataFrame -> DataFrame`` function that works the same
way on batch and streaming DataFrames.
"""

__version__ = "0.1.0"

from dropstream.operators.parse import classify_messages, table_rows
from dropstream.sinks.ingest import ingest_batch
from dropstream.sinks.table import compact, read_table, write_commit
from dropstream.streaming.ingest import start_ingest

__all__ = [
    "classify_messages",
    "compact",
    "ingest_batch",
    "read_table",
    "start_ingest",
    "table_rows",
    "write_commit",
]
