"""Replay-safe result folders for streaming aggregates.

Update mode emits, per micro-batch, the keys whose aggregate changed. Each
batch is written to its own folder ``batch_id=N`` (overwritten on replay, so
a retried batch never doubles), and the current result is the newest version
of each key. Every ``FOLD_EVERY`` batches the log so far is folded into a table with
one row per key, so a read touches that table and a few recent batches, however
long the stream has run. Complete mode writes whole snapshots and the newest one
is the result.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropstream.sinks import fs

BATCH = "batch_id"
FOLDED = "folded"
FOLD_EVERY = 20


def batch_folder_writer(path: str, keys: Optional[Sequence[str]] = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback that stores each batch's rows under ``batch_id=N``.

    With ``keys`` the log up to the batch before is folded now and then, into
    ``folded/batch_id=N``. A batch that is replayed folds the same rows again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
        if keys and batch_id and batch_id % FOLD_EVERY == 0:
            log = _log(batch.sparkSession, path, before=batch_id)
            if log is not None:
                _newest(log, keys).write.mode("overwrite").parquet(f"{path}/{FOLDED}/{BATCH}={batch_id - 1}")

    return write


def _batches(spark: SparkSession, path: str) -> dict[int, str]:
    return {int(d.rsplit("=", 1)[1]): d for d in fs.list_dirs(spark, path) if f"/{BATCH}=" in d}


def _log(spark: SparkSession, path: str, before: Optional[int] = None) -> Optional[DataFrame]:
    """The last folded table and the batches after it, each row with its ``batch_id``."""
    wanted = lambda found: {n: d for n, d in found.items() if before is None or n < before}
    # A folder counts once Spark has marked it as written whole.
    folded = {n: d for n, d in wanted(_batches(spark, f"{path}/{FOLDED}")).items() if fs.exists(spark, f"{d}/_SUCCESS")}
    last = max(folded, default=-1)
    recent = [d for n, d in wanted(_batches(spark, path)).items() if n > last and fs.has_data_files(spark, d)]
    parts = [spark.read.option("basePath", path).parquet(*recent)] if recent else []
    if folded and fs.has_data_files(spark, folded[last]):
        parts.append(spark.read.option("basePath", f"{path}/{FOLDED}").parquet(folded[last]))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _newest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key: a shuffle with a partial aggregate; no key is collected."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: Optional[str] = None,
    query_name: Optional[str] = None,
    keys: Optional[Sequence[str]] = None,
) -> StreamingQuery:
    """Start ``df`` into a changelog (update) or snapshot (complete) folder. With
    ``keys`` the changelog is kept short (see :func:`batch_folder_writer`)."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.foreachBatch(batch_folder_writer(path, keys))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to process all input and stop."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """Current result of a changelog folder: the newest row of every key."""
    log = _log(spark, path)
    if log is None:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return _newest(log, keys)


def latest_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Current result of a snapshot folder: its newest complete snapshot."""
    dirs = [d for d in fs.list_dirs(spark, path) if f"/{BATCH}=" in d]
    if not dirs:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    newest = max(dirs, key=lambda d: int(d.rsplit("=", 1)[1]))
    return spark.read.parquet(newest)
