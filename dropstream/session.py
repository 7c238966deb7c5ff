"""Session settings the jobs are designed for at scale.

Adaptive query execution sizes shuffle partitions from runtime statistics
and splits skewed partitions of joins; file splits and shuffle targets of
256 MB keep tasks large enough to amortise scheduling on a big cluster and
small enough to fit executor memory; RocksDB holds streaming state off-heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> dict:
    """Set the settings above on a session where the user has not set them.

    ``shuffle_partitions`` is the upper bound AQE coalesces from; size it to
    the largest shuffle divided by the 256 MB target (for example 40,000 for
    a 10 TB shuffle). Returns the settings that were applied.
    """
    applied = {}
    wanted = dict(SCALE_CONF)
    if shuffle_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    explicit = spark.sparkContext.getConf()
    for key, value in wanted.items():
        if key != "spark.sql.shuffle.partitions" and explicit.contains(key):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied
