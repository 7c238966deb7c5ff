"""Where jobs keep their working state.

Streaming checkpoints, changelog tables and cut lineage live in the shared
folder the cluster names in ``spark.checkpoint.dir``. It is read from the
session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when a job needs shared working storage but none is configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir``, or from the directory set with
    ``SparkContext.setCheckpointDir``. Raises when neither is set.
    """
    value = None
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/dropstream-runs/{job}-{uuid.uuid4().hex}"
