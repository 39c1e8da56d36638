"""Session-level helpers: the shared folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stored runs and cut lineages go below it, so they
    survive the loss of any executor.  Raises ``RuntimeError`` when unset.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/linksign/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage.

    Later steps read files that survive the loss of any executor, and Spark
    knows their size when it chooses between a broadcast and a shuffle.  The
    files stay until the shared folder is cleaned.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
