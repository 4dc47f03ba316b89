"""Intermediate tables that several later steps read."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the session's ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster each machine would write to its own disk, so it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        base = tempfile.mkdtemp(prefix="linkgraph-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"tables-{uuid.uuid4().hex}")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    Later steps start from these files, also after an executor was lost.
    """
    path = shared_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
