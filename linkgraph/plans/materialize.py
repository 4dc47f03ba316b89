"""Cutting long lineages of intermediate tables.

A graph query reads the final edges and nodes several times; each read would
otherwise re-derive the whole build (ingest, resolve, normalize, name). When
the session names a shared checkpoint folder (``spark.checkpoint.dir``, or
``SparkContext.setCheckpointDir``) the table is written there once as Parquet:
later reads start from those files and take only the columns they need, and a
lost executor is recovered from them instead of from the sources. Without a
checkpoint folder the table is persisted (memory, spilling to disk).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from linkgraph.sinks.shared import saved


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when it names none."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once: saved in the shared folder if there is one, else persisted."""
    if checkpoint_dir(df.sparkSession):
        return saved(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
