"""Folder contents on any store that Spark can read (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    store, target = _store(spark, path)
    return store.exists(target)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if there is no such folder."""
    store, target = _store(spark, folder)
    return [entry.getPath().getName() for entry in store.listStatus(target)] if store.exists(target) else []
