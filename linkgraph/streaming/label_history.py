"""The history of labels: every lookup answer is kept, and versions are read off the answers.

The stream turns arriving lookups into cache records and appends them to a folder; nothing is rewritten. Its checkpoint holds which files
are done, so a stopped stream goes on where it was, and no record is written twice. ``label_versions`` orders the records by time when
they are read, so late answers take their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkgraph.operators.labels import label_versions, resolve_candidates
from linkgraph.streaming.label_enrichment import LOOKUP_SCHEMA


def start_label_history(spark: SparkSession, lookups: str, history: str, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Append the records of the lookup files in ``lookups`` to ``history``; with ``available_now`` those present, then stop."""
    records = resolve_candidates(spark.readStream.schema(LOOKUP_SCHEMA).parquet(lookups))
    writer = records.writeStream.format("parquet").option("path", history).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_label_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions of all labels in ``history``."""
    return label_versions(spark.read.parquet(history))
