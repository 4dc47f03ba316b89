"""Label enrichment as a stream over arriving term lookup files.

Term lookups arrive over time as files in a folder. Each micro-batch of new
lookup rows is turned into cache records and merged into the versioned label
cache (one committed version per batch that adds ids); ids already in the
cache are not redone. The stream's checkpoint records which files were
processed, so a stopped stream restarts where it left off, and a batch that
is replayed after a failure adds nothing twice, because the ids it added are
then already covered by the cache.

Within one batch the newest record per id wins; an id first seen in an
earlier batch keeps that batch's record. Failed requests add nothing: their ids
stay pending until an answer arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from linkgraph.plans.label_job import run_label_refresh

LOOKUP_SCHEMA = StructType(
    [
        StructField("curie", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)


def start_label_enrichment(
    spark: SparkSession,
    lookups_dir: str,
    cache_root: str,
    unlabeled_ids: DataFrame,
    checkpoint_location: str,
    seed_cache_path: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes the files present and stops."""
    reader = spark.readStream.schema(LOOKUP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lookups = reader.parquet(lookups_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        answered = batch.where("http_status = 200")
        if answered.isEmpty():
            return
        run_label_refresh(spark, cache_root, unlabeled_ids, answered, seed_path=seed_cache_path)

    writer = lookups.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
