"""Label cache refresh job over a versioned cache folder.

The cache lives under ``cache_root`` as committed versions (see
``linkgraph.sinks.versions``). A refresh reads the newest version, finds the
unnamed disease ids it does not cover, takes the newest lookup record of
each, and commits the union as the next version, sorted by id. Ids already
in the cache (including 'not_found' ones) are never looked up again, and a
run that stops before committing leaves the last version in place, so a
restart resumes from it. ``rebuild`` ignores the cached rows and commits only
the records of the ids looked up now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators import labels
from linkgraph.sinks.versions import latest_version, next_version_path
from linkgraph.sources.inputs import empty_label_cache, read_label_cache


def current_cache(spark: SparkSession, cache_root: str, seed_path: str | None = None) -> DataFrame:
    """The newest committed cache version, else the seed cache file, else an empty cache."""
    latest = latest_version(cache_root)
    if latest is not None:
        return spark.read.parquet(latest)
    if seed_path is not None:
        return read_label_cache(spark, seed_path).select(*labels.CACHE_COLUMNS)
    return empty_label_cache(spark)


def run_label_refresh(
    spark: SparkSession,
    cache_root: str,
    unlabeled_ids: DataFrame,
    lookups: DataFrame,
    rebuild: bool = False,
    seed_path: str | None = None,
) -> str:
    """Commit the next cache version and return its path."""
    records = labels.resolve_candidates(lookups)
    if rebuild:
        merged = labels.label_cache_rebuild(unlabeled_ids, records)
    else:
        cache = current_cache(spark, cache_root, seed_path)
        pending = labels.labels_pending(unlabeled_ids, cache)
        merged = labels.label_cache_refresh(cache, pending, records)
    path = next_version_path(cache_root)
    merged.orderBy("curie").write.mode("errorifexists").parquet(path)
    return path
