"""Disease ontology: live terms, labels and the cross-reference rewrite map.

Deprecated terms are removed first, so an external id shared by a live and a
deprecated term is still unique. An external id that two live terms claim is
ambiguous and never used to rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import strip_ws, token_to_curie

ONTOLOGY_PREFIX = "MONDO:"


def ontology_live_terms(ontology: DataFrame) -> DataFrame:
    """Non-deprecated 'MONDO:' terms (deprecated trimmed, lower case, null as '', not 'true')."""
    deprecated = F.lower(strip_ws(F.coalesce(F.col("deprecated"), F.lit(""))))
    return ontology.where(F.col("id").startswith(ONTOLOGY_PREFIX) & (deprecated != "true"))


def ontology_labels(ontology: DataFrame) -> DataFrame:
    """Trimmed id -> trimmed name of every live term with a non-blank name."""
    return (
        ontology_live_terms(ontology)
        .select(strip_ws("id").alias("id"), strip_ws("name").alias("label"))
        .where(F.col("label") != "")
    )


def _tokens(live: DataFrame) -> DataFrame:
    parts = F.concat(
        F.coalesce(F.split("xref", r"\|"), F.array().cast("array<string>")),
        F.coalesce(F.split("same_as", r"\|"), F.array().cast("array<string>")),
    )
    return (
        live.select(strip_ws("id").alias("mondo_id"), F.explode(parts).alias("token"))
        .withColumn("token", strip_ws("token"))
        .where(F.col("token") != "")
    )


def xref_token_parse(ontology: DataFrame) -> DataFrame:
    """Each distinct non-empty token of live terms' xref and same_as, with its parsed CURIE or null."""
    return (
        _tokens(ontology_live_terms(ontology))
        .select("token")
        .distinct()
        .select("token", token_to_curie("token").alias("curie"))
    )


def xref_explode(ontology: DataFrame) -> DataFrame:
    """Distinct (live term id, external CURIE) pairs."""
    return (
        _tokens(ontology_live_terms(ontology))
        .select("mondo_id", token_to_curie("token").alias("curie"))
        .where(F.col("curie").isNotNull())
        .distinct()
    )


def _claims_per_curie(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("curie").agg(F.array_sort(F.collect_set("mondo_id")).alias("mondo_ids"))


def xref_unique(pairs: DataFrame) -> DataFrame:
    """External ids claimed by exactly one live term: the safe rewrite map."""
    return (
        pairs.groupBy("curie")
        .agg(F.min("mondo_id").alias("mondo_id"), F.max("mondo_id").alias("_max"))
        .where(F.col("mondo_id") == F.col("_max"))
        .select("curie", "mondo_id")
    )


def xref_ambiguous(pairs: DataFrame) -> DataFrame:
    """External ids claimed by two or more live terms, with the sorted claimants."""
    return _claims_per_curie(pairs).where(F.size("mondo_ids") >= 2)
