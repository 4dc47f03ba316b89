"""Rewrite disease ids to the disease ontology through unambiguous cross-references.

Only ids with an eligible prefix (EFO, DOID, Orphanet, OTAR) are rewritten, and
only to the single live term that claims them. Nodes that land on the same id
are collapsed into one; edges keep their multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import id_prefix
from linkgraph.operators.mapping import DISEASE

# Prefixes of source disease ids that may be rewritten to the disease ontology.
NORMALIZE_PREFIXES = ("EFO", "DOID", "Orphanet", "OTAR")
ONTOLOGY_PREFIX_NAME = "MONDO"


def normalize_report(nodes: DataFrame, unique_map: DataFrame) -> DataFrame:
    """Per disease node: prefix, status (already_mondo, mapped, unmapped, skipped_prefix), target id."""
    d = nodes.where(F.col("category") == DISEASE).select(F.col("id").alias("source_id"))
    m = unique_map.select(F.col("curie").alias("source_id"), F.col("mondo_id").alias("_target"))
    prefix = id_prefix("source_id")
    eligible = prefix.isin(*NORMALIZE_PREFIXES)
    status = (
        F.when(prefix == ONTOLOGY_PREFIX_NAME, "already_mondo")
        .when(eligible & F.col("_target").isNotNull(), "mapped")
        .when(eligible, "unmapped")
        .otherwise("skipped_prefix")
    )
    return (
        d.join(m, "source_id", "left")
        .select("source_id", "_target", prefix.alias("prefix"), status.alias("status"))
        .select(
            "source_id",
            F.when(F.col("status") == "mapped", F.col("_target"))
            .when(F.col("status") == "already_mondo", F.col("source_id"))
            .otherwise(F.lit(""))
            .alias("mondo_id"),
            "prefix",
            (F.col("status") == "mapped").alias("normalized"),
            "status",
        )
    )


def _rewrites(report: DataFrame) -> DataFrame:
    return report.where(F.col("status") == "mapped").select(
        F.col("source_id").alias("_old"), F.col("mondo_id").alias("_new")
    )


def normalize_nodes(nodes: DataFrame, report: DataFrame) -> DataFrame:
    """Nodes with rewritten ids, collapsed to one row per id.

    category is the smallest among the rows; name the smallest that differs
    from the new id, else the id itself.
    """
    moved = (
        nodes.join(_rewrites(report), nodes["id"] == F.col("_old"), "left")
        .select(F.coalesce("_new", "id").alias("id"), "category", "name")
    )
    return moved.groupBy("id").agg(
        F.min("category").alias("category"),
        F.coalesce(F.min(F.when(F.col("name") != F.col("id"), F.col("name"))), F.col("id")).alias("name"),
    )


def normalize_edges(edges: DataFrame, report: DataFrame) -> DataFrame:
    """Edges whose disease object has a rewrite get the new id; all else unchanged, no rows merged.

    Only disease-object edges take part in the join, so the (usually much
    larger) drug-gene side is never shuffled for it.
    """
    is_disease = F.col("object_category") == DISEASE
    disease_edges = edges.where(is_disease)
    other_edges = edges.where(~is_disease | F.col("object_category").isNull())
    rewritten = (
        disease_edges.join(_rewrites(report), disease_edges["object"] == F.col("_old"), "left")
        .withColumn("object", F.coalesce("_new", "object"))
        .select(*edges.columns)
    )
    return rewritten.unionByName(other_edges)


def normalize_stats(report: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """One row: mapped count, candidate count (mapped + unmapped), their rate, ambiguous external ids."""
    n_ambiguous = ambiguous.select(F.count(F.lit(1))).scalar()
    return report.agg(
        F.count_if(F.col("status") == "mapped").alias("n_mapped"),
        F.count_if(F.col("status").isin("mapped", "unmapped")).alias("n_candidates"),
    ).select(
        "n_mapped",
        "n_candidates",
        F.when(F.col("n_candidates") > 0, F.col("n_mapped") / F.col("n_candidates")).alias("rate"),
        n_ambiguous.alias("n_ambiguous"),
    )


def normalization_collisions(report: DataFrame) -> DataFrame:
    """Ontology ids that two or more source disease ids were rewritten to (a rewrite that merges nodes).

    ``source_ids`` lists every source id that ends up on the target, the target
    itself included when it was already a node.
    """
    landed = report.where(F.col("status").isin("mapped", "already_mondo")).select(
        F.col("mondo_id"), F.col("source_id")
    )
    return (
        landed.groupBy("mondo_id")
        .agg(F.array_sort(F.collect_set("source_id")).alias("source_ids"))
        .where(F.size("source_ids") >= 2)
        .select("mondo_id", F.size("source_ids").cast("bigint").alias("n_sources"), "source_ids")
    )
