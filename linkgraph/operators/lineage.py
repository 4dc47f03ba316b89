"""What became of each source row: the edge it led to, or why it led to none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import disease_curie, is_missing_trimmed, null_if_missing, strip_ws
from linkgraph.operators.ingest import DEFAULT_INTERACTION_TYPE
from linkgraph.operators.mapping import DRUG_PREFIX, GENE_DISEASE_PREDICATE, gene_id

COLUMNS = ["source", "raw_gene", "raw_partner", "raw_type", "outcome", "subject", "predicate", "object"]


def _rows(df: DataFrame, source: str) -> DataFrame:
    """With an outcome; without an edge, its columns are null."""
    outcome = (
        F.when(is_missing_trimmed("_gene") | is_missing_trimmed("_partner"), "incomplete")
        .when(F.col("_id").isNull(), "unknown_gene")
        .when(F.col("predicate").isNull(), "unmapped_type")
        .otherwise("edge")
    )
    df = df.withColumn("outcome", outcome).withColumn("source", F.lit(source))
    edge = {c: F.when(F.col("outcome") == "edge", F.col(c)) for c in ("subject", "predicate", "object")}
    return df.withColumns(edge).select(*COLUMNS)


def row_lineage(
    claims: DataFrame, associations: DataFrame, by_symbol: DataFrame, by_accession: DataFrame, predicates: DataFrame, report: DataFrame | None
) -> DataFrame:
    """One row per row of either source: its own gene, partner and type, the outcome, and the edge.

    Outcomes are 'incomplete', 'unknown_gene', 'unmapped_type' and 'edge', the first that applies. The rules are those of the build, but
    no row is dropped and repeats are kept.
    """
    kind = F.lower(F.coalesce(null_if_missing(strip_ws("interaction_type")), F.lit(DEFAULT_INTERACTION_TYPE)))
    symbols = by_symbol.select(F.col("symbol").alias("_key"), gene_id().alias("_id"))
    of_claims = (
        claims.select(
            F.col("gene_symbol").alias("raw_gene"),
            F.col("drug_name").alias("raw_partner"),
            F.col("interaction_type").alias("raw_type"),
            strip_ws("gene_symbol").alias("_gene"),
            strip_ws("drug_name").alias("_partner"),
            kind.alias("source_relationship"),
        )
        .withColumn("_key", F.upper("_gene"))
        .join(symbols, "_key", "left")
        .join(predicates, "source_relationship", "left")
        .withColumns({"subject": F.concat(F.lit(DRUG_PREFIX), "_partner"), "object": F.col("_id")})
    )
    accessions = by_accession.select(F.col("ensembl_id").alias("_gene"), gene_id().alias("_id"))
    of_pairs = (
        associations.select(
            F.col("target_id").alias("raw_gene"),
            F.col("disease_id").alias("raw_partner"),
            F.lit(None).cast("string").alias("raw_type"),
            strip_ws("target_id").alias("_gene"),
            strip_ws("disease_id").alias("_partner"),
        )
        .join(accessions, "_gene", "left")
        .withColumns({"subject": F.col("_id"), "predicate": F.lit(GENE_DISEASE_PREDICATE), "object": disease_curie("_partner")})
    )
    if report is not None:
        rewrites = report.where("status = 'mapped'").select(F.col("source_id").alias("object"), F.col("mondo_id").alias("_new"))
        of_pairs = of_pairs.join(rewrites, "object", "left").withColumn("object", F.coalesce("_new", "object"))
    return _rows(of_claims, "claims").unionByName(_rows(of_pairs, "associations"))
