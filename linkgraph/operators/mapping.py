"""Map cleaned source rows onto graph nodes and predicate-labelled edges.

Genes from both sources resolve to one id scheme, ``NCBIGene:<entrez>``,
through the crosswalk (claims by symbol, associations by Ensembl id). Claim
interaction types map to target predicates through the predicate map; claims
without a predicate produce no edge and no drug node, but their gene still
becomes a node. The edge table is a bag: repeated edges are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import disease_curie, strip_ws

GENE_PREFIX = "NCBIGene:"
DRUG_PREFIX = "DRUG_NAME:"

GENE = "biolink:Gene"
DISEASE = "biolink:Disease"
CHEMICAL = "biolink:ChemicalEntity"

DRUG_GENE_SOURCE = "DGIdb"
GENE_DISEASE_SOURCE = "OpenTargets"
GENE_DISEASE_PREDICATE = "biolink:gene_associated_with_condition"
GENE_DISEASE_RELATIONSHIP = "associated_with"

EDGE_COLUMNS = [
    "subject",
    "predicate",
    "object",
    "subject_category",
    "object_category",
    "knowledge_source",
    "source_relationship",
]
NODE_COLUMNS = ["id", "category", "name"]


def gene_id(entrez: str = "entrez_id"):
    return F.concat(F.lit(GENE_PREFIX), F.col(entrez).cast("string"))


def resolve_by_symbol(clean_claims: DataFrame, by_symbol: DataFrame) -> DataFrame:
    """Cleaned claims whose upper-cased symbol the crosswalk knows, with ``gene_id``."""
    c = clean_claims.withColumn("_key", F.upper("gene_symbol"))
    x = by_symbol.select(F.col("symbol").alias("_key"), gene_id().alias("gene_id"))
    return c.join(x, "_key", "inner").drop("_key")


def resolve_by_accession(clean_pairs: DataFrame, by_accession: DataFrame) -> DataFrame:
    """Cleaned association pairs whose target_id the crosswalk knows, with ``gene_id``."""
    x = by_accession.select(F.col("ensembl_id").alias("target_id"), gene_id().alias("gene_id"))
    return clean_pairs.join(x, "target_id", "inner").select(*clean_pairs.columns, "gene_id")


def predicate_map_resolved(predicate_map: DataFrame) -> DataFrame:
    """source_relationship (trimmed, lower case) -> predicate; the last row of the file wins.

    The predicate is null for an unmapped term (null, blank or 'nan').
    """
    p = strip_ws("biolink_predicate")
    predicate = F.when(
        F.col("biolink_predicate").isNull() | (p == "") | (p == "nan"), F.lit(None).cast("string")
    ).otherwise(F.col("biolink_predicate"))
    return (
        predicate_map.select(
            F.lower(strip_ws("source_relationship")).alias("source_relationship"),
            predicate.alias("predicate"),
            "_row",
        )
        .groupBy("source_relationship")
        .agg(F.max_by("predicate", "_row").alias("predicate"))
    )


def map_predicates(resolved_claims: DataFrame, predicates: DataFrame, *extra: str) -> DataFrame:
    """Symbol-resolved claims with a non-null target predicate (a bag); ``extra`` columns are kept."""
    mapped = predicates.where(F.col("predicate").isNotNull())
    return (
        resolved_claims.select(
            "drug_name", "gene_id", F.lower("interaction_type").alias("source_relationship"), *extra
        )
        .join(mapped, "source_relationship", "inner")
        .select("drug_name", "gene_id", "source_relationship", "predicate", *extra)
    )


def edges_drug_gene(mapped_claims: DataFrame, *extra: str) -> DataFrame:
    """One drug -> gene edge per mapped claim; ``extra`` columns are kept."""
    return mapped_claims.select(
        F.concat(F.lit(DRUG_PREFIX), "drug_name").alias("subject"),
        "predicate",
        F.col("gene_id").alias("object"),
        F.lit(CHEMICAL).alias("subject_category"),
        F.lit(GENE).alias("object_category"),
        F.lit(DRUG_GENE_SOURCE).alias("knowledge_source"),
        "source_relationship",
        *extra,
    )


def edges_gene_disease(resolved_pairs: DataFrame, *extra: str) -> DataFrame:
    """One gene -> disease edge per resolved association pair, disease id as a CURIE; ``extra`` columns are kept."""
    return resolved_pairs.select(
        F.col("gene_id").alias("subject"),
        F.lit(GENE_DISEASE_PREDICATE).alias("predicate"),
        disease_curie("disease_id").alias("object"),
        F.lit(GENE).alias("subject_category"),
        F.lit(DISEASE).alias("object_category"),
        F.lit(GENE_DISEASE_SOURCE).alias("knowledge_source"),
        F.lit(GENE_DISEASE_RELATIONSHIP).alias("source_relationship"),
        *extra,
    )


def build_edges(drug_gene: DataFrame, gene_disease: DataFrame) -> DataFrame:
    """Bag union of both edge sets."""
    return drug_gene.select(*EDGE_COLUMNS).unionByName(gene_disease.select(*EDGE_COLUMNS))


def gene_nodes(resolved_claims: DataFrame, resolved_pairs: DataFrame) -> DataFrame:
    """One node per resolved gene; named by its smallest claimed symbol, else its smallest Ensembl id.

    The smallest of a string column is a sort-based aggregate in Spark, so
    each side is first reduced to its distinct (gene, candidate) pairs with a
    hash aggregate; the minimum then runs over a few rows per gene, not over
    every claim of a hub gene.
    """
    by_symbol = (
        resolved_claims.select("gene_id", F.upper("gene_symbol").alias("symbol"))
        .distinct()
        .groupBy("gene_id")
        .agg(F.min("symbol").alias("symbol"))
    )
    by_accession = (
        resolved_pairs.select("gene_id", "target_id")
        .distinct()
        .groupBy("gene_id")
        .agg(F.min("target_id").alias("accession"))
    )
    names = by_symbol.select("gene_id", "symbol", F.lit(None).cast("string").alias("accession")).unionByName(
        by_accession.select("gene_id", F.lit(None).cast("string").alias("symbol"), "accession")
    )
    return names.groupBy("gene_id").agg(
        F.coalesce(F.min("symbol"), F.min("accession")).alias("name")
    ).select(F.col("gene_id").alias("id"), F.lit(GENE).alias("category"), "name")


def disease_nodes(gene_disease: DataFrame) -> DataFrame:
    """The disease rows of the node table: one per object of a gene-disease edge, named by its id."""
    ids = gene_disease.select(F.col("object").alias("id")).distinct()
    return ids.select("id", F.lit(DISEASE).alias("category"), F.col("id").alias("name"))


def build_nodes(genes: DataFrame, drug_gene: DataFrame, gene_disease: DataFrame) -> DataFrame:
    """Genes, drugs with a mapped edge and diseases; one row per id, a disease row wins a clash.

    Drug and disease ids are reduced to distinct ids (hash aggregates) before
    the per-id choice, which is sort-based; it then sees at most three rows
    per id instead of one per edge.
    """
    drugs = drug_gene.select(F.col("subject").alias("id")).distinct().select(
        "id",
        F.lit(CHEMICAL).alias("category"),
        F.expr(f"substring(id, {len(DRUG_PREFIX) + 1})").alias("name"),
        F.lit(1).alias("_rank"),
    )
    diseases = disease_nodes(gene_disease).withColumn("_rank", F.lit(0))
    g = genes.select("id", "category", "name", F.lit(1).alias("_rank"))
    best = F.min_by(F.struct("category", "name"), F.struct("_rank", "category", "name"))
    return (
        g.unionByName(drugs)
        .unionByName(diseases)
        .groupBy("id")
        .agg(best.alias("_n"))
        .select("id", "_n.category", "_n.name")
    )


def unresolved_gene_keys(
    clean_claims: DataFrame, clean_pairs: DataFrame, by_symbol: DataFrame, by_accession: DataFrame
) -> DataFrame:
    """Gene keys of either source that the crosswalk does not resolve, with their row counts."""
    claims = (
        clean_claims.select(F.upper("gene_symbol").alias("key"))
        .join(by_symbol.select(F.col("symbol").alias("key")), "key", "left_anti")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("claims").alias("source"), "key", "n")
    )
    pairs = (
        clean_pairs.select(F.col("target_id").alias("key"))
        .join(by_accession.select(F.col("ensembl_id").alias("key")), "key", "left_anti")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("associations").alias("source"), "key", "n")
    )
    return claims.unionByName(pairs)


def mapping_stats(resolved_claims: DataFrame, predicates: DataFrame, unresolved: DataFrame) -> DataFrame:
    """One row: sorted unmapped interaction types, and the number of distinct unresolved gene keys."""
    mapped = predicates.where(F.col("predicate").isNotNull()).select("source_relationship")
    unmapped = (
        resolved_claims.select(F.lower("interaction_type").alias("source_relationship"))
        .distinct()
        .join(mapped, "source_relationship", "left_anti")
    )
    n_keys = unresolved.select("key").distinct().select(F.count(F.lit(1))).scalar()
    return unmapped.agg(
        F.array_sort(F.collect_list("source_relationship")).alias("unmapped_predicates")
    ).select("unmapped_predicates", n_keys.alias("genes_without_id"))


def claim_counts(clean_claims: DataFrame) -> DataFrame:
    """Cleaned claims counted (``n``) by symbol and interaction type, so that genes are looked up once per group, not per claim."""
    return clean_claims.groupBy("gene_symbol", "interaction_type").agg(F.count(F.lit(1)).alias("n"))


def unmapped_type_counts(resolved_counts: DataFrame, predicates: DataFrame) -> DataFrame:
    """Interaction types (trimmed, lower case) of resolved claims with no predicate, with claim counts.

    ``resolved_counts`` are symbol-resolved ``claim_counts``.

    ``in_map`` tells whether the type is listed in the predicate map with an
    empty target (a deliberate gap) or missing from it (a term to review).
    """
    mapped = predicates.where(F.col("predicate").isNotNull()).select(F.col("source_relationship").alias("_type"))
    listed = predicates.select("source_relationship", F.lit(True).alias("_in"))
    return (
        resolved_counts.join(mapped, F.lower("interaction_type") == F.col("_type"), "left_anti")
        .groupBy(F.lower("interaction_type").alias("source_relationship"))
        .agg(F.sum("n").alias("n_claims"))
        .join(listed, "source_relationship", "left")
        .select("source_relationship", "n_claims", F.coalesce("_in", F.lit(False)).alias("in_map"))
    )
