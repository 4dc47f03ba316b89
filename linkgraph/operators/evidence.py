"""What stands behind the edges: databases, evidence types, publications and scores.

The functions take edges that still carry columns of their source rows: ``claim_source`` and ``pmid`` on drug-gene edges
(also ``pmids`` where a claim can name several publications),
``datatypes`` and ``best_score`` (see ``association_evidence``) on gene-disease edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import is_missing_trimmed, strip_ws
from linkgraph.operators.mapping import DRUG_GENE_SOURCE, GENE_DISEASE_SOURCE
from linkgraph.operators.reach import best_numbers, numbered
from linkgraph.sinks.shared import saved

EDGE_KEY = ["subject", "predicate", "object", "knowledge_source"]
RAISES = "biolink:positively_regulates"
LOWERS = "biolink:negatively_regulates"


def association_evidence(associations: DataFrame) -> DataFrame:
    """Distinct cleaned (target_id, disease_id) pairs with the evidence types and the best score of all their rows."""
    kind = strip_ws("datatype")
    score = F.when(~F.isnan("association_score"), F.col("association_score"))
    return (
        associations.select(
            strip_ws("target_id").alias("target_id"),
            strip_ws("disease_id").alias("disease_id"),
            F.when(kind != "", kind).alias("kind"),
            score.alias("score"),
        )
        .where(~is_missing_trimmed("target_id") & ~is_missing_trimmed("disease_id"))
        .groupBy("target_id", "disease_id")
        .agg(F.collect_set("kind").alias("datatypes"), F.max("score").alias("best_score"))
    )


def edge_evidence(drug_gene: DataFrame, gene_disease: DataFrame) -> DataFrame:
    """One row per distinct edge: how many edges were merged, their sources, publications and best score.

    ``sources`` are databases for drug-gene edges and evidence types for gene-disease edges; only the latter have a score
    and only the former publications. Arrays ascend and are empty rather than null.
    """
    several = F.array_distinct(F.flatten(F.collect_set("pmids"))) if "pmids" in drug_gene.columns else F.collect_set("pmid")
    claims = drug_gene.groupBy(*EDGE_KEY).agg(
        F.count("*").alias("n_edges"),
        F.array_sort(F.collect_set("claim_source")).alias("sources"),
        F.array_sort(several).alias("publications"),
        F.lit(None).cast("double").alias("best_score"),
    )
    pairs = gene_disease.groupBy(*EDGE_KEY).agg(
        F.count("*").alias("n_edges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("datatypes")))).alias("sources"),
        F.array().cast("array<bigint>").alias("publications"),
        F.max("best_score").alias("best_score"),
    )
    return claims.unionByName(pairs)


def direction_conflicts(drug_gene: DataFrame) -> DataFrame:
    """Drug-gene pairs with edges that raise and edges that lower the gene's activity, with both counts and databases."""
    up, down = F.col("predicate") == RAISES, F.col("predicate") == LOWERS
    sources = lambda side: F.array_sort(F.collect_set(F.when(side, F.col("claim_source"))))
    return (
        drug_gene.where(up | down)
        .groupBy(F.col("subject").alias("drug"), F.col("object").alias("gene"))
        .agg(
            F.count_if(up).alias("n_up"),
            F.count_if(down).alias("n_down"),
            sources(up).alias("up_sources"),
            sources(down).alias("down_sources"),
        )
        .where("n_up > 0 AND n_down > 0")
    )


def drug_disease_ranking(edges: DataFrame, evidence: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """Each drug's ``k`` best diseases: by number of linking genes, then best score, then disease id.

    All diseases of a drug are counted and ranked, one drug at a time (see ``reach``), so drug-disease pairs, far more than the
    links, are never rows.
    """
    drugs = edges.where(F.col("knowledge_source") == DRUG_GENE_SOURCE).select(F.col("subject").alias("item"), F.col("object").alias("gene")).distinct()
    diseases = evidence.where(F.col("knowledge_source") == GENE_DISEASE_SOURCE).groupBy(F.col("subject").alias("gene"), F.col("object").alias("disease"))
    diseases = saved(diseases.agg(F.max("best_score").alias("score")))
    ids = saved(numbered(diseases, "disease"))
    links = saved(diseases.join(ids, "disease").select("gene", "number", "score"))
    names = ids.join(nodes.select(F.col("id").alias("disease"), F.col("name").alias("disease_name")), "disease", "left")
    return best_numbers(drugs, links, k).join(names, "number").select(
        F.col("item").alias("drug"), "rank", "disease", "disease_name", F.col("n").alias("n_genes"), F.col("score").alias("best_score")
    )
