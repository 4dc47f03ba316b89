"""Finding nodes of a graph by any name, and what lies around a gene, from tables made for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import search_key
from linkgraph.operators.mapping import DRUG_GENE_SOURCE, GENE, GENE_DISEASE_SOURCE


def name_index(nodes: DataFrame, synonyms: DataFrame, by_symbol: DataFrame, by_accession: DataFrame, report: DataFrame | None) -> DataFrame:
    """(term, id, category, name, kinds): every text that leads to a node, as ``search_key`` writes it, and how it belongs to the node.

    Kinds are id, name, synonym, symbol, accession (keys of the crosswalk) and source_id (an id that was rewritten to the node's). A text
    that belongs to several nodes has a row for each.
    """
    genes = nodes.where(F.col("category") == GENE).select("id", F.regexp_replace("id", "^[^:]*:", "").alias("_key"))

    def of_gene(lookup: DataFrame, key: str, kind: str) -> DataFrame:
        keyed = lookup.select(F.col("entrez_id").cast("string").alias("_key"), F.col(key).alias("text"))
        return genes.join(keyed, "_key").select("id", "text", F.lit(kind).alias("kind"))

    texts = (
        nodes.select("id", F.col("id").alias("text"), F.lit("id").alias("kind"))
        .union(nodes.select("id", "name", F.lit("name")))
        .union(synonyms.select("id", "synonym", F.lit("synonym")))
        .union(of_gene(by_symbol, "symbol", "symbol"))
        .union(of_gene(by_accession, "ensembl_id", "accession"))
    )
    if report is not None:
        texts = texts.union(report.where("status = 'mapped'").select("mondo_id", "source_id", F.lit("source_id")))
    terms = texts.select(search_key("text").alias("term"), "id", "kind").where("term <> ''")
    kinds = terms.groupBy("term", "id").agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
    return kinds.join(nodes.select("id", "category", "name"), "id").select("term", "id", "category", "name", "kinds")


def edges_by_gene(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(gene, knowledge_source, node_id, node_name, predicate): each edge from its gene's side, with the name of its other end."""
    gene_first = F.col("knowledge_source") == GENE_DISEASE_SOURCE
    ends = edges.where(F.col("knowledge_source").isin(DRUG_GENE_SOURCE, GENE_DISEASE_SOURCE)).select(
        F.when(gene_first, F.col("subject")).otherwise(F.col("object")).alias("gene"),
        "knowledge_source",
        F.when(gene_first, F.col("object")).otherwise(F.col("subject")).alias("node_id"),
        "predicate",
    )
    names = nodes.select(F.col("id").alias("node_id"), F.col("name").alias("node_name"))
    return ends.join(names, "node_id", "left").select("gene", "knowledge_source", "node_id", "node_name", "predicate")
