"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder that holds the inputs
(``interaction_claims``, ``disease_associations``, ``gene_crosswalk``,
``predicate_map``, ``ontology_terms``, ``label_cache``, ``term_lookups``,
``model_terms`` as Parquet, TSV or CSV) and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators import (
    aliases,
    components,
    crosswalk,
    curation,
    evidence,
    ingest,
    labels,
    lineage,
    mapping,
    naming,
    normalize,
    quality,
    suggestions,
    xref,
)
from linkgraph.plans.build_job import run_build
from linkgraph.plans.graph import GraphBuild
from linkgraph.plans.lookup_job import NAME_INDEX, run_index
from linkgraph.plans.split_job import run_category_split
from linkgraph.sinks.shared import saved, shared_folder
from linkgraph.sources.inputs import load_inputs
from linkgraph.streaming.label_history import read_label_history, start_label_history

HUB_GENE = "NCBIGene:99999999"


def graph(spark: SparkSession, data_dir: str) -> GraphBuild:
    """The lazy graph build over the inputs in ``data_dir``."""
    return GraphBuild(load_inputs(spark, data_dir))


# ingest and lookups
def ingest_interactions(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).clean_claims


def ingest_associations(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).clean_pairs


def type_histogram(spark, data_dir) -> DataFrame:
    return ingest.type_histogram(graph(spark, data_dir).clean_claims)


def crosswalk_by_symbol(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).by_symbol


def crosswalk_by_accession(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).by_accession


def lookup_key_conflicts(spark, data_dir) -> DataFrame:
    return crosswalk.lookup_key_conflicts(graph(spark, data_dir).inputs.crosswalk)


def crosswalk_symbol_collisions(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return crosswalk.symbol_collisions(g.inputs.crosswalk, g.by_symbol)


def alias_sets(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).aliases


def crosswalk_fanout(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return crosswalk.crosswalk_fanout(g.inputs.claims, g.inputs.crosswalk)


def curie_normalize(spark, data_dir) -> DataFrame:
    from pyspark.sql import functions as F

    from linkgraph.functions import disease_curie

    pairs = graph(spark, data_dir).clean_pairs
    return pairs.select(F.col("disease_id").alias("raw")).distinct().select("raw", disease_curie("raw").alias("curie"))


def predicate_map_resolved(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).predicates


# mapping
def resolve_by_symbol(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).resolved_claims


def resolve_by_accession(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).resolved_pairs


def map_predicates(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).mapped_claims


def edges_drug_gene(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).drug_gene_edges


def edges_gene_disease(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).gene_disease_edges


def build_edges(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).edges


def gene_nodes(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).as_sets.gene_nodes


def build_nodes(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).as_sets.nodes


def mapping_stats(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).mapping_stats


def unresolved_gene_keys(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).unresolved_keys


# ontology and normalization
def ontology_live_terms(spark, data_dir) -> DataFrame:
    return xref.ontology_live_terms(graph(spark, data_dir).inputs.ontology).select("id", "name")


def ontology_labels(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).ontology_labels


def xref_token_parse(spark, data_dir) -> DataFrame:
    return xref.xref_token_parse(graph(spark, data_dir).inputs.ontology)


def xref_explode(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).xref_pairs


def xref_unique(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).xref_unique


def xref_ambiguous(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).xref_ambiguous


def normalize_report(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).normalize_report


def normalize_nodes(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).as_sets.normalized_nodes


def normalize_edges(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).final_edges


def normalize_stats(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).normalize_stats


# naming
def label_cache_scan(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).cache_labels


def unlabeled_flag(spark, data_dir) -> DataFrame:
    return naming.unlabeled_flag(graph(spark, data_dir).as_sets.normalized_nodes)


def name_primary(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).as_sets.primary_nodes


def naming_report(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).as_sets.naming_report


def naming_coverage(spark, data_dir) -> DataFrame:
    return naming.naming_coverage(graph(spark, data_dir).as_sets.naming_report)


def category_suggestions(spark, data_dir) -> DataFrame:
    return naming.category_suggestions(graph(spark, data_dir).as_sets.naming_report)


def graph_build_nodes(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).as_sets.final_nodes


def graph_build_edges(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).final_edges


def find_unlabeled(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).unlabeled_diseases


def unnamed_by_prefix(spark, data_dir) -> DataFrame:
    return naming.unnamed_by_prefix(graph(spark, data_dir).unlabeled_diseases)


def gene_synonyms(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).as_sets.synonyms


def alias_stats(spark, data_dir) -> DataFrame:
    return aliases.alias_stats(graph(spark, data_dir).as_sets.synonyms)


# checks and summaries
def graph_summary(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return quality.graph_summary(g.as_sets.final_nodes, g.final_edges)


def edge_predicate_counts(spark, data_dir) -> DataFrame:
    return quality.edge_predicate_counts(graph(spark, data_dir).final_edges)


def vocab_violations(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).as_sets.vocab_violations()


def naming_gate(spark, data_dir, allow: int = 0, category: str = mapping.DISEASE) -> DataFrame:
    return graph(spark, data_dir).naming_gate(allow, category)


def quality_gate(spark, data_dir, allow: int = 0) -> DataFrame:
    g = graph(spark, data_dir).as_sets
    return quality.quality_gate(g.vocab_violations(), g.naming_gate(allow))


# label enrichment
def pick_best_term(spark, data_dir) -> DataFrame:
    return labels.pick_best_term(graph(spark, data_dir).inputs.term_lookups)


def resolve_candidates(spark, data_dir) -> DataFrame:
    return labels.resolve_candidates(graph(spark, data_dir).inputs.term_lookups)


def labels_pending(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return labels.labels_pending(g.unlabeled_diseases, g.inputs.label_cache)


def label_cache_refresh(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    pending = labels.labels_pending(g.unlabeled_diseases, g.inputs.label_cache)
    records = labels.resolve_candidates(g.inputs.term_lookups)
    return labels.label_cache_refresh(g.inputs.label_cache, pending, records)


def label_cache_rebuild(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    records = labels.resolve_candidates(g.inputs.term_lookups)
    return labels.label_cache_rebuild(g.unlabeled_diseases, records)


# curation reports
def dangling_edges(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return quality.dangling_edges(g.as_sets.final_nodes, g.final_edges)


def unmapped_type_counts(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return mapping.unmapped_type_counts(mapping.resolve_by_symbol(mapping.claim_counts(g.clean_claims), g.by_symbol), g.predicates)


def normalization_collisions(spark, data_dir) -> DataFrame:
    return normalize.normalization_collisions(graph(spark, data_dir).normalize_report)


def direction_conflicts(spark, data_dir) -> DataFrame:
    return evidence.direction_conflicts(graph(spark, data_dir).claim_edges)


def drug_spellings(spark, data_dir) -> DataFrame:
    return curation.drug_spellings(graph(spark, data_dir).drug_gene_edges)


def naming_by_category(spark, data_dir, allow: int = 0) -> DataFrame:
    return quality.naming_by_category(graph(spark, data_dir).as_sets.final_nodes, allow)


def gene_key_suggestions(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return suggestions.gene_key_suggestions(saved(g.unresolved_keys), g.clean_claims, g.aliases, g.by_symbol, g.by_accession)


def mapping_proposals(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return suggestions.mapping_proposals(g.resolved_claims, g.as_sets.mapped_claims, g.predicates, g.inputs.model_terms)


def disease_match_candidates(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return suggestions.disease_match_candidates(
        g.normalize_report, g.xref_ambiguous, g.ontology_labels, g.unlabeled_diseases, g.final_disease_nodes, g.final_edges
    )


def row_lineage(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return lineage.row_lineage(g.inputs.claims, g.inputs.associations, g.by_symbol, g.by_accession, g.predicates, g.normalize_report)


# look-ups in a written graph
def name_index(spark, data_dir) -> DataFrame:
    """The index as the jobs write it beside the graph."""
    folder, inputs = shared_folder(spark), load_inputs(spark, data_dir)
    run_build(spark, inputs, folder)
    run_index(spark, folder, inputs.crosswalk)
    return spark.read.parquet(os.path.join(folder, NAME_INDEX))


def label_history(spark, data_dir) -> DataFrame:
    """All label versions, after the lookups (one file or a folder) have gone through the stream."""
    folder = shared_folder(spark)
    history = os.path.join(folder, "history")
    start_label_history(spark, os.path.join(data_dir, "term_lookups.parquet*"), history, os.path.join(folder, "progress")).awaitTermination()
    return read_label_history(spark, history)


def edge_evidence(spark, data_dir) -> DataFrame:
    return graph(spark, data_dir).edge_evidence


def drug_disease_ranking(spark, data_dir, k: int = 10) -> DataFrame:
    g = graph(spark, data_dir)
    return evidence.drug_disease_ranking(g.as_sets.drug_gene_edges, g.edge_evidence, g.final_disease_nodes, k)


def qualified_edges(spark, data_dir) -> DataFrame:
    return curation.qualified_edges(graph(spark, data_dir).drug_gene_edges)


def graph_components(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return components.graph_components(g.as_sets.final_nodes, g.final_edges)


def category_split_edges(spark, data_dir) -> DataFrame:
    g = graph(spark, data_dir)
    return run_category_split(g.as_sets.final_nodes, g.final_edges, g.inputs.model_terms, shared_folder(spark))[1]
