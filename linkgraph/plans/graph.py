"""The graph build as one lazy plan over its inputs.

``GraphBuild`` derives every intermediate table of the build from the inputs
on first use: cleaned sources, crosswalk lookups, resolved rows, mapped
claims, edges and nodes before normalization, the normalization report and
normalized graph, both naming passes and the alias table. Each property is a
DataFrame (a logical plan); nothing runs until an action or a write.
Normalization and the first naming pass are skipped when no ontology is
given, the second naming pass when there is no label cache.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from linkgraph.operators import aliases, crosswalk, evidence, ingest, mapping, naming, normalize, quality, xref
from linkgraph.sources.inputs import GraphInputs


@dataclass
class BuildOptions:
    """Switches of a build: use the ontology and the label cache when present."""

    use_ontology: bool = True
    use_label_cache: bool = True


class GraphBuild:
    """All tables of one graph build, as lazy DataFrames."""

    def __init__(self, inputs: GraphInputs, options: BuildOptions | None = None):
        self.inputs = inputs
        self.options = options or BuildOptions()

    @cached_property
    def as_sets(self) -> GraphBuild:
        """The same build for questions that repeated edges don't change: it never deals out all claims to remove repeats.

        Nodes, names and reports are equal to this build's; edges may come more often.
        """
        other = GraphBuild(self.inputs, self.options)
        other.__dict__["clean_claims"] = ingest.claim_links(self.inputs.claims)
        return other

    # sources and lookups
    @cached_property
    def clean_claims(self) -> DataFrame:
        return ingest.ingest_interactions(self.inputs.claims)

    @cached_property
    def clean_pairs(self) -> DataFrame:
        return ingest.ingest_associations(self.inputs.associations)

    @cached_property
    def by_symbol(self) -> DataFrame:
        return crosswalk.crosswalk_by_symbol(self.inputs.crosswalk)

    @cached_property
    def by_accession(self) -> DataFrame:
        return crosswalk.crosswalk_by_accession(self.inputs.crosswalk)

    @cached_property
    def aliases(self) -> DataFrame:
        return crosswalk.alias_sets(self.inputs.crosswalk)

    @cached_property
    def predicates(self) -> DataFrame:
        return mapping.predicate_map_resolved(self.inputs.predicate_map)

    # mapping
    @cached_property
    def resolved_claims(self) -> DataFrame:
        return mapping.resolve_by_symbol(self.clean_claims, self.by_symbol)

    @cached_property
    def resolved_pairs(self) -> DataFrame:
        return mapping.resolve_by_accession(self.clean_pairs, self.by_accession)

    @cached_property
    def mapped_claims(self) -> DataFrame:
        return mapping.map_predicates(self.resolved_claims, self.predicates)

    @cached_property
    def drug_gene_edges(self) -> DataFrame:
        return mapping.edges_drug_gene(self.mapped_claims)

    @cached_property
    def gene_disease_edges(self) -> DataFrame:
        return mapping.edges_gene_disease(self.resolved_pairs)

    @cached_property
    def edges(self) -> DataFrame:
        return mapping.build_edges(self.drug_gene_edges, self.gene_disease_edges)

    @cached_property
    def gene_nodes(self) -> DataFrame:
        return mapping.gene_nodes(self.resolved_claims, self.resolved_pairs)

    @cached_property
    def nodes(self) -> DataFrame:
        return mapping.build_nodes(self.gene_nodes, self.drug_gene_edges, self.gene_disease_edges)

    @cached_property
    def disease_nodes(self) -> DataFrame:
        return mapping.disease_nodes(self.gene_disease_edges)

    @cached_property
    def unresolved_keys(self) -> DataFrame:
        return mapping.unresolved_gene_keys(self.clean_claims, self.clean_pairs, self.by_symbol, self.by_accession)

    @cached_property
    def mapping_stats(self) -> DataFrame:
        return mapping.mapping_stats(self.resolved_claims, self.predicates, self.as_sets.unresolved_keys)

    # ontology and normalization
    @property
    def has_ontology(self) -> bool:
        return self.options.use_ontology and self.inputs.has("ontology")

    @property
    def has_label_cache(self) -> bool:
        return self.options.use_label_cache and self.inputs.has("label_cache")

    @cached_property
    def ontology_labels(self) -> DataFrame | None:
        return xref.ontology_labels(self.inputs.ontology) if self.has_ontology else None

    @cached_property
    def xref_pairs(self) -> DataFrame | None:
        return xref.xref_explode(self.inputs.ontology) if self.has_ontology else None

    @cached_property
    def xref_unique(self) -> DataFrame | None:
        return xref.xref_unique(self.xref_pairs) if self.has_ontology else None

    @cached_property
    def xref_ambiguous(self) -> DataFrame | None:
        return xref.xref_ambiguous(self.xref_pairs) if self.has_ontology else None

    @cached_property
    def normalize_report(self) -> DataFrame | None:
        return normalize.normalize_report(self.disease_nodes, self.xref_unique) if self.has_ontology else None

    @cached_property
    def normalize_stats(self) -> DataFrame | None:
        if not self.has_ontology:
            return None
        return normalize.normalize_stats(self.normalize_report, self.xref_ambiguous)

    @cached_property
    def normalized_nodes(self) -> DataFrame:
        if not self.has_ontology:
            return self.nodes
        return normalize.normalize_nodes(self.nodes, self.normalize_report)

    @cached_property
    def final_edges(self) -> DataFrame:
        if not self.has_ontology:
            return self.edges
        return normalize.normalize_edges(self.edges, self.normalize_report)

    # evidence
    @cached_property
    def claim_edges(self) -> DataFrame:
        """Drug-gene edges with the database and the publications of their claim."""
        kept, claims = ["claim_source", "pmid"], self.resolved_claims
        if "pmids" in self.inputs.claims.columns:
            kept, claims = [*kept, "pmids"], mapping.resolve_by_symbol(ingest.claims_with_publications(self.inputs.claims), self.by_symbol)
        return mapping.edges_drug_gene(mapping.map_predicates(claims, self.predicates, *kept), *kept)

    @cached_property
    def association_edges(self) -> DataFrame:
        """Final gene-disease edges with the evidence types and the best score of their associations."""
        pairs = mapping.resolve_by_accession(evidence.association_evidence(self.inputs.associations), self.by_accession)
        edges = mapping.edges_gene_disease(pairs, "datatypes", "best_score")
        return normalize.normalize_edges(edges, self.normalize_report) if self.has_ontology else edges

    @cached_property
    def edge_evidence(self) -> DataFrame:
        return evidence.edge_evidence(self.claim_edges, self.association_edges)

    # naming
    @cached_property
    def cache_labels(self) -> DataFrame | None:
        return naming.label_cache_scan(self.inputs.label_cache) if self.has_label_cache else None

    @cached_property
    def primary_nodes(self) -> DataFrame:
        if not self.has_ontology:
            return self.normalized_nodes
        return naming.name_primary(self.normalized_nodes, self.ontology_labels)

    @cached_property
    def final_nodes(self) -> DataFrame:
        if not self.has_label_cache:
            return self.primary_nodes
        return naming.name_fallback(self.primary_nodes, self.cache_labels)

    @cached_property
    def final_disease_nodes(self) -> DataFrame:
        """The disease rows of ``final_nodes``, from the associations alone: claims are not read."""
        nodes = self.disease_nodes
        if self.has_ontology:
            nodes = naming.name_primary(normalize.normalize_nodes(nodes, self.normalize_report), self.ontology_labels)
        return naming.name_fallback(nodes, self.cache_labels) if self.has_label_cache else nodes

    @cached_property
    def naming_report(self) -> DataFrame:
        spark = self.inputs.spark
        empty_labels = spark.createDataFrame([], "id string, label string")
        empty_cache = spark.createDataFrame([], "curie string, label string, ontology string, obsolete boolean")
        labels = self.ontology_labels if self.has_ontology else empty_labels
        cache = self.cache_labels if self.has_label_cache else empty_cache
        return naming.naming_report(self.normalized_nodes, labels, self.primary_nodes, cache)

    @cached_property
    def unlabeled_diseases(self) -> DataFrame:
        return naming.find_unlabeled(self.final_disease_nodes, mapping.DISEASE)

    # aliases and checks
    @cached_property
    def synonyms(self) -> DataFrame:
        return aliases.gene_synonyms(self.final_nodes, self.aliases)

    def vocab_violations(self) -> DataFrame:
        if not self.inputs.has("model_terms"):
            raise ValueError("the vocabulary check needs the model terms table")
        return quality.vocab_violations(self.final_nodes, self.final_edges, self.inputs.model_terms)

    def naming_gate(self, allow: int = 0, category: str | None = mapping.DISEASE) -> DataFrame:
        nodes = self.final_disease_nodes if category == mapping.DISEASE else self.final_nodes
        return quality.naming_gate(nodes, allow, category)
